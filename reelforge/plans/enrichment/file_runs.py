"""Refresh the full catalogue from downloaded files, using the stores as the only state between runs.

The input folder contains the title dump in its published format, dated exports under ``exports/``,
and any legacy JSON files under ``stores/SOURCE/``.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.columns import union_all, union_with_schema_evolution
from reelforge.operators.joins import pending_keys
from reelforge.plans.catalogue.build import dump_file_name
from reelforge.plans.enrichment.backlog import budgets_by_source, plan_requests
from reelforge.plans.enrichment.migration import migrate_once
from reelforge.plans.enrichment.source import KEY, Source
from reelforge.plans.enrichment.stores import (
    SOURCES,
    store_path,
    stored_rows,
    update_store,
)
from reelforge.plans.exports.snapshots import load_cached_export
from reelforge.plans.responses.screening import SOURCE_NAMES, filter_by_source
from reelforge.session import map_concurrently, run_concurrently
from reelforge.sources.delimited import read_dump, write_dump
from reelforge.sources.folders import fingerprint, list_names
from reelforge.sources.json_files import write_store_files
from reelforge.sources.lines import write_json_line_files
from reelforge.sources.scratch import materialise_if_large, resolve_output_folder
from reelforge.sources.stores import empty_table, replace_store, load_or_build_store
from reelforge.sources.tables import DUMP_COLUMNS, SCHEMAS, Tables
from reelforge.sources.versions import get_latest_version, publish_version

TITLES_TABLE = "title_basics"


def _load_tables_from_files(spark: SparkSession, folder: str, out_dir: str) -> Tables:
    """Load the input files as tables, reusing a previous run's tables if the files are unchanged."""
    dump_path = f"{folder}/{dump_file_name(TITLES_TABLE)}"
    store_paths = {
        name: f"{folder}/stores/{name}"
        for name in list_names(spark, f"{folder}/stores")
    }
    read_titles = partial(read_dump, spark, dump_path, DUMP_COLUMNS[TITLES_TABLE])
    titles, *_ = run_concurrently(
        spark,
        lambda: load_or_build_store(
            spark, f"{out_dir}/titles", fingerprint(spark, dump_path), read_titles
        ),
        lambda: load_cached_export(spark, f"{folder}/exports", out_dir),
        lambda: store_paths and migrate_once(spark, store_paths, out_dir),
    )
    tables = Tables(spark, folder, out_dir)
    tables.use_titles(titles)
    return tables


def refresh_from_files(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    responses: DataFrame | None = None,
    budgets: Mapping[str, int] | None = None,
) -> DataFrame:
    """Run one refresh: append records from ``responses`` to the stores, then write ``requests/`` for missing keys."""
    budgets, tables = budgets_by_source(budgets), _load_tables_from_files(
        spark, folder, out_dir
    )
    responses = responses or empty_table(spark, SCHEMAS["responses"])

    def refresh_source(source: Source) -> DataFrame:
        candidates = materialise_if_large(source.candidates(tables))
        update_store(source, candidates, responses, store_path(out_dir, source))
        return plan_requests(
            source,
            pending_keys(candidates, stored_rows(source, tables), KEY),
            budgets[source.name],
        )

    return replace_store(
        union_all(map_concurrently(spark, refresh_source, SOURCES).values()),
        f"{out_dir}/requests",
    )


def _stage_files(tables: Tables, folder: str) -> None:
    run_concurrently(
        tables.spark,
        lambda: write_dump(
            tables[TITLES_TABLE], f"{folder}/{dump_file_name(TITLES_TABLE)}"
        ),
        lambda: write_json_line_files(
            tables["export_lines"], "export_file", f"{folder}/exports"
        ),
        *(
            partial(
                write_store_files,
                filter_by_source(tables["saved_stores"], name),
                f"{folder}/stores/{name}",
            )
            for name in SOURCE_NAMES
        ),
    )


def _build_key_history(
    source: Source,
    tables: Tables,
    first_run_snapshot: DataFrame,
    plans: list[DataFrame],
) -> DataFrame:
    """Union a source's candidates, stored rows and planned requests, then aggregate once to one row per key."""
    events = union_with_schema_evolution(
        source.candidates(tables).select(KEY),
        stored_rows(source, tables).selectExpr(
            KEY, "seq", "IF(seq IS NULL, 0, 2) AS stored_by", "1 AS row"
        ),
        first_run_snapshot.selectExpr(KEY, "1 AS stored_by"),
        *(
            filter_by_source(plans[run - 1], source.name).selectExpr(
                KEY, f"position AS position_{run}"
            )
            for run in (1, 2)
        ),
    )
    events_by_key = events.filter(F.col(KEY).isNotNull()).groupBy(
        F.lit(source.name).alias("source_name"), F.col(KEY).alias("record_key")
    )
    return events_by_key.agg(
        *(F.min(name).alias(name) for name in ("stored_by", "seq")),
        F.count("row").alias("n_rows"),
        *(F.min(name).alias(name) for name in ("position_1", "position_2")),
    )


def refresh_across_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime | str = "2024-01-01",
    budgets: Mapping[str, int] | None = None,
) -> DataFrame:
    """Replay the response log as two file-based runs, split at ``cutoff``, and return each key's history.

    The result gives the run that stored each key (0 for saved files) and its position in each run's
    request plan, demonstrating that the log can be discarded after a run.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    input_tables = Tables(spark, data_dir)
    staging_dir = f"{out_dir}/staged_files"
    folder = (
        get_latest_version(spark, staging_dir)
        or publish_version(spark, staging_dir, partial(_stage_files, input_tables))
    ).folder
    is_before_cutoff = F.col("run_at") < F.lit(str(cutoff)).cast("timestamp_ntz")
    tables = _load_tables_from_files(spark, folder, out_dir)
    plans = [
        refresh_from_files(
            spark,
            folder,
            out_dir,
            input_tables["responses"].filter(is_before_cutoff),
            budgets,
        )
    ]
    first_run_snapshots = {source: stored_rows(source, tables) for source in SOURCES}
    second_run_responses = input_tables["responses"].filter(
        ~is_before_cutoff | F.isnull("run_at")
    )
    plans.append(
        refresh_from_files(spark, folder, out_dir, second_run_responses, budgets)
    )
    return union_all(
        _build_key_history(source, tables, first_run_snapshots[source], plans)
        for source in SOURCES
    )
