"""Maintain one store per source, populated from saved files and landed responses.

A store also tracks completed keys, so old responses can be dropped once their rows are stored.
Reruns are idempotent, and failed or malformed responses leave their key pending. Rows from a
response carry its ``seq``; saved rows carry their ``store_file`` and ``row_label``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.columns import project, union_all, union_with_schema_evolution
from reelforge.operators.joins import join_summary, pending_keys, prefilter_by_keys
from reelforge.plans.enrichment.box_office import BoxOffice
from reelforge.plans.enrichment.details import DetailsSource
from reelforge.plans.enrichment.ratings import Ratings
from reelforge.plans.enrichment.saved import extract_saved_keys, parse_saved_rows
from reelforge.plans.enrichment.search import SearchSource
from reelforge.plans.enrichment.source import KEY, Source
from reelforge.plans.responses.screening import filter_successful, filter_by_source
from reelforge.session import run_concurrently
from reelforge.sources.scratch import is_small, materialise, resolve_output_folder
from reelforge.sources.stores import (
    append_store,
    empty_table,
    load_store,
    replace_store,
)
from reelforge.sources.tables import Tables

RATINGS, DETAILS, SEARCH, BOX_OFFICE = SOURCES = (
    Ratings(),
    DetailsSource(),
    SearchSource(),
    BoxOffice(),
)

NEW_ROWS_FILE = "new"


def store_path(out_dir: str, source: Source) -> str:
    """Return the path of the source's store under ``out_dir``."""
    return f"{out_dir}/stores/{source.name}"


def stored_rows(source: Source, tables: Tables) -> DataFrame:
    """Read the source's store, ensuring that all fixed schema columns and ``store_file`` are present."""
    schema = f"{source.schema}, store_file string, row_label string"
    store = tables.output(f"stores/{source.name}", schema)
    return union_with_schema_evolution(store, empty_table(tables.spark, schema))


def get_unsaved_candidates(source: Source, tables: Tables) -> DataFrame:
    """Return the source's candidates whose keys are not in any saved file."""
    return pending_keys(
        source.candidates(tables),
        extract_saved_keys(filter_by_source(tables["saved_stores"], source.name)),
        KEY,
    )


def get_pending_candidates(source: Source, tables: Tables) -> DataFrame:
    """Return the source's candidates that are neither in a saved file nor in its store."""
    return pending_keys(
        get_unsaved_candidates(source, tables),
        tables.output(f"stores/{source.name}", source.schema),
        KEY,
    )


def fresh_rows(source: Source, tables: Tables) -> DataFrame:
    """Return the rows that the landed responses would add to the store, without writing them."""
    return source.new_rows(get_pending_candidates(source, tables), tables["responses"])


def get_response_rows(source: Source, tables: Tables) -> DataFrame:
    """Return the fixed schema columns of all rows derived from responses, whether stored yet or not."""
    new_rows = fresh_rows(source, tables).drop("payload")
    if tables.out_dir is None:
        return new_rows
    return new_rows.union(
        project(
            stored_rows(source, tables).filter("seq IS NOT NULL"), *new_rows.columns
        )
    )


def earlier_rows(source: Source, tables: Tables) -> DataFrame:
    """Return rows from saved files not yet ingested into the store, with the same types as new rows."""
    files = filter_by_source(tables["saved_stores"], source.name)
    ingested_files = (
        stored_rows(source, tables).select("store_file").dropna().distinct()
    )
    rows = parse_saved_rows(
        join_summary(files, ingested_files, "store_file", "left_anti")
    )
    return source.from_saved(rows.drop("source_name", "n_values"))


def get_known_rows(source: Source, tables: Tables, *columns: str) -> DataFrame:
    """Return the key and ``columns`` from the store, plus any saved files and responses not yet ingested."""
    return union_all(
        get_rows(source, tables).select(KEY, *columns)
        for get_rows in (stored_rows, earlier_rows, fresh_rows)
    )


def adopt_saved_rows(source: Source, tables: Tables) -> None:
    """Append rows from the saved files to the store. Each file is tracked by path and ingested only once."""
    append_store(
        source.widen(earlier_rows(source, tables)), store_path(tables.out_dir, source)
    )


def update_store(
    source: Source,
    candidates: DataFrame,
    responses: DataFrame,
    path: str,
    quota_stops: DataFrame | None = None,
    label: str = "",
) -> DataFrame:
    """Append and return rows for candidates that have a valid response and are not yet in the store."""
    store = load_store(candidates.sparkSession, path, source.schema)
    if not is_small(store):
        # Prefilter by response key to avoid shuffling the entire store for a small batch.
        response_keys = materialise(
            filter_successful(responses, source.name).select(KEY).distinct()
        )
        candidates = prefilter_by_keys(candidates, response_keys, KEY)
        store = prefilter_by_keys(store, response_keys, KEY)
    rows = source.new_rows(pending_keys(candidates, store, KEY), responses, quota_stops)
    return append_store(source.widen(rows), path, label)


def _enrich_source(
    source: Source, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    tables = Tables(spark, data_dir, out_dir)
    path = store_path(resolve_output_folder(spark, out_dir), source)
    return source.report(
        update_store(
            source, get_unsaved_candidates(source, tables), tables["responses"], path
        )
    )


def enrich_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new ratings rows with parsed currency amounts and a column per outlet, up to each run's quota stop."""
    return _enrich_source(RATINGS, spark, data_dir, out_dir)


def enrich_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keyed_by_data: Sequence[str] = (),
) -> DataFrame:
    """Append the flattened detail payloads of the export ids that match a title by name.

    Fields listed in ``keyed_by_data`` are stored as maps instead of being flattened to a column per key.
    """
    return _enrich_source(DetailsSource(keyed_by_data), spark, data_dir, out_dir)


def enrich_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a row per search hit, with provenance and an exact-match flag, or one ``not found`` row."""
    return _enrich_source(SEARCH, spark, data_dir, out_dir)


def enrich_box_office(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append release rows from box-office pages, with page-level fields on each page's primary row."""
    return _enrich_source(BOX_OFFICE, spark, data_dir, out_dir)


def get_merged_rows(source: Source, tables: Tables) -> DataFrame:
    """Union stored, saved and new rows under a merged schema, each with its ``store_file`` and ``row_label``."""
    provenance_defaults = {
        "store_file": F.lit(NEW_ROWS_FILE),
        "row_label": source.row_label(),
    }
    unstored_dfs = run_concurrently(
        tables.spark,
        lambda: source.widen(fresh_rows(source, tables)),
        lambda: source.widen(earlier_rows(source, tables)),
    )
    rows = source.cleaned(
        union_with_schema_evolution(*unstored_dfs, stored_rows(source, tables))
    )
    return rows.withColumns(
        {
            name: F.coalesce(name, default)
            for name, default in provenance_defaults.items()
        }
    )


def _merge(
    source: Source, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    path = f"{resolve_output_folder(spark, out_dir)}/merged/{source.name}"
    return source.merged_report(
        replace_store(get_merged_rows(source, Tables(spark, data_dir, out_dir)), path)
    )


def merge_ratings_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge saved and new ratings rows, parsing currency amounts and rebuilding the per-outlet columns."""
    return _merge(RATINGS, spark, data_dir, out_dir)


def merge_details_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge saved and new detail rows, handling schema drift in columns and numeric types."""
    return _merge(DETAILS, spark, data_dir, out_dir)


def merge_search_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge saved and new search hits, restoring capture timestamps and recomputing the exact-match flag."""
    return _merge(SEARCH, spark, data_dir, out_dir)


def merge_box_office_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge saved and new box-office rows, normalising currency amounts, nulls and timestamps."""
    return _merge(BOX_OFFICE, spark, data_dir, out_dir)
