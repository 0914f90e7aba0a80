"""Migrate legacy column-oriented JSON files to tables so that jobs no longer depend on the files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.columns import union_all
from reelforge.operators.documents import parse_column_json, flatten_variant
from reelforge.plans.enrichment.saved import parse_saved_rows
from reelforge.plans.enrichment.source import KEY, Source
from reelforge.plans.enrichment.stores import SOURCES, adopt_saved_rows
from reelforge.plans.responses.screening import SOURCE_NAMES, filter_by_source
from reelforge.session import run_concurrently
from reelforge.sources.folders import fingerprint
from reelforge.sources.json_files import read_store_files
from reelforge.sources.scratch import checkpoint, materialise, resolve_output_folder
from reelforge.sources.stores import replace_store, load_or_build_store
from reelforge.sources.tables import Tables


def _load_store_files(spark: SparkSession, store_paths: Mapping[str, str]) -> DataFrame:
    """Load the files into one materialised DataFrame so that downstream steps do not reread them."""
    return materialise(
        union_all(
            read_store_files(spark, path, source)
            for source, path in store_paths.items()
        )
    )


def _find_unreadable_files(files: DataFrame) -> DataFrame:
    is_unreadable = F.col("columns").isNull() | ~F.col("source_name").isin(
        *SOURCE_NAMES
    )
    return parse_column_json(files, "store_json").filter(is_unreadable).drop("columns")


def migrate_saved_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert saved files to one row-oriented table per source under ``migrated/``, quarantining unreadable files.

    The migrated tables preserve the original values. Rows are also loaded into each source's store
    with the same types as new rows, which marks their keys as complete. Files are read from
    ``store_paths`` (keyed by source) if given, otherwise from the data folder's ``saved_stores`` table.
    """
    tables = Tables(spark, data_dir, resolve_output_folder(spark, out_dir))
    if store_paths:
        tables["saved_stores"] = _load_store_files(spark, store_paths)
    migrated_dir = f"{tables.out_dir}/migrated"
    saved_rows = checkpoint(parse_saved_rows(tables["saved_stores"]))

    def archive_source(source: Source) -> None:
        source_rows = filter_by_source(saved_rows, source.name).drop(
            "source_name", "n_values"
        )
        replace_store(flatten_variant(source_rows), f"{migrated_dir}/{source.name}")

    run_concurrently(
        spark,
        lambda: replace_store(
            _find_unreadable_files(tables["saved_stores"]), f"{migrated_dir}/unreadable"
        ),
        *(partial(archive_source, source) for source in SOURCES),
        *(partial(adopt_saved_rows, source, tables) for source in SOURCES),
    )
    return saved_rows.selectExpr(
        "store_file",
        "row_label",
        "source_name",
        f"{KEY} AS record_key",
        "captured",
        "n_values",
    )


def migrate_once(
    spark: SparkSession, store_paths: Mapping[str, str], out_dir: str
) -> None:
    """Load the files at ``store_paths`` into the stores and quarantine unreadable ones, unless already migrated."""
    tables = Tables(spark, out_dir, out_dir)

    def migrate_and_list_unreadable() -> DataFrame:
        tables["saved_stores"] = _load_store_files(spark, store_paths)
        run_concurrently(
            spark, *(partial(adopt_saved_rows, source, tables) for source in SOURCES)
        )
        return _find_unreadable_files(tables["saved_stores"])

    input_fingerprint = "-".join(
        fingerprint(spark, store_paths[source]) for source in sorted(store_paths)
    )
    load_or_build_store(
        spark,
        f"{out_dir}/migrated/unreadable",
        input_fingerprint,
        migrate_and_list_unreadable,
    )
