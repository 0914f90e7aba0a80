"""Column profiles of the enrichment stores, and the box-office store in wide format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.columns import deduplicate_column_names, project, union_all
from reelforge.operators.profiling import parse_money, profile_columns
from reelforge.operators.reshape import collect_map_keys, map_to_columns
from reelforge.plans.enrichment.box_office import DISTRIBUTOR, merge_entry_maps
from reelforge.plans.enrichment.stores import (
    BOX_OFFICE,
    SOURCES,
    get_response_rows,
    fresh_rows,
)
from reelforge.session import map_concurrently
from reelforge.sources.scratch import materialise, resolve_output_folder
from reelforge.sources.stores import replace_store
from reelforge.sources.tables import Tables


def profile_enriched_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of each store's new rows to detect monetary values or links still stored as text."""
    tables = Tables(spark, data_dir)
    dfs_by_source = map_concurrently(
        spark, lambda source: source.widen(fresh_rows(source, tables)), SOURCES
    )
    return union_all(
        profile_columns(df).select(F.lit(source.name).alias("source_name"), "*")
        for source, df in dfs_by_source.items()
    )


def box_office_wide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``box_office_wide/`` with the fetched release rows, pivoted to one column per header and page fact.

    Provenance columns and the ``not found`` distributor are preserved; monetary values are parsed and dashes become null.
    """
    fixed_cols = ["tconst", "row_no", "seq", "search", "captured", DISTRIBUTOR]
    releases = get_response_rows(
        BOX_OFFICE, Tables(spark, data_dir, out_dir)
    ).withColumn("entries", merge_entry_maps())
    df = materialise(project(releases, *fixed_cols, "entries"))
    entry_cols = {
        name: name
        for name in collect_map_keys(df, F.col("entries"))
        if name not in ("", DISTRIBUTOR)
    }
    wide = map_to_columns(
        df, F.col("entries"), deduplicate_column_names(entry_cols, df.columns)
    ).drop("entries")
    return replace_store(
        parse_money(wide), f"{resolve_output_folder(spark, out_dir)}/box_office_wide"
    )
