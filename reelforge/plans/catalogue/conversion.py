"""Cast string columns in the raw dumps to numeric types, by schema validation or by type inference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.columns import union_all
from reelforge.operators.profiling import (
    profile_integer_columns,
    is_integral,
    cast_to_integers,
    get_integral_columns,
)
from reelforge.plans.catalogue.build import open_dump
from reelforge.session import map_concurrently, run_concurrently
from reelforge.sources.scratch import resolve_output_folder
from reelforge.sources.stores import load_store, replace_store
from reelforge.sources.tables import DUMPS, read_table
from reelforge.sources.versions import get_latest_version

KEY_COLUMNS = ("nconst", "tconst", "title_id", "parent_tconst")
NUMERIC_COLUMNS = (
    "birth_year death_year is_adult start_year end_year runtime_minutes ordering_no is_original_title "
    "season_number episode_number"
).split()


def _validation_outcome(dump: DataFrame, numeric_columns: list[str]) -> Column:
    has_null_key = F.expr(
        " OR ".join(f"{name} IS NULL" for name in dump.columns if name in KEY_COLUMNS)
    )
    return (
        F.when(has_null_key, "missing_key")
        .when(is_integral(dump, numeric_columns), "accepted")
        .otherwise("bad_number")
    )


def convert_dump(dump: DataFrame, folder: str) -> DataFrame:
    """Cast and write valid rows to ``accepted`` and invalid rows unchanged to ``rejected``, then write ``counts``."""
    numeric_columns = [name for name in dump.columns if name in NUMERIC_COLUMNS]
    validated = dump.withColumn("outcome", _validation_outcome(dump, numeric_columns))
    accepted = cast_to_integers(
        validated.filter("outcome = 'accepted'").drop("outcome"), numeric_columns
    )
    run_concurrently(
        dump.sparkSession,
        lambda: replace_store(accepted, f"{folder}/accepted"),
        lambda: replace_store(
            validated.filter("outcome <> 'accepted'"), f"{folder}/rejected"
        ),
    )
    row_counts = dump.groupBy(*dump.columns).count()
    outcome_counts = row_counts.groupBy(
        _validation_outcome(dump, numeric_columns).alias("outcome")
    ).agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct"))
    return replace_store(outcome_counts, f"{folder}/counts")


def convert_dumps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dump_dir: str | None = None,
) -> DataFrame:
    """Convert the gzip dumps to typed tables under ``converted/``, skipping completed tables on restart."""
    converted_dir = f"{resolve_output_folder(spark, out_dir)}/converted"

    def convert_if_needed(table: str) -> DataFrame:
        if get_latest_version(spark, f"{converted_dir}/{table}/counts"):
            return load_store(spark, f"{converted_dir}/{table}/counts")
        return convert_dump(
            open_dump(spark, data_dir, dump_dir, table), f"{converted_dir}/{table}"
        )

    counts_by_table = map_concurrently(spark, convert_if_needed, DUMPS)
    return union_all(
        counts_by_table[table].select(F.lit(table).alias("table_name"), "*")
        for table in DUMPS
    )


def narrow_integer_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dumps to ``narrowed/`` with integer-only columns cast, and return a profile of every column."""
    narrowed_dir = f"{resolve_output_folder(spark, out_dir)}/narrowed"

    def profile_and_cast(table: str) -> DataFrame:
        dump = read_table(spark, data_dir, table)
        profile = replace_store(
            profile_integer_columns(dump), f"{narrowed_dir}/{table}_profile"
        )
        replace_store(
            cast_to_integers(dump, get_integral_columns(profile)),
            f"{narrowed_dir}/{table}",
        )
        return profile.withColumn("table_name", F.lit(table))

    return union_all(
        map_concurrently(spark, profile_and_cast, DUMPS).values()
    ).selectExpr(
        "table_name",
        "column_name",
        "n_values",
        "n_blocking",
        "IF(n_blocking = 0, 'bigint', 'string') AS result_type",
        "IF(n_blocking = 0, min_value, NULL) AS min_value",
        "IF(n_blocking = 0, max_value, NULL) AS max_value",
    )
