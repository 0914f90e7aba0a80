"""Build a stratified development sample for cases where a hand-picked cohort is too narrow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.joins import restrict_to_keys
from reelforge.operators.ranking import add_row_numbers
from reelforge.plans.catalogue.build import read_dump_tables
from reelforge.plans.catalogue.cohort import get_title_key_columns
from reelforge.sources.delimited import save_extracts
from reelforge.sources.scratch import resolve_output_folder

DEPENDENT_COUNTS = {
    "title_akas": "n_aliases",
    "title_principals": "n_credits",
    "title_episode": "n_episodes",
}


def sample_titles(titles: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample exactly one in ``one_in`` keys per title type, rounded up. The result depends only on keys and seed."""
    hashed = titles.select(
        "tconst", "title_type", F.xxhash64(F.lit(seed), "tconst").alias("lot")
    )
    ranked = add_row_numbers(hashed, "title_type", ["lot", "tconst"])
    return ranked.filter((F.col("position") - 1) * one_in < F.col("group_size")).select(
        "tconst"
    )


def sample_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic title sample, stratified by type, and its dependent rows to ``sample_extracts/``."""
    dumps = read_dump_tables(spark, data_dir, ("title_basics", *DEPENDENT_COUNTS))
    key_columns = get_title_key_columns(dumps)
    sampled = restrict_to_keys(
        dumps, sample_titles(dumps["title_basics"], one_in, seed), key_columns
    )
    extracts = save_extracts(
        spark, sampled, f"{resolve_output_folder(spark, out_dir)}/sample_extracts"
    )
    report = extracts["title_basics"].select("tconst", "title_type")
    for table, count_column in DEPENDENT_COUNTS.items():
        report = report.join(
            extracts[table]
            .groupBy(key_columns[table])
            .count()
            .toDF("tconst", count_column),
            "tconst",
            "left",
        )
    return report.fillna(0)
