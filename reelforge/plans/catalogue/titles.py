"""Aggregations over a title's child tables: episodes and aliases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.numbers import parse_digits
from reelforge.operators.joins import salted_join
from reelforge.sources.scratch import materialise_if_large
from reelforge.sources.tables import read_table

DISPLAY_ALIAS = "display"


def _parse_int(column: str) -> Column:
    return parse_digits(F.col(column), at_most=9).cast("int")


def series_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate episodes by series and season, with total runtime and counts of missing and duplicate numbers."""
    titles = read_table(spark, data_dir, "title_basics")
    episodes = read_table(spark, data_dir, "title_episode").filter(
        "parent_tconst IS NOT NULL"
    )
    episode_stats = (
        episodes.join(
            titles.select("tconst", _parse_int("runtime_minutes").alias("minutes")),
            "tconst",
            "left",
        )
        .withColumns(
            {"season": _parse_int("season_number"), "no": _parse_int("episode_number")}
        )
        .groupBy("parent_tconst", "season", "no")
        .agg(F.count("*").alias("n"), F.sum("minutes").alias("minutes"))
    )
    seasons = episode_stats.groupBy("parent_tconst", "season").agg(
        F.sum("n").alias("n_episodes"),
        F.max("no").alias("last_episode"),
        F.expr("coalesce(max(no), 0) - count_if(no > 0)").alias("n_missing"),
        F.count_if(F.expr("no IS NOT NULL AND n > 1")).alias("n_repeated"),
        F.sum("minutes").alias("total_minutes"),
    )
    series = titles.selectExpr(
        "tconst AS parent_tconst", "primary_title AS series_title"
    )
    seasons_with_titles = salted_join(
        materialise_if_large(seasons), series, "parent_tconst", "left"
    )
    return seasons_with_titles.select(
        "parent_tconst", "season", "series_title", *seasons.columns[2:]
    )


def localised_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name per title and region, preferring display aliases and breaking ties by listing order."""
    aliases = read_table(spark, data_dir, "title_akas").filter(
        "title IS NOT NULL AND region_code IS NOT NULL"
    )
    position = parse_digits(F.col("ordering_no"))
    sort_key = F.struct(
        ~F.col("alias_types").eqNullSafe(DISPLAY_ALIAS),
        position.isNull(),
        position,
        "title",
    )
    local_titles = aliases.groupBy(
        F.col("title_id").alias("tconst"), "region_code"
    ).agg(
        F.min(sort_key)["title"].alias("local_title"),
        F.count_distinct("title").alias("n_names"),
    )
    titles = read_table(spark, data_dir, "title_basics").select(
        "tconst", "primary_title"
    )
    return salted_join(materialise_if_large(local_titles), titles, "tconst").selectExpr(
        *local_titles.columns, "local_title IS DISTINCT FROM primary_title AS differs"
    )
