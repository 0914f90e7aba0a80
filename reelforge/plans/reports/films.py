"""Reports with one row per film, built from the enrichment sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.numbers import four_digit_year
from reelforge.operators.ranking import first_per_key
from reelforge.plans.enrichment.box_office import PRIMARY_RELEASE
from reelforge.plans.enrichment.stores import (
    BOX_OFFICE,
    DETAILS,
    RATINGS,
    SEARCH,
    get_response_rows,
)
from reelforge.sources.scratch import resolve_output_folder
from reelforge.sources.stores import replace_store
from reelforge.sources.tables import Tables, read_table


def get_primary_releases(tables: Tables) -> DataFrame:
    """Return each fetched film's first primary release row, which includes the page-level facts."""
    releases = BOX_OFFICE.report(get_response_rows(BOX_OFFICE, tables))
    return first_per_key(
        releases.filter(F.col("release_group") == PRIMARY_RELEASE), ["tconst"], "row_no"
    )


def _build_master_inputs(tables: Tables) -> list[DataFrame]:
    """Select each source's columns for the master table, with at most one row per ``tconst``."""
    ratings = RATINGS.report(get_response_rows(RATINGS, tables))
    details = DETAILS.report(get_response_rows(DETAILS, tables)).selectExpr(
        "imdb_id AS tconst", "id AS details_id", "budget", "revenue"
    )
    hits = SEARCH.report(get_response_rows(SEARCH, tables))
    return [
        ratings.selectExpr("tconst", "rating_openreelindex AS mark", "box_office"),
        first_per_key(details, ["tconst"], "details_id"),
        hits.groupBy("tconst").agg(
            F.expr("count_if(hit_no > 0) AS n_hits"),
            F.expr("min(IF(strong_match, track_price, NULL)) AS lowest_price"),
        ),
        get_primary_releases(tables).select("tconst", "all_worldwide", "distributor"),
    ]


def film_master_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``film_master/`` with catalogue films left-joined to all four sources, reusing one partitioning."""
    master = read_table(spark, data_dir, "films").selectExpr(
        "tconst", "primary_title", "0 AS n_sources"
    )
    for source_df in _build_master_inputs(Tables(spark, data_dir, out_dir)):
        joined = master.join(
            source_df.withColumn("delivered", F.lit(1)), "tconst", "left"
        )
        master = joined.selectExpr(
            "* EXCEPT (n_sources, delivered)",
            "n_sources + coalesce(delivered, 0) AS n_sources",
        )
    return replace_store(master, f"{resolve_output_folder(spark, out_dir)}/film_master")


def best_search_offer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select each film's best exact-name search hit, ranked by closest release year, then lowest price."""
    offers = get_response_rows(SEARCH, Tables(spark, data_dir, out_dir)).filter(
        "strongmatch AND hit_no > 0"
    )
    years = read_table(spark, data_dir, "films").selectExpr(
        "tconst AS request_key", "start_year"
    )
    year_gap = F.abs(
        four_digit_year(F.substring("releaseDate", 1, 4))
        - four_digit_year(F.col("start_year"))
    )
    sort_key = F.expr(
        "struct(year_gap IS NULL, year_gap, trackPrice IS NULL, trackPrice, hit_no, trackId)"
    )
    best_offers = (
        offers.join(years, "request_key")
        .withColumn("year_gap", year_gap)
        .groupBy("request_key")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("n_offers"))
    )
    return best_offers.selectExpr(
        "request_key AS tconst",
        "best.hit_no",
        "best.trackId AS track_id",
        "best.trackPrice AS track_price",
        "best.year_gap",
        "n_offers",
    )
