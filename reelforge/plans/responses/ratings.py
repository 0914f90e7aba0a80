"""Ratings, vote counts and box office grosses extracted directly from the ratings payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.numbers import (
    floor_to_decade,
    dollars,
    four_digit_year,
    mark_score,
)
from reelforge.functions.pairs import pair, pairs_to_map
from reelforge.functions.variants import get_variant_field, get_variant_text
from reelforge.operators.columns import evaluate_once
from reelforge.plans.responses.screening import (
    get_first_valid_responses,
    filter_valid_responses,
)
from reelforge.sources.scratch import materialise, resolve_output_folder
from reelforge.sources.stores import (
    append_store,
    load_store,
    load_upserted,
    upsert_store,
)
from reelforge.sources.tables import read_table
from reelforge.streaming.landing import split_into_batches

RATINGS_TYPE = "array<struct<Source: string, Value: string>>"
MIN_TITLES_TO_CORRELATE = 3

# Reported percentiles and the KLL sketch size, which keeps the rank error below 0.1%.
PERCENTILES = (10, 25, 50, 75, 90, 99)
KLL_SIZE = 8192


def ratings_by_outlet(ratings: Column) -> Column:
    """Convert a ``Ratings`` array to a map from outlet to its last rating, ignoring incomplete entries."""
    complete_entries = F.filter(
        ratings, lambda entry: entry["Source"].isNotNull() & entry["Value"].isNotNull()
    )
    return pairs_to_map(
        F.transform(
            complete_entries, lambda entry: pair(entry["Source"], entry["Value"])
        )
    )


def _read_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = get_variant_field("payload", "Ratings", as_type=RATINGS_TYPE)
    titles = get_first_valid_responses(
        read_table(spark, data_dir, "responses"), "ratings", "tconst", ratings=ratings
    )
    return titles.select("tconst", ratings_by_outlet(F.col("ratings")).alias("marks"))


def explode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title and outlet, with each rating normalised to a 100-point scale."""
    ratings = _read_title_ratings(spark, data_dir).select(
        "tconst", F.explode("marks").alias("outlet", "mark")
    )
    return ratings.withColumn("score", mark_score(F.col("mark")))


def outlet_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement metrics per outlet pair over the titles both rated. Ratings are paired within each payload."""
    scores = F.transform_values("marks", lambda _, rating: mark_score(rating))
    non_null_scores = F.map_filter(scores, lambda _, score: score.isNotNull())
    scored_df = evaluate_once(
        _read_title_ratings(spark, data_dir), "scores", non_null_scores
    )
    outlet_pairs = (
        scored_df.selectExpr("scores", "explode(scores) AS (outlet_a, a)")
        .selectExpr("outlet_a", "a", "explode(scores) AS (outlet_b, b)")
        .filter("outlet_a < outlet_b")
    )
    can_correlate = F.expr(
        f"count(*) >= {MIN_TITLES_TO_CORRELATE} AND min(a) < max(a) AND min(b) < max(b)"
    )
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return outlet_pairs.groupBy("outlet_a", "outlet_b").agg(
        F.count("*").alias("n_titles"),
        F.avg("a").alias("mean_a"),
        F.avg("b").alias("mean_b"),
        F.expr("avg(abs(a - b))").alias("mean_abs_gap"),
        F.when(can_correlate, pearson).alias("correlation"),
    )


def approx_gross_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate domestic gross percentiles per decade, using a KLL sketch that preserves 64-bit precision."""
    grosses = get_first_valid_responses(
        read_table(spark, data_dir, "responses"),
        "ratings",
        "tconst",
        decade=floor_to_decade(
            four_digit_year(F.substring(get_variant_text("payload", "Year"), 1, 4))
        ),
        gross=dollars(get_variant_text("payload", "BoxOffice")),
    ).dropna()
    ranks = F.lit([pct / 100 for pct in PERCENTILES])
    quantiles_df = grosses.groupBy("decade").agg(
        F.count("*").alias("n_titles"),
        F.kll_sketch_get_quantile_bigint(
            F.kll_sketch_agg_bigint("gross", KLL_SIZE), ranks
        ).alias("gross"),
    )
    labelled_df = quantiles_df.withColumn("pct", F.lit(list(PERCENTILES)))
    exploded_df = labelled_df.selectExpr(
        "decade", "n_titles", "inline(arrays_zip(pct, gross))"
    )
    return exploded_df.select("decade", "pct", "n_titles", "gross")


def extract_rating_versions(responses: DataFrame) -> DataFrame:
    """Extract the rating and vote count from every valid ratings response, including refetches."""
    return filter_valid_responses(responses, "ratings").select(
        F.col("request_key").alias("tconst"),
        "seq",
        "run_at",
        get_variant_text("payload", "imdbRating").alias("rating_text"),
        get_variant_text("payload", "imdbVotes").alias("votes_text"),
    )


def _get_latest_values(rows: DataFrame) -> DataFrame:
    values = F.struct("rating_text", "votes_text")
    aggregated_df = rows.groupBy("tconst").agg(
        F.max(F.struct("run_at", "seq", "rating_text", "votes_text")).alias("newest"),
        F.sum("n_runs").alias("n_runs"),
        (F.bool_or("changed") | (F.min(values) != F.max(values))).alias("changed"),
    )
    latest_columns = (
        f"newest.{name}" for name in ("seq", "run_at", "rating_text", "votes_text")
    )
    return aggregated_df.select("tconst", *latest_columns, "n_runs", "changed")


def merge_rating_versions(versions: DataFrame, folder: str, label: str) -> None:
    """Upsert one batch into ``current``. The ``runs`` table tracks the runs already counted for each title."""
    runs = versions.select("tconst", "run_at").distinct()
    existing_runs = load_store(versions.sparkSession, f"{folder}/runs", runs.schema)
    new_runs = append_store(
        runs.join(existing_runs, runs.columns, "left_anti"), f"{folder}/runs", label
    )
    latest_df = _get_latest_values(
        versions.selectExpr("*", "0L AS n_runs", "false AS changed")
    )
    joined_df = latest_df.join(new_runs.groupBy("tconst").count(), "tconst", "left")
    changes = joined_df.withColumn("n_runs", F.coalesce("count", "n_runs")).drop(
        "count"
    )
    upsert_store(changes, f"{folder}/current", ["tconst"], label, _get_latest_values)


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert into ``latest_ratings/``, keeping each title's values from its latest run regardless of arrival order."""
    folder = f"{resolve_output_folder(spark, out_dir)}/latest_ratings"
    versions = materialise(
        extract_rating_versions(read_table(spark, data_dir, "responses"))
    )
    for label, batch in split_into_batches(versions, "seq").items():
        merge_rating_versions(batch, folder, label)
    return load_upserted(spark, f"{folder}/current", ["tconst"])
