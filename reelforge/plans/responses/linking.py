"""Resolve title and person references in payloads to catalogue keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import split_comma_list
from reelforge.functions.variants import get_variant_text
from reelforge.operators.joins import join_summary, salted_join
from reelforge.plans.responses.screening import get_first_valid_responses
from reelforge.sources.scratch import (
    materialise,
    materialise_and_count,
    materialise_if_large,
    resolve_output_folder,
)
from reelforge.sources.stores import replace_store
from reelforge.sources.tables import read_table

MISSING_VALUE = "N/A"

# Person keys with more names than this are joined by name rather than through credits, to limit fan-out.
MANY_NAMES = 16


def title_id_crosswalk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate name-based links against each details payload's title key and write confirmed links to ``id_map/``."""
    titles = read_table(spark, data_dir, "title_basics")
    payloads = materialise(
        get_first_valid_responses(
            read_table(spark, data_dir, "responses"),
            "details",
            "details_key",
            claimed_tconst=F.nullif(get_variant_text("payload", "imdb_id"), F.lit("")),
            name=get_variant_text("payload", "original_title"),
        )
    )
    referenced_titles = (
        payloads.groupBy("claimed_tconst")
        .agg(F.count("*").alias("n_claims"))
        .join(
            titles.selectExpr(
                "tconst AS claimed_tconst", "primary_title", "true AS known"
            ),
            "claimed_tconst",
            "left",
        )
    )
    name_counts = titles.groupBy("primary_title").count().toDF("name", "n_namesakes")
    joined = materialise_if_large(
        salted_join(payloads, referenced_titles, "claimed_tconst", "left")
    )
    match_status = (
        F.when(F.col("claimed_tconst").isNull(), "unlinked")
        .when(F.col("known").isNull(), "unknown_title")
        .when(F.col("primary_title") == F.col("name"), "confirmed")
        .otherwise("other_name")
    )
    classified = joined.withColumn("verdict", match_status)
    confirmed = classified.filter("verdict = 'confirmed'").selectExpr(
        "details_key", "claimed_tconst AS tconst"
    )
    replace_store(confirmed, f"{resolve_output_folder(spark, out_dir)}/id_map")
    with_counts = salted_join(classified, name_counts, "name", "left").fillna(0)
    return with_counts.select(
        "details_key", "claimed_tconst", "verdict", "n_namesakes", "n_claims"
    )


def _match_cast_to_credits(
    cast: DataFrame, people: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return ``(tconst, actor_name, nconst)`` rows covering at least every cast name that matches a credited person.

    Joining from credits to names avoids fan-out on common names. Person keys with more than
    ``MANY_NAMES`` names would fan out their credits, so those keys are joined by name instead.
    """
    skewed_keys, n_skewed = materialise_and_count(
        people.groupBy("nconst").count().filter(F.col("count") > MANY_NAMES)
    )
    if not n_skewed:
        return salted_join(credits, people, "nconst")
    by_credit = salted_join(
        credits, join_summary(people, skewed_keys, "nconst", "left_anti"), "nconst"
    )
    by_name = salted_join(
        cast, join_summary(people, skewed_keys, "nconst", "left_semi"), "actor_name"
    )
    return by_credit.unionByName(
        by_name.join(credits, ["tconst", "nconst"], "left_semi")
    )


def resolve_cast_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve free-text actor names in ratings payloads to person keys, using credits to disambiguate."""
    responses = read_table(spark, data_dir, "responses")
    payloads = get_first_valid_responses(
        responses, "ratings", "tconst", actors=get_variant_text("payload", "Actors")
    )
    actors = F.array_except(
        F.transform(split_comma_list("actors"), lambda name: F.trim(name)),
        F.lit(["", MISSING_VALUE]),
    )
    cast = materialise(payloads.select("tconst", F.explode(actors).alias("actor_name")))

    names = read_table(spark, data_dir, "name_basics").selectExpr(
        "nconst", "primary_name AS actor_name"
    )
    people = materialise_if_large(names.dropna().distinct())
    principals = read_table(spark, data_dir, "title_principals")
    credits = materialise_if_large(principals.select("tconst", "nconst").distinct())
    credit_matches = (
        _match_cast_to_credits(cast, people, credits)
        .groupBy("tconst", "actor_name")
        .agg(F.count("*").alias("n_credited"), F.min("nconst").alias("credited"))
    )
    name_counts = people.groupBy("actor_name").agg(
        F.count("*").alias("n_namesakes"), F.min("nconst").alias("namesake")
    )
    with_counts = salted_join(cast, name_counts, "actor_name", "left").join(
        credit_matches, ["tconst", "actor_name"], "left"
    )
    return with_counts.fillna(0).selectExpr(
        "tconst",
        "actor_name",
        "CASE WHEN n_credited = 1 THEN credited WHEN n_namesakes = 1 THEN namesake END AS nconst",
        "n_namesakes",
        "n_credited",
    )
