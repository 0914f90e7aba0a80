"""Content-based recommendations for the wanted list, using shared people, genres and plot words.

Two sets of weights are learned: a TF-IDF weight per feature from the catalogue, and a weight per
feature kind from how well that kind distinguishes the titles on the wanted list.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.pairs import literal_map
from reelforge.functions.text import split_comma_list, words
from reelforge.functions.variants import get_variant_text
from reelforge.operators.columns import union_all
from reelforge.operators.joins import join_summary, salted_join
from reelforge.operators.ranking import limit_with_position
from reelforge.plans.responses.linking import MISSING_VALUE
from reelforge.plans.responses.screening import get_first_valid_responses
from reelforge.sources.scratch import materialise
from reelforge.sources.tables import Tables

FEATURE_KINDS = ("person", "plot", "genre")
MIN_VARIANCE = 1e-12


def _extract_features(tables: Tables) -> DataFrame:
    plots = get_first_valid_responses(
        tables["responses"],
        "ratings",
        "tconst",
        plot=get_variant_text("payload", "Plot"),
    )
    by_kind = {
        "person": tables["title_principals"].select("tconst", "nconst").distinct(),
        "plot": plots.filter(F.col("plot") != MISSING_VALUE).select(
            "tconst", F.explode(F.array_distinct(words("plot")))
        ),
        "genre": tables["title_basics"].select(
            "tconst", F.explode(F.array_except(split_comma_list("genres"), F.lit([""])))
        ),
    }
    return union_all(
        df.toDF("tconst", "trait").withColumn("kind", F.lit(kind))
        for kind, df in by_kind.items()
    )


def _sum_cosine_similarities(
    features: DataFrame, wanted: DataFrame, n_titles: int
) -> DataFrame:
    """Sum ``cosine`` similarity to the other wanted titles per title and kind, with the top contributing ``trait``.

    A sum of dot products equals one dot product with the summed wanted vectors, which avoids a pairwise join.
    """
    feature_key = ["kind", "trait"]
    idf = features.groupBy(*feature_key).agg(
        F.log1p(n_titles / F.count("*")).alias("weight")
    )
    wanted_features = materialise(
        salted_join(
            join_summary(features, wanted, "tconst", "left_semi"), idf, feature_key
        )
    )
    norms = wanted_features.groupBy("tconst", "kind").agg(
        F.expr("sqrt(sum(weight * weight)) AS length")
    )
    profile = (
        salted_join(wanted_features, norms, ["tconst", "kind"])
        .groupBy(*feature_key)
        .agg(F.expr("sum(weight / length) AS liking"))
    )
    similarities = (
        salted_join(features, idf.join(profile, feature_key, "left"), feature_key)
        .groupBy("tconst", "kind")
        .agg(
            F.expr("sum(weight * liking) / sqrt(sum(weight * weight)) AS cosine"),
            F.expr("max(struct(weight * liking, trait)).trait AS trait"),
        )
        .filter("cosine IS NOT NULL")
    )
    flagged = similarities.join(
        wanted.withColumn("listed", F.lit(True)), "tconst", "left"
    ).fillna({"listed": False})
    return flagged.withColumn("cosine", F.expr("cosine - int(listed)"))


def _compute_kind_weights(similarities: DataFrame, n_titles: int) -> dict[str, float]:
    """Weight each feature kind by one plus the mean z-score of the wanted titles (Fisher's discriminant)."""
    moments = similarities.groupBy("kind").agg(
        F.sum("cosine"),
        F.expr("sum(cosine * cosine)"),
        F.expr("avg(cosine) FILTER (WHERE listed)"),
    )
    weights = dict.fromkeys(FEATURE_KINDS, 1.0)
    for kind, total, sum_squares, wanted_mean in moments.collect():
        mean = total / n_titles
        stddev = math.sqrt(max(sum_squares / n_titles - mean**2, MIN_VARIANCE))
        weights[kind] = (1 + max(wanted_mean - mean, 0) / stddev) / stddev
    return {kind: weight / sum(weights.values()) for kind, weight in weights.items()}


def score_similarity_to_list(
    features: DataFrame, wanted: DataFrame, n_titles: int
) -> DataFrame:
    """Return each unlisted title's similarity ``score`` against ``wanted`` and its top contributing feature."""
    similarities = materialise(_sum_cosine_similarities(features, wanted, n_titles))
    contribution = (
        F.col("cosine")
        * literal_map(_compute_kind_weights(similarities, n_titles))[F.col("kind")]
    )
    scores = (
        similarities.filter("NOT listed")
        .groupBy("tconst")
        .agg(
            F.round(F.sum(contribution), 9).alias("score"),
            F.max(F.struct(contribution, "kind", "trait")).alias("reason"),
        )
    )
    return scores.selectExpr(
        "tconst", "score", "reason.kind AS shared_kind", "reason.trait AS shared_trait"
    )


def recommend_wanted_titles(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the ``k`` titles most similar to the wanted list, each with its top contributing feature."""
    tables = Tables(spark, data_dir)
    titles = tables["title_basics"].select("tconst", "primary_title", "title_type")
    wanted = tables["wanted"].select("tconst").dropna().distinct()
    scores = score_similarity_to_list(
        materialise(_extract_features(tables)), wanted, max(titles.count(), 1)
    )
    top_k = limit_with_position(
        scores.join(titles, "tconst").withColumn("rank", -F.col("score")),
        k,
        ["rank", "tconst"],
    )
    return top_k.select(
        "position", *titles.columns, "score", "shared_kind", "shared_trait"
    )
