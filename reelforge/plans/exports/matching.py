"""Match export ids to catalogue titles by name, the only join key the two datasets share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import match_form
from reelforge.operators.columns import evaluate_once
from reelforge.operators.joins import match_by_name, salted_join
from reelforge.operators.ranking import first_per_key
from reelforge.operators.similarity import find_similar_strings
from reelforge.plans.exports.snapshots import get_latest_export
from reelforge.sources.scratch import materialise, materialise_if_large
from reelforge.sources.tables import FILM_TITLE_TYPE, NULL_MARKER, Tables


def _get_export_titles(tables: Tables) -> DataFrame:
    titled_entries = get_latest_export(tables).filter(
        ~F.col("original_title").isin(NULL_MARKER, "")
    )
    return materialise_if_large(titled_entries.select("id", "original_title"))


def find_matched_ids(tables: Tables) -> DataFrame:
    """Return ids in the latest export that match a catalogue primary title, with the match count in ``n_titles``."""
    return match_by_name(
        _get_export_titles(tables),
        "original_title",
        tables["title_basics"],
        "primary_title",
        "n_titles",
    )


def _find_unmatched_ids(tables: Tables) -> DataFrame:
    primary_titles = (
        tables["title_basics"].selectExpr("primary_title AS original_title").distinct()
    )
    return salted_join(
        _get_export_titles(tables), primary_titles, "original_title", "left_anti"
    )


def match_titles_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export ids to fetch details for: those whose name exactly matches a catalogue title."""
    return find_matched_ids(Tables(spark, data_dir))


def match_export_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ids that have no primary title match on original title, falling back to alias."""
    tables = Tables(spark, data_dir)
    titles = tables["title_basics"]
    aliases = tables["title_akas"].selectExpr(
        "title_id AS tconst", "title AS original_title"
    )
    alternate_titles = titles.selectExpr(
        "tconst", "original_title", "false AS is_alias"
    ).unionByName(
        salted_join(aliases, titles.select("tconst"), "tconst", "left_semi").withColumn(
            "is_alias", F.lit(True)
        )
    )
    matches = alternate_titles.groupBy("original_title", "is_alias").agg(
        F.count_distinct("tconst").alias("n_titles"),
        F.min("tconst").alias("first_tconst"),
    )
    best_matches = first_per_key(matches, ["original_title"], "is_alias")
    return salted_join(
        materialise_if_large(_find_unmatched_ids(tables)),
        best_matches,
        "original_title",
    ).selectExpr(
        "id",
        "original_title",
        "IF(is_alias, 'alias', 'original_title') AS matched_on",
        "n_titles",
        "first_tconst",
    )


def ambiguous_title_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that match multiple (title, id) pairs, computing the join fan-out without generating the pairs."""
    tables = Tables(spark, data_dir)
    title_counts = (
        tables["title_basics"]
        .groupBy(F.col("primary_title").alias("title_name"))
        .agg(
            F.count("*").alias("n_titles"),
            F.count_if(F.col("title_type") == FILM_TITLE_TYPE).alias("n_films"),
        )
    )
    id_counts = (
        get_latest_export(tables)
        .groupBy("original_title")
        .count()
        .toDF("title_name", "n_ids")
    )
    pair_counts = materialise(
        title_counts.join(id_counts, "title_name").withColumn(
            "n_pairs", F.col("n_titles") * F.col("n_ids")
        )
    )
    total_pairs = pair_counts.agg(F.sum("n_pairs")).scalar()
    return pair_counts.filter("n_pairs >= 2").withColumn(
        "pair_share", F.col("n_pairs") / total_pairs
    )


def fuzzy_title_match(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Suggest film titles for ids that fail exact matching because of case, punctuation or spelling."""
    tables = Tables(spark, data_dir)
    unmatched_ids = materialise(
        _find_unmatched_ids(tables).withColumn("a", match_form("original_title"))
    )
    film_titles = evaluate_once(
        tables["films"].select("primary_title").distinct(),
        "b",
        match_form("primary_title"),
    )
    similar_pairs = materialise_if_large(
        find_similar_strings(
            unmatched_ids.select("a"), film_titles.select("b"), threshold
        )
    )
    candidate_matches = salted_join(
        unmatched_ids, salted_join(similar_pairs, film_titles, "b"), "a"
    )
    return candidate_matches.select(
        "id", "primary_title", "original_title", "similarity"
    )
