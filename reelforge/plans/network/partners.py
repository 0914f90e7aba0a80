"""Co-occurrence analysis: frequent collaborators and related titles."""

from pyspark.sql import DataFrame, SparkSession

from reelforge.operators.cooccurrence import find_frequent_pairs, find_top_cooccurrences
from reelforge.plans.catalogue.cohort import known_for
from reelforge.sources.tables import read_table


def frequent_collaborators(
    spark: SparkSession, data_dir: str, at_least: int = 3
) -> DataFrame:
    """Find pairs of people co-credited on ``at_least`` titles or more, with the Jaccard similarity of their titles."""
    credits = read_table(spark, data_dir, "title_principals").select("nconst", "tconst")
    return find_frequent_pairs(credits, at_least).selectExpr(
        "a AS nconst_a",
        "b AS nconst_b",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) AS overlap",
    )


def related_titles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each title's top ``k`` related titles, ranked by the number of people known for both."""
    links = known_for(
        read_table(spark, data_dir, "name_basics"),
        read_table(spark, data_dir, "title_basics"),
    )
    return find_top_cooccurrences(links.select("tconst", "nconst"), k).selectExpr(
        "a AS tconst", "position", "b AS related_tconst", "n_shared AS n_people"
    )
