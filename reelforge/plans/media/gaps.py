"""Report which wanted and cohort films are missing from the media library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.columns import union_with_schema_evolution
from reelforge.operators.joins import join_summary
from reelforge.plans.catalogue.build import cohort_person_titles
from reelforge.plans.enrichment.source import KEY
from reelforge.plans.enrichment.stores import SEARCH, get_known_rows
from reelforge.plans.media.sync import match_media_to_titles, plan_sync
from reelforge.sources.scratch import materialise
from reelforge.sources.tables import Tables


def cohort_library_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the file count, uploaded count and lowest exact-match price for each wanted or cohort film."""
    tables = Tables(spark, data_dir, out_dir)
    target_titles = union_with_schema_evolution(
        cohort_person_titles(spark, data_dir).select("tconst"),
        tables["wanted"].selectExpr("tconst", "true AS wanted"),
    )
    title_keys = target_titles.groupBy("tconst").agg(
        F.expr("count(wanted) > 0 AS is_wanted")
    )
    # Filter the catalogue first so that only responses for these films are parsed.
    films = tables["films"] = materialise(
        join_summary(tables["films"], title_keys, "tconst")
    )
    files = materialise(
        join_summary(
            match_media_to_titles(spark, data_dir), films, "tconst", "left_semi"
        )
    )
    file_counts = (
        files.join(plan_sync(files, tables["remote_items"]), "file_path")
        .groupBy("tconst")
        .agg(
            F.count("*").alias("n_files"),
            F.expr("count_if(action = 'exists') AS n_uploaded"),
        )
    )
    offers = (
        get_known_rows(SEARCH, tables, "strongmatch", "trackPrice")
        .groupBy(F.col(KEY).alias("tconst"))
        .agg(
            F.expr("min(IF(strongmatch, trackPrice, NULL)) AS lowest_price"),
            F.count("*").alias("n_answers"),
        )
    )
    joined = films.join(file_counts, "tconst", "left").join(offers, "tconst", "left")
    return joined.fillna(0, ["n_files", "n_uploaded"]).selectExpr(
        *"tconst primary_title is_wanted n_files n_uploaded lowest_price".split(),
        """CASE WHEN n_files > 0 THEN 'held'
                WHEN lowest_price IS NOT NULL THEN 'for_sale'
                WHEN n_answers > 0 THEN 'no_offer'
                ELSE 'unanswered' END AS availability""",
    )
