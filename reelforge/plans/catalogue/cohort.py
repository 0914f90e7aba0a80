"""Cohort selection: people matching a manually maintained wanted list, and their known-for titles."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import split_comma_list
from reelforge.operators.joins import (
    flag_present,
    flag_contains_any,
    restrict_to_keys,
    salted_join,
)
from reelforge.sources.scratch import materialise
from reelforge.sources.tables import read_table

TITLE_KEY_PREFIX = "tt"


def get_title_key_columns(dump_names: Iterable[str]) -> dict[str, str]:
    """Return the title join key for each title dump. Episodes are keyed by their parent series."""
    return {
        name: "parent_tconst" if name == "title_episode" else "tconst"
        for name in dump_names
        if name != "name_basics"
    }


def _explode_known_for_titles(names_df: DataFrame) -> DataFrame:
    return names_df.select(
        "nconst", F.explode_outer(split_comma_list("known_for_titles")).alias("tconst")
    )


def build_person_title_bridge(names_df: DataFrame) -> DataFrame:
    """Return the distinct ``(nconst, tconst)`` pairs in the title lists. A missing list yields one null title."""
    return _explode_known_for_titles(names_df).distinct()


def known_for(names_df: DataFrame, titles_df: DataFrame, *title_cols: str) -> DataFrame:
    """Return the distinct person-title pairs that have a match in ``titles_df``, enriched with ``title_cols``."""
    matched_df = salted_join(
        _explode_known_for_titles(names_df),
        titles_df.select("tconst", *title_cols),
        "tconst",
    )
    return matched_df.select("nconst", "tconst", *title_cols).distinct()


def person_title_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each person's comma-separated title list into a bridge table, keeping people without titles."""
    return build_person_title_bridge(read_table(spark, data_dir, "name_basics"))


def _filter_wanted_people(
    names_df: DataFrame, wanted_df: DataFrame, exact_keys: bool = False
) -> DataFrame:
    with_titles_df = names_df.filter(
        F.col("known_for_titles").contains(TITLE_KEY_PREFIX)
    )
    name_flagged_df = flag_present(
        with_titles_df,
        F.col("primary_name"),
        wanted_df.select("primary_name"),
        "by_name",
    )
    # Wrapping both the list and the key in commas restricts matches to complete list items.
    delimiter = F.lit("," if exact_keys else "")
    title_list, wanted_key = (
        F.concat(delimiter, column, delimiter)
        for column in ("known_for_titles", "tconst")
    )
    return flag_contains_any(
        name_flagged_df, title_list, wanted_df.select(wanted_key), "by_substring"
    ).filter("by_name OR by_substring")


def select_cohort(
    names_df: DataFrame, wanted_df: DataFrame, exact_keys: bool = False
) -> DataFrame:
    """Return the people who have titles and match the wanted list by name or title key.

    Unless ``exact_keys`` is set, keys match as substrings, so ``tt1`` also matches someone known for ``tt10``.
    """
    return _filter_wanted_people(names_df, wanted_df, exact_keys).select(
        *names_df.columns
    )


def filter_dumps_to_cohort(
    dumps: Mapping[str, DataFrame], wanted_df: DataFrame, exact_keys: bool = False
) -> dict[str, DataFrame]:
    """Filter ``name_basics`` to the cohort, and all other dumps to the cohort's known-for titles."""
    cohort_df = materialise(select_cohort(dumps["name_basics"], wanted_df, exact_keys))
    title_keys_df = _explode_known_for_titles(cohort_df).select("tconst")
    return {
        "name_basics": cohort_df,
        **restrict_to_keys(dumps, title_keys_df, get_title_key_columns(dumps)),
    }


def select_cohort_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort selected by name or exact token match, alongside people who match only by substring."""
    wanted_df = read_table(spark, data_dir, "wanted")
    flagged_df = _filter_wanted_people(
        read_table(spark, data_dir, "name_basics"), wanted_df
    )
    exploded_df = flagged_df.withColumn(
        "item", F.explode(split_comma_list("known_for_titles"))
    )
    people_df = (
        flag_present(exploded_df, F.col("item"), wanted_df.select("tconst"), "by_token")
        .groupBy("nconst")
        .agg(
            *(
                F.bool_or(flag).alias(flag)
                for flag in ("by_name", "by_token", "by_substring")
            ),
            F.count_distinct(F.when(F.col("by_token"), F.col("item")))
            .cast("int")
            .alias("n_wanted"),
        )
    )
    return people_df.selectExpr(
        "nconst",
        "by_name",
        "by_token",
        "by_substring",
        "by_name OR by_token AS in_cohort",
        "n_wanted",
    )
