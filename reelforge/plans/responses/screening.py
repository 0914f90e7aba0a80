"""Shared validation rules for ingested responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.variants import get_variant_text
from reelforge.operators.attempts import (
    find_first_failures,
    flag_after_failure,
    has_failed,
    split_by_status,
    filter_before_first_failure,
)
from reelforge.operators.documents import is_too_deep, parse_json_objects
from reelforge.operators.joins import salted_join, filter_by_sequence_numbers
from reelforge.operators.ranking import first_per_key
from reelforge.sources.scratch import is_small

SOURCE_NAMES = ("ratings", "details", "search", "boxoffice")
JSON_SOURCES = ("ratings", "details", "search")
RUN_KEY = ("source_name", "run_at")

# The source whose first failure means that the run's quota is exhausted, and the JSON fields that
# its responses must contain to describe a title.
QUOTA_SOURCE = "ratings"
REQUIRED_FIELDS = ("Title", "imdbID")


def filter_by_source(responses: DataFrame, *sources: str) -> DataFrame:
    """Return the responses from the given sources."""
    return responses.filter(F.col("source_name").isin(*sources))


def filter_successful(responses: DataFrame, *sources: str) -> DataFrame:
    """Return the HTTP 200 responses from the given sources."""
    return split_by_status(filter_by_source(responses, *sources))[0]


def find_quota_stops(responses: DataFrame) -> DataFrame:
    """Return the runs that exhausted their quota, each with its ``first_failure_seq``."""
    return find_first_failures(filter_by_source(responses, QUOTA_SOURCE), RUN_KEY)


def _has_required_fields() -> Column:
    has_title, has_imdb_id = (
        get_variant_text("payload", name).isNotNull() for name in REQUIRED_FIELDS
    )
    return has_title & has_imdb_id


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return all enrichment responses with a ``defect`` column naming the first failed check, or null if valid."""
    flagged_df = flag_after_failure(
        filter_by_source(responses, *SOURCE_NAMES), find_quota_stops(responses), RUN_KEY
    )
    is_json = F.col("source_name").isin(*JSON_SOURCES)
    parsed_df = parse_json_objects(
        flagged_df, F.when(is_json & ~has_failed(), F.col("body"))
    )
    parse_error = F.when(is_too_deep(F.col("body")), "too_deep").otherwise("malformed")
    defect = (
        F.when(has_failed(), "failed")
        .when(F.col("after_failure"), "after_quota")
        .when(F.col("request_key").isNull(), "no_key")
        .when(is_json & F.col("payload").isNull(), parse_error)
        .when(
            (F.col("source_name") == QUOTA_SOURCE) & ~_has_required_fields(),
            "no_result",
        )
    )
    return parsed_df.select(*responses.columns, defect.alias("defect"))


def filter_valid_responses(
    responses: DataFrame, source: str, quota_stops: DataFrame | None = None
) -> DataFrame:
    """Return one source's valid responses, with JSON bodies parsed into ``payload``.

    Applies the rules of ``validate_responses`` as filters, so predicate pushdown drops most invalid
    rows before parsing. Pass ``quota_stops`` if ``responses`` is only a subset of the log.
    """
    df = filter_successful(responses, source).filter("request_key IS NOT NULL")
    if source == QUOTA_SOURCE:
        df = filter_before_first_failure(
            df,
            find_quota_stops(responses) if quota_stops is None else quota_stops,
            RUN_KEY,
        )
    if source in JSON_SOURCES:
        df = parse_json_objects(df, F.col("body")).filter("payload IS NOT NULL")
    return df.filter(_has_required_fields()) if source == QUOTA_SOURCE else df


def filter_valid_for_keys(
    keys: DataFrame,
    responses: DataFrame,
    source: str,
    quota_stops: DataFrame | None = None,
    first_only: bool = True,
) -> DataFrame:
    """Return valid responses, including at least the first for each of ``keys`` (all if ``first_only`` is false).

    Candidates are selected using only the narrow columns, so bodies for other keys are not parsed
    and mostly not read. A small log is cheaper to parse in full, so it is not filtered by key.
    """
    quota_stops = find_quota_stops(responses) if quota_stops is None else quota_stops
    if is_small(responses):
        return filter_valid_responses(responses, source, quota_stops)
    successful_df = filter_successful(responses, source)
    candidates = salted_join(
        successful_df.select("request_key", "seq"),
        keys.select("request_key"),
        "request_key",
        "left_semi",
    )
    if first_only and source not in JSON_SOURCES:
        candidates = first_per_key(candidates, ["request_key"], "seq")
    return filter_valid_responses(
        filter_by_sequence_numbers(successful_df, candidates.select("seq")),
        source,
        quota_stops,
    )


def get_first_valid_responses(
    responses: DataFrame, source: str, key_alias: str, **fields: Column
) -> DataFrame:
    """Return each key as ``key_alias`` with ``fields`` from its first valid response, without shuffling bodies."""
    aliased_columns = (column.alias(name) for name, column in fields.items())
    extracted_df = filter_valid_responses(responses, source).select(
        F.col("request_key").alias(key_alias), "seq", *aliased_columns
    )
    return first_per_key(extracted_df, [key_alias], "seq").drop("seq")
