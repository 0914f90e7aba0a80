"""Operators on an HTTP attempt log with columns ``seq``, ``http_status``, ``final_url`` and ``run_at``."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.dates import truncate_to_hour
from reelforge.operators.joins import join_summary

HTTP_OK = 200


def has_failed() -> Column:
    """Return whether an attempt timed out or received a non-200 status. Never null."""
    return F.expr(f"http_status IS DISTINCT FROM {HTTP_OK}")


def split_by_status(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split attempts into successes (status 200) and failures (everything else)."""
    return responses.filter(f"http_status = {HTTP_OK}"), responses.filter(has_failed())


def find_first_failures(responses: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Return ``first_failure_seq`` for each run with at least one failure."""
    _, failures = split_by_status(responses)
    return failures.groupBy(*run_keys).agg(F.min("seq").alias("first_failure_seq"))


def flag_after_failure(
    responses: DataFrame, failures: DataFrame, run_keys: Sequence[str]
) -> DataFrame:
    """Add ``first_failure_seq`` and ``after_failure``, which is true at or after the run's first failure.

    There may be only a few long runs, so a join is used instead of a window partitioned by run.
    """
    joined = join_summary(responses, failures, list(run_keys), "left")
    return joined.withColumn(
        "after_failure", F.expr("coalesce(seq >= first_failure_seq, false)")
    )


def filter_before_first_failure(
    responses: DataFrame, failures: DataFrame, run_keys: Sequence[str]
) -> DataFrame:
    """Keep attempts before each run's first failure, given ``failures`` from ``find_first_failures``."""
    return (
        flag_after_failure(responses, failures, run_keys)
        .filter("NOT after_failure")
        .select(*responses.columns)
    )


def summarise_runs(
    responses: DataFrame, run_keys: Sequence[str], key: str
) -> DataFrame:
    """Return attempt, error and distinct key counts and the position of the first failure for each run."""
    flagged = flag_after_failure(
        responses, find_first_failures(responses, run_keys), run_keys
    )
    return flagged.groupBy(*run_keys).agg(
        F.count("*").alias("n_attempts"),
        F.count_if(has_failed()).alias("n_errors"),
        F.count_distinct(key).alias("n_keys"),
        F.min("first_failure_seq").alias("first_failure_seq"),
        F.count_if(~F.col("after_failure")).alias("n_before_failure"),
    )


def add_provenance(responses: DataFrame) -> DataFrame:
    """Add ``search`` (the source URL) and ``captured`` (the run's start time, truncated to the hour)."""
    return responses.withColumns(
        {"search": F.col("final_url"), "captured": truncate_to_hour(F.col("run_at"))}
    )


def build_requests(pending: DataFrame, template: str, **values: Column) -> DataFrame:
    """Add ``request_url`` by filling each ``{name}`` in ``template`` from ``values``. Nulls become empty strings."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts += [F.lit(literal), values[name]] if name else [F.lit(literal)]
    return pending.withColumn("request_url", F.concat_ws("", *parts))
