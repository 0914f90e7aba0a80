"""Fetch monitoring tables, updated incrementally as responses arrive in ``seq`` order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.attempts import has_failed, split_by_status
from reelforge.operators.joins import salted_join
from reelforge.plans.responses.screening import QUOTA_SOURCE
from reelforge.sources.scratch import resolve_output_folder
from reelforge.sources.stores import load_upserted, upsert_store
from reelforge.sources.tables import read_table
from reelforge.streaming.landing import StreamConsumer

DAILY_QUOTA = 1000
DAY_KEY = ("source_name", "run_date")
ATTEMPT_HISTORY_KEY = ("source_name", "request_key")


def daily_health(responses: DataFrame) -> DataFrame:
    """Count attempts, errors and timeouts per source and day. Supports batch and streaming input."""
    daily_counts = responses.groupBy(
        "source_name", F.col("run_at").cast("date").alias("run_date")
    ).agg(
        F.count("*").alias("n_attempts"),
        F.count_if(has_failed()).alias("n_errors"),
        F.count_if(F.col("http_status").isNull()).alias("n_timeouts"),
    )
    return daily_counts.selectExpr(
        "*",
        "n_errors / n_attempts AS error_share",
        f"IF(source_name = '{QUOTA_SOURCE}', n_attempts / {DAILY_QUOTA}, NULL) AS quota_share",
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert daily counts per source, including ratings quota usage, into ``fetch_health/``.

    The state is one row per source and day, so it needs no watermark and no late row is dropped.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    path = f"{out_dir}/fetch_health"
    responses = read_table(spark, data_dir, "responses").select(
        "seq", "source_name", "http_status", "run_at"
    )
    consumer = StreamConsumer(
        f"{out_dir}/streams/fetch_health",
        lambda batch_df, batch_label: upsert_store(
            batch_df, path, DAY_KEY, batch_label
        ),
        daily_health,
    )
    consumer.catch_up(responses, "seq", landing_dir)
    return load_upserted(spark, path, DAY_KEY, daily_health(responses).schema)


def build_attempt_history(responses: DataFrame) -> DataFrame:
    """Aggregate ``responses`` into one attempt history row per source and request key."""
    attempts = responses.filter("request_key IS NOT NULL")
    last_successes = (
        split_by_status(attempts)[0]
        .groupBy(*ATTEMPT_HISTORY_KEY)
        .agg(F.max("seq").alias("last_success"))
    )
    return (
        salted_join(attempts, last_successes, ATTEMPT_HISTORY_KEY, "left")
        .groupBy(*ATTEMPT_HISTORY_KEY)
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(has_failed()).alias("n_failures"),
            F.min(F.when(~has_failed(), F.col("seq"))).alias("first_success_seq"),
            F.max("seq").alias("last_seq"),
            F.max_by("http_status", "seq").alias("last_status"),
            F.expr("count_if(last_success IS NULL OR seq > last_success)").alias(
                "failure_streak"
            ),
        )
    )


def _merge_attempt_histories(entries: DataFrame) -> DataFrame:
    """Merge each key's stored history with that of the next batch. A new success resets the failure streak."""
    latest_has_success = F.max_by("first_success_seq", "last_seq").isNotNull()
    failure_streak = F.when(
        latest_has_success, F.max_by("failure_streak", "last_seq")
    ).otherwise(F.sum("failure_streak"))
    return entries.groupBy(*ATTEMPT_HISTORY_KEY).agg(
        F.sum("n_attempts").alias("n_attempts"),
        F.sum("n_failures").alias("n_failures"),
        F.min("first_success_seq").alias("first_success_seq"),
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_status", "last_seq").alias("last_status"),
        failure_streak.alias("failure_streak"),
    )


def stream_key_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert each key's attempt history into ``key_ledger/`` to identify keys that fail repeatedly.

    Each batch is pre-aggregated by key before the upsert, so a heavily retried key contributes only one row.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    path = f"{out_dir}/key_ledger"
    responses = read_table(spark, data_dir, "responses").select(
        "seq", *ATTEMPT_HISTORY_KEY, "http_status"
    )

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        upsert_store(
            build_attempt_history(batch_df),
            path,
            ATTEMPT_HISTORY_KEY,
            batch_label,
            _merge_attempt_histories,
        )

    StreamConsumer(f"{out_dir}/streams/key_ledger", upsert_batch).catch_up(
        responses, "seq", landing_dir
    )
    return load_upserted(
        spark,
        path,
        ATTEMPT_HISTORY_KEY,
        build_attempt_history(responses.limit(0)).schema,
    )
