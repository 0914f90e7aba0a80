"""Response log maintenance: validation, run summaries and compaction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.attempts import summarise_runs
from reelforge.plans.responses.screening import RUN_KEY, validate_responses
from reelforge.sources.scratch import materialise_if_large, resolve_output_folder
from reelforge.sources.stores import replace_partitions, replace_store
from reelforge.sources.tables import read_table

# Maximum number of responses with consecutive seq values that are written as one block.
_RESPONSES_PER_BLOCK = 50_000


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Return each response's ``seq`` and ``outcome``: its defect, ``accepted`` (first valid per key) or ``repeat``."""
    validated = materialise_if_large(
        validate_responses(responses).select(
            "seq", "source_name", "request_key", "defect"
        )
    )
    first_valid = (
        validated.filter("defect IS NULL")
        .groupBy("source_name", "request_key")
        .agg(F.min("seq").alias("seq"))
    )
    # Join back on seq, which is unique, to avoid skew from heavily retried request keys.
    flagged = validated.join(
        first_valid.selectExpr("seq", "'accepted' AS first"), "seq", "left"
    )
    return flagged.selectExpr("seq", "coalesce(defect, first, 'repeat') AS outcome")


def classify_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each enrichment response an outcome and write it to ``classified/`` as accepted or quarantined."""
    responses = read_table(spark, data_dir, "responses")
    with_outcomes = responses.join(response_outcomes(responses), "seq")
    classified = with_outcomes.withColumn(
        "shelf", F.expr("IF(outcome = 'accepted', 'accepted', 'quarantine')")
    )
    stored = replace_store(
        classified,
        f"{resolve_output_folder(spark, out_dir)}/classified",
        folders=["shelf", "source_name"],
    )
    return stored.select("seq", "source_name", "request_key", "outcome")


def fetch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the attempts, errors and first failure of each fetch run."""
    return summarise_runs(
        read_table(spark, data_dir, "responses"), RUN_KEY, "request_key"
    )


def deduplicate_responses(
    responses: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate responses on all columns except ``seq``, keeping the lowest ``seq`` and adding ``n_copies``.

    Duplicates are counted by content hash, so bodies are shuffled only once, to merge in the counts.
    That shuffle also repartitions the rows by ``partition_cols`` in blocks of bounded size.
    """
    content_cols = [
        name for name in responses.columns if name not in ("seq", *partition_cols)
    ]
    digest = F.sha2(
        F.to_json(
            F.array(*(F.sha2(F.col(name).cast("string"), 256) for name in content_cols))
        ),
        256,
    )
    by_digest = responses.groupBy(*partition_cols, digest.alias("digest"))
    copy_counts = by_digest.agg(
        F.min("seq").alias("seq"), F.count("*").alias("n_copies")
    ).drop("digest")
    unioned = responses.unionByName(copy_counts, allowMissingColumns=True)
    blocks = unioned.withColumn(
        "block", F.expr(f"seq DIV {_RESPONSES_PER_BLOCK}")
    ).repartition(*partition_cols, "block")
    merged = blocks.groupBy(*partition_cols, "block", "seq").agg(
        *(F.max(name).alias(name) for name in (*content_cols, "n_copies"))
    )
    return merged.filter("n_copies IS NOT NULL").select(*responses.columns, "n_copies")


def compact_response_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[date | str] | None = None,
) -> DataFrame:
    """Write the deduplicated log to ``compacted/``, partitioned by source and date, optionally only for ``days``."""
    responses = read_table(spark, data_dir, "responses")
    if days is not None:
        day_starts = [f"TIMESTAMP_NTZ '{date.fromisoformat(str(day))}'" for day in days]
        predicates = [
            f"run_at >= {start} AND run_at < {start} + INTERVAL 1 DAY"
            for start in day_starts
        ]
        responses = responses.filter(" OR ".join(predicates) or "false")
    partition_cols = ["source_name", "run_date"]
    deduplicated = deduplicate_responses(
        responses.withColumn("run_date", F.col("run_at").cast("date")), partition_cols
    )
    with_sizes = deduplicated.withColumn(
        "body_bytes", F.octet_length("body").cast("bigint")
    )
    stored = replace_partitions(
        with_sizes, f"{resolve_output_folder(spark, out_dir)}/compacted", partition_cols
    )
    return stored.select(
        "seq",
        "source_name",
        "request_key",
        "http_status",
        "run_date",
        "body_bytes",
        "n_copies",
    )
