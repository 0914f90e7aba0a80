"""Resumable streaming versions of the four enrichment jobs. Responses must arrive in ``seq`` order.

Completed keys are tracked in the store itself, so no state expires and no watermark is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.plans.enrichment.details import CERTIFICATE_FIELD
from reelforge.plans.enrichment.source import Source
from reelforge.plans.enrichment.stores import (
    BOX_OFFICE,
    DETAILS,
    RATINGS,
    SEARCH,
    store_path,
    stored_rows,
    get_unsaved_candidates,
    update_store,
)
from reelforge.plans.responses.screening import (
    QUOTA_SOURCE,
    RUN_KEY,
    filter_by_source,
    find_quota_stops,
)
from reelforge.sources.scratch import materialise, resolve_output_folder, scratch_scope
from reelforge.sources.stores import append_store, load_store
from reelforge.sources.tables import Tables
from reelforge.streaming.landing import StreamConsumer


def _accumulate_quota_stops(
    batch_df: DataFrame, path: str, batch_label: str
) -> DataFrame:
    """Append this batch's quota stops and return the earliest so far per run, since a run may span batches."""
    append_store(find_quota_stops(batch_df), path, batch_label)
    return (
        load_store(batch_df.sparkSession, path)
        .groupBy(*RUN_KEY)
        .agg(F.min("first_failure_seq").alias("first_failure_seq"))
    )


def enrich_incrementally(
    source: Source, candidates: DataFrame, out_dir: str
) -> StreamConsumer:
    """Build a response consumer that appends each micro-batch's new rows to the source's store."""
    stream_dir = f"{out_dir}/streams/enrich_{source.name}"

    def enrich_batch(batch_df: DataFrame, batch_label: str) -> None:
        with scratch_scope(batch_df.sparkSession):
            quota_stops = (
                _accumulate_quota_stops(
                    batch_df, f"{stream_dir}/quota_stops", batch_label
                )
                if source.name == QUOTA_SOURCE
                else None
            )
            update_store(
                source,
                candidates,
                batch_df,
                store_path(out_dir, source),
                quota_stops,
                batch_label,
            )

    return StreamConsumer(stream_dir, enrich_batch)


def _run_enrichment_stream(
    source: Source,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    landing_dir: str | None,
) -> DataFrame:
    out_dir = resolve_output_folder(spark, out_dir)
    tables = Tables(spark, data_dir, out_dir)
    consumer = enrich_incrementally(
        source, materialise(get_unsaved_candidates(source, tables)), out_dir
    )
    consumer.catch_up(
        filter_by_source(tables["responses"], source.name), "seq", landing_dir
    )
    return stored_rows(source, tables).filter("seq IS NOT NULL")


def stream_enrich_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest ratings incrementally, tracking across batches which runs have hit their quota."""
    return RATINGS.report(
        _run_enrichment_stream(RATINGS, spark, data_dir, out_dir, landing_dir)
    )


def stream_enrich_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest detail payloads incrementally, with schema evolution for fields the source adds mid-stream."""
    return DETAILS.report(
        _run_enrichment_stream(DETAILS, spark, data_dir, out_dir, landing_dir),
        certificate_code=CERTIFICATE_FIELD,
    )


def stream_enrich_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest search hits incrementally; a key that failed in one batch can complete in a later one."""
    return SEARCH.report(
        _run_enrichment_stream(SEARCH, spark, data_dir, out_dir, landing_dir)
    )


def stream_enrich_box_office(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest release rows as pages arrive; each film's rows are written atomically."""
    return BOX_OFFICE.report(
        _run_enrichment_stream(BOX_OFFICE, spark, data_dir, out_dir, landing_dir)
    )
