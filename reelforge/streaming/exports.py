"""Streaming upserts into the table of all ids ever exported. Export lines may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.dates import export_date
from reelforge.operators.columns import evaluate_once
from reelforge.plans.exports.snapshots import parse_export_lines
from reelforge.sources.scratch import resolve_output_folder
from reelforge.sources.stores import load_upserted, upsert_store
from reelforge.sources.tables import read_table
from reelforge.streaming.landing import StreamConsumer


def _parse_observations(lines: DataFrame) -> DataFrame:
    dated_lines = evaluate_once(lines, "day", export_date(F.col("export_file"))).filter(
        "day IS NOT NULL"
    )
    return parse_export_lines(dated_lines).selectExpr(
        "id",
        "day AS first_seen",
        "day AS last_seen",
        "line_id",
        "original_title",
        "popularity",
    )


def _merge_observations(sightings: DataFrame) -> DataFrame:
    """Merge to one row per id. The output can be merged again, so arrival order does not affect the result."""
    latest_record = F.max(
        F.struct("last_seen", "line_id", "original_title", "popularity")
    )
    merged = sightings.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"), latest_record.alias("newest")
    )
    return merged.select("id", "first_seen", "newest.*")


def stream_export_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert each id's latest title into ``export_ids/``; a late-arriving older file never overwrites it."""
    out_dir = resolve_output_folder(spark, out_dir)
    path = f"{out_dir}/export_ids"
    lines = read_table(spark, data_dir, "export_lines")

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        upsert_store(
            _merge_observations(_parse_observations(batch_df)),
            path,
            ["id"],
            batch_label,
            _merge_observations,
        )

    StreamConsumer(f"{out_dir}/streams/export_ids", upsert_batch).catch_up(
        lines, "line_id", landing_dir
    )
    export_ids = load_upserted(spark, path, ["id"], _parse_observations(lines).schema)
    return export_ids.select(
        "id", "original_title", "popularity", "first_seen", "last_seen"
    )
