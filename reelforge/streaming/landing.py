"""Process all available files in a landing directory, or replay a table as a file stream."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.session import with_settings
from reelforge.sources.folders import exists, read_note
from reelforge.sources.scratch import checkpoint

DEFAULT_LANDING_BATCHES = 3

# Bounds the work lost when a stream is interrupted. Files are batched in arrival order.
FILES_PER_BATCH = 1000

# Spark keeps one state store per shuffle partition, and a cluster's usual count is far too high for small state.
STATE_PARTITIONS = 4


def split_into_batches(
    df: DataFrame, order_col: str, n_batches: int = DEFAULT_LANDING_BATCHES
) -> dict[str, DataFrame]:
    """Split ``df`` into consecutive ranges of the integer column ``order_col``, keyed by range label."""
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
    if min_value is None:
        return {"empty": df}
    boundaries = sorted(
        {
            min_value + (max_value + 1 - min_value) * i // n_batches
            for i in range(n_batches + 1)
        }
    )
    ranges = [(start, end - 1) for start, end in zip(boundaries, boundaries[1:])]
    return {
        f"{first}-to-{last}": df.filter(F.col(order_col).between(first, last))
        for first, last in ranges
    }


def _resume_landing(df: DataFrame, order_col: str, landing_dir: str) -> DataFrame:
    """Backfill a partially written batch so its rows still share a micro-batch, and return the remaining rows."""
    landed_df = df.sparkSession.read.schema(df.schema).parquet(landing_dir)
    high_water_mark = landed_df.agg(F.max(order_col)).first()[0]
    if high_water_mark is None:
        return df
    df.filter(F.col(order_col) <= high_water_mark).join(
        landed_df, order_col, "left_anti"
    ).write.mode("append").parquet(landing_dir)
    return df.filter(F.col(order_col) > high_water_mark)


@dataclass(frozen=True)
class StreamConsumer:
    """A Parquet file stream consumer that keeps its checkpoint under ``folder``.

    ``apply_batch`` receives each micro-batch with a label that is stable across retries after a
    failure, which enables exactly-once writes. If ``aggregate``, a low-cardinality streaming
    aggregation, is set, it receives that aggregation's updated rows instead.
    """

    folder: str
    apply_batch: Callable[[DataFrame, str], object]
    aggregate: Callable[[DataFrame], DataFrame] | None = None

    def drain(
        self,
        template_df: DataFrame,
        landing_dir: str,
        files_per_batch: int | None = FILES_PER_BATCH,
    ) -> None:
        """Process all files not seen by earlier runs, using the schema of ``template_df``, then stop."""
        spark, checkpoint_dir = template_df.sparkSession, f"{self.folder}/progress"
        if self.aggregate:
            spark = with_settings(
                spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(read_note(spark, f"{checkpoint_dir}/metadata"))["id"]
            # An aggregation commits its state only when the batch is evaluated, which a retry might skip.
            self.apply_batch(
                checkpoint(batch_df) if self.aggregate else batch_df,
                f"{stream_id}-{batch_id}",
            )

        read_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        stream = (
            spark.readStream.schema(template_df.schema)
            .options(**read_options)
            .parquet(landing_dir)
        )
        writer = (
            self.aggregate(stream) if self.aggregate else stream
        ).writeStream.outputMode("update")
        writer.foreachBatch(process_batch).trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        ).awaitTermination()

    def replay(self, df: DataFrame, order_col: str) -> None:
        """Write pending rows of ``df`` to the landing directory in batches, restarting the stream for each."""
        landing_dir = f"{self.folder}/landing"
        if exists(df.sparkSession, landing_dir):
            df = _resume_landing(df, order_col, landing_dir)
        for batch_df in split_into_batches(df, order_col).values():
            batch_df.write.mode("append").parquet(landing_dir)
            # Files from a single write arrive in arbitrary order, so they must share a micro-batch.
            self.drain(df, landing_dir, files_per_batch=None)

    def catch_up(self, df: DataFrame, order_col: str, landing_dir: str | None) -> None:
        """Process new files in ``landing_dir`` if it is given; otherwise replay ``df``."""
        if landing_dir:
            self.drain(df, landing_dir)
        else:
            self.replay(df, order_col)
