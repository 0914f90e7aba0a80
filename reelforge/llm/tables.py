"""Read the corpus tables of a data folder, and write intermediate tables between operator steps."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import quoted
from reelforge.sources.folders import remove_temp_folder
from reelforge.sources.scratch import new_scratch_path, repartition_if_small

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions to use all cores."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Return a deterministic fold: the CRC-32 of the id's decimal string, modulo ``n_folds``; null for a null id."""
    return F.crc32(F.col(id_col).cast("string")) % n_folds


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with temporary columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch folder, where it survives executor loss, and read it back.

    Its shuffle files are no longer needed afterwards, so Spark is told to remove them immediately.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession))


class StagingTable:
    """A table that a later step replaces. It is written part by part, so only one part's shuffle is on disk."""

    def __init__(self, parts: Sequence[DataFrame]):
        self._spark = parts[0].sparkSession
        self._folders = [new_scratch_path(self._spark) for _ in parts]
        self.rows = reduce(
            DataFrame.unionByName, map(_write_and_read, parts, self._folders)
        )

    def discard(self) -> None:
        """Delete this table's scratch folders."""
        for folder in self._folders:
            remove_temp_folder(self._spark, folder)


def checkpoint_with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique id to each row and checkpoint to Parquet, so the ids are stable across reads."""
    return checkpoint_to_parquet(df.withColumn(id_col, F.monotonically_increasing_id()))


def sample_by_label(
    docs: DataFrame, labels: DataFrame, quality: int, max_rows: int
) -> DataFrame:
    """Return ``(doc_id, text)`` for up to ``max_rows`` ids labelled with ``quality``, sampled by hash.

    Null ids, null labels and ids with conflicting labels are excluded. Limiting the number of ids
    makes them safe to broadcast, so no text is shuffled.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL").groupBy("doc_id")
    matching_ids = labels_by_doc.agg(
        F.bool_and(F.col("quality") == quality).alias("agreed")
    ).filter("agreed")
    sampled_ids = (
        matching_ids.select("doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
