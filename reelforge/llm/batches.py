"""Utilities for processing Arrow batches inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Built = TypeVar("Built")
Batches = Iterator[pa.RecordBatch]

# Processing a slice takes roughly a dozen times its size in memory, which the worker retains for later tasks.
SLICE_BYTES = 2**19
BATCH_BYTES = 2**22

# The SplitMix64 finaliser multipliers, and the odd integer nearest to 2^64 divided by the golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since the JVM and Python worker each buffer a few batches off-heap."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_ddl: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF."""
    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(func, return_ddl)(*columns)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], return_ddl: str
) -> DataFrame:
    """Apply ``func`` via ``mapInArrow``; it must yield the ``return_ddl`` columns as lists, NumPy or Arrow arrays."""
    _limit_arrow_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(return_ddl))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=schema)

    return df.mapInArrow(process_partition, return_ddl)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` (plain data of bounded size) and return a getter that caches ``factory(*args)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths of contiguous ranges to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def split_row_ranges(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into ranges that exceed ``max_bytes`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*find_run_starts(starts // max_bytes).tolist(), len(texts)]
        )
    )


def split_batches(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that ``column`` exceeds ``max_bytes`` by at most one text in each."""
    return (
        batch[rows]
        for batch in batches
        for rows in split_row_ranges(batch[column], max_bytes)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of ``flatten_bytes``, without copying."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudo-random permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one more element."""
    return mix64(hashes * GOLDEN_RATIO_64 + next_values)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: vocabulary hashes (64-bit) and byte sizes, word indices, and word count per text."""

    vocabulary: np.ndarray
    sizes: np.ndarray
    indices: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split on ASCII whitespace; null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    lengths = np.diff(lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()])
    return TokenizedTexts(
        vocabulary,
        pc.binary_length(encoded.dictionary).to_numpy(),
        encoded.indices.to_numpy(),
        lengths,
    )
