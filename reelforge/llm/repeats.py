"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A *window* is a substring of the minimum match length. Run-length indexes detect repeated windows;
this module shards the corpus so that identical windows are co-located in one small index.

1. A window's *anchor* is its minimizer, the lowest hash among its shorter seeds, so identical windows
   share an anchor. Windows whose anchor is unique in the corpus cannot repeat and are pruned.
2. Each remaining anchor gets a partition key (``home``) derived from one of the text blocks containing it.
   The anchors of a shared passage mostly get the same key, so the passage is shuffled as one segment.
3. The segments of several partition keys form a shard, whose matching statistics identify repeated windows.
4. A skewed anchor, with too many occurrences for one shard, gets a null partition key. Its distinct segments
   are processed recursively with progressively longer seeds, which spreads them over many keys.
   Periodic text, which stays skewed at any seed length, is first collapsed to one period.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    flatten_bytes,
    map_batches,
    find_run_starts,
    split_batches,
)
from reelforge.llm.run_index import RunLengthIndex
from reelforge.llm.tables import checkpoint_with_row_ids, checkpoint_to_parquet
from reelforge.operators.joins import salted_join

# Tuning parameters that affect performance only, never the result.
# A partition key receives at most CROWD segments per anchor of one block.
CROWD = 256
SHARD_BYTES = 2**19
_BLOCK_BYTES = 2048
_SEED_BYTES = 64
_PERIOD_PROBE_STEP = 8
_POSITION_BITS = 16
_WINDOW_BATCH_SIZE = 2**15


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * GOLDEN_RATIO_64
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def _find_anchor_changes(
    data: np.ndarray, window: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the leftmost minimizer changes position, and each new minimizer's hash."""
    starts, anchors = [], []
    bits = max(_POSITION_BITS, window.bit_length() + 1)
    for chunk_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + window]
        hashes = (
            _rolling_reduce(chunk.astype(np.uint64), seed, _hash_pair) * GOLDEN_RATIO_64
        )
        packed = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _rolling_reduce(packed, window - seed + 1, np.minimum)
        changes = find_run_starts(minimizers)[1 if chunk_start else 0 :]
        starts.append(chunk_start + changes)
        anchors.append(hashes[minimizers[changes] & (2**bits - 1)])
    return np.concatenate(starts), np.concatenate(anchors).view(np.int64)


def _find_anchor_ranges(batches: Batches, window: int, seed: int) -> Iterator[list]:
    """Yield the byte ranges of consecutive windows sharing an anchor, with the anchor's occurrence count in each."""
    for batch in split_batches(batches, "data"):
        data, offsets = flatten_bytes(batch["data"])
        changes, anchors = _find_anchor_changes(data, window, seed)
        boundaries = np.sort(np.concatenate([changes, offsets[:-1]]))
        boundaries = boundaries[find_run_starts(boundaries)]
        rows = np.searchsorted(offsets, boundaries, "right") - 1
        stops = np.minimum(
            np.append(boundaries[1:], len(data)) + window - 1, offsets[rows + 1]
        )
        has_full_window = stops - boundaries >= window
        boundaries, rows, stops = (
            boundaries[has_full_window],
            rows[has_full_window],
            stops[has_full_window],
        )
        anchors = anchors[np.searchsorted(changes, boundaries, "right") - 1]
        starts = boundaries - offsets[rows]
        stops = stops - offsets[rows]
        run_starts = find_run_starts(rows, anchors, starts // _BLOCK_BYTES)
        n_merged = np.diff(run_starts, append=len(rows))
        keys, copies = (
            batch[name].to_numpy()[rows[run_starts]] for name in ("key", "copies")
        )
        yield [
            anchors[run_starts],
            keys,
            starts[run_starts],
            stops[run_starts + n_merged - 1],
            n_merged * copies,
        ]


def _iter_shards(batches: Batches, shard_bytes: int) -> Iterator[list[dict]]:
    """Group segments, already sorted by ``home``, into shards without splitting a partition key across shards."""
    shard, size = [], 0
    for _, segments in groupby(
        (segment for batch in batches for segment in batch.to_pylist()),
        itemgetter("home"),
    ):
        for segment in segments:
            shard.append(segment)
            size += len(segment["data"])
        if size >= shard_bytes:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _find_matching_ranges(
    batches: Batches, window: int, shard_bytes: int
) -> Iterator[list]:
    """Yield the byte ranges whose windows have a match elsewhere in the same shard."""
    for shard in _iter_shards(batches, shard_bytes):
        copies = Counter()
        for segment in shard:
            copies[segment["data"]] += segment["copies"]
        # Index at most two copies of each segment, since a third cannot add a match.
        distinct = list(copies)
        index = RunLengthIndex(
            distinct + [data for data in distinct if copies[data] > 1]
        )
        is_repeated = (
            index.matching_statistics()[: index.offsets[len(distinct)]] >= window
        )
        bounds = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2)
        segment_ids = np.searchsorted(index.offsets, bounds[:, 0], "right") - 1
        ranges = {data: [] for data in distinct}
        for segment_id, (start, stop) in zip(
            segment_ids.tolist(), (bounds - index.offsets[segment_ids, None]).tolist()
        ):
            ranges[distinct[segment_id]].append((start, stop + window - 1))
        matches = [
            (segment["key"], segment["start"] + start, segment["start"] + stop)
            for segment in shard
            for start, stop in ranges[segment["data"]]
        ]
        if matches:
            yield list(zip(*matches))


def _collapse_periodic_runs(
    data: bytes, window: int
) -> Iterator[tuple[int, bytes, int]]:
    """Split a segment into ``(offset, data, collapsed byte count)``, keeping one period's windows per periodic run."""
    consumed = pos = 0
    while pos + window < len(data):
        period = data.find(data[pos : pos + window], pos + 1) - pos
        if period > 0:
            suffix = np.frombuffer(data, np.uint8)[pos:]
            n_windows = (
                int(np.append(suffix[period:] == suffix[:-period], False).argmin())
                + period
                - window
                + 1
            )
            if n_windows >= 2 * period:
                if pos > consumed:
                    yield consumed, data[consumed : pos + window - 1], 0
                yield pos, data[pos : pos + period + window - 1], n_windows - period
                consumed = pos = pos + n_windows
                continue
        pos += _PERIOD_PROBE_STEP
    if consumed + window <= len(data):
        yield consumed, data[consumed:], 0


def _preaggregate_segments(batches: Batches, window: int) -> Iterator[list]:
    """Pre-aggregate periodic text, which stays skewed at any seed length. A collapsed run counts twice."""
    for batch in batches:
        rows = [
            (
                segment["key"],
                segment["start"] + offset,
                data,
                segment["copies"] * (2 if n_collapsed else 1),
                n_collapsed,
            )
            for segment in batch.to_pylist()
            for offset, data, n_collapsed in _collapse_periodic_runs(
                segment["data"], window
            )
        ]
        yield list(zip(*rows))


def _merge_ranges(
    ranges_df: DataFrame, can_merge: Callable[[Column, Column], Column], *fields: str
) -> DataFrame:
    """Collect each text's ranges into a sorted array, merging consecutive ranges that satisfy ``can_merge``."""
    grouped_df = ranges_df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop", *fields))).alias("parts")
    )

    def is_boundary(left: Column, right: Column) -> Column:
        return ~F.coalesce(can_merge(left, right), F.lit(False))

    first_parts = F.filter(
        "parts", lambda part, i: is_boundary(F.get("parts", i - 1), part)
    )
    last_parts = F.filter(
        "parts", lambda part, i: is_boundary(part, F.get("parts", i + 1))
    )
    merged = F.zip_with(
        first_parts, last_parts, lambda first, last: first.withField("stop", last.stop)
    )
    return grouped_df.select("key", merged.alias("ranges"))


def _overlaps_or_adjoins(left: Column, right: Column) -> Column:
    return right.start <= left.stop


def _extract_candidate_segments(
    texts_df: DataFrame, window: int, seed: int, skew_threshold: float
) -> DataFrame:
    """Return ``(key, start, home, data, copies)`` for the segments whose anchors occur more than once."""
    texts_df = texts_df.filter(F.length("data") >= window).select(
        "key", "data", "copies"
    )
    find_ranges = partial(_find_anchor_ranges, window=window, seed=seed)
    ranges_df = checkpoint_to_parquet(
        map_batches(
            texts_df,
            find_ranges,
            "anchor long, key long, start int, stop int, occurrences long",
        )
    )
    partition_key = F.min(
        F.shiftright(F.xxhash64("key"), 1) + F.floor(F.col("start") / _BLOCK_BYTES)
    )
    anchors_df = ranges_df.groupBy("anchor").agg(
        F.sum("occurrences").alias("n"),
        F.when(F.count("*") <= skew_threshold, partition_key).alias("home"),
    )
    assigned_df = salted_join(
        ranges_df, checkpoint_to_parquet(anchors_df.filter("n > 1").drop("n")), "anchor"
    )

    def can_merge(left: Column, right: Column) -> Column:
        same_block = F.floor(left.start / _BLOCK_BYTES) == F.floor(
            right.start / _BLOCK_BYTES
        )
        return (
            (left.home == right.home)
            & (right.start == left.stop - window + 1)
            & same_block
        )

    merged_df = checkpoint_to_parquet(_merge_ranges(assigned_df, can_merge, "home"))
    segments_expr = "transform(ranges, r -> struct(r.start, r.home, substring(data, r.start + 1, r.stop - r.start) AS data))"
    return checkpoint_to_parquet(
        texts_df.join(merged_df.hint("shuffle_hash"), "key").selectExpr(
            "key", f"inline({segments_expr})", "copies"
        )
    )


def _find_repeated_ranges(
    texts_df: DataFrame, window: int, seed: int, *remaining_seeds: int
) -> DataFrame:
    """Return the ``(key, start, stop)`` byte ranges of ``texts_df (key, data, copies)`` in which every window repeats."""
    segments_df = _extract_candidate_segments(
        texts_df, window, seed, CROWD if remaining_seeds else math.inf
    )
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = (
        segments_df.filter("home IS NOT NULL")
        .repartition(n_partitions, "home")
        .sortWithinPartitions("home")
    )
    find_matches = partial(
        _find_matching_ranges, window=window, shard_bytes=SHARD_BYTES
    )
    matches_df = map_batches(
        partitioned_df, find_matches, "key long, start int, stop int"
    )
    skewed_df = segments_df.filter("home IS NULL")
    if skewed_df.isEmpty():
        return matches_df
    preaggregate = partial(_preaggregate_segments, window=window)
    skewed_df = checkpoint_to_parquet(
        map_batches(
            skewed_df,
            preaggregate,
            "key long, shift int, data binary, copies long, folded int",
        )
    )
    distinct_df = checkpoint_with_row_ids(
        skewed_df.groupBy("data").agg(F.sum("copies").alias("copies")), "key"
    )
    segment_ranges_df = _merge_ranges(
        _find_repeated_ranges(distinct_df, window, *remaining_seeds),
        _overlaps_or_adjoins,
    )
    digest = F.unhex(F.sha2("data", 256)).alias("digest")
    ranges_by_digest_df = checkpoint_to_parquet(
        distinct_df.join(segment_ranges_df, "key").select(digest, "ranges")
    )
    joined_df = salted_join(
        skewed_df.select("key", "shift", "folded", digest),
        ranges_by_digest_df,
        "digest",
    )
    exploded_df = joined_df.selectExpr("key", "shift", "folded", "inline(ranges)")
    return matches_df.union(
        exploded_df.selectExpr("key", "shift + start", "shift + stop + folded")
    )


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs at another position.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    ``(start, stop)`` byte offsets into the UTF-8 text, and the ``kept`` bytes. A span may end inside a
    multibyte character; use ``make_valid_utf8(kept)`` to get valid text.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never
    cross document boundaries. Null text is treated as empty, and duplicate rows count as repeated text.
    ``doc_id`` may be null or duplicated, text length is unrestricted, other columns are ignored, and
    empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError(f"a passage has at least one byte: {min_bytes}")
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts_df = checkpoint_with_row_ids(
        docs.select(
            "doc_id", data.alias("data"), F.lit(1).cast("long").alias("copies")
        ),
        "key",
    )
    # Seeds close to the window length prune most of a frequent passage before it is split into single windows.
    # By the last pass, only single-byte runs of different lengths still share an anchor.
    seed_lengths = (
        min(_SEED_BYTES, (min_bytes + 1) // 2),
        min_bytes - min_bytes // 12,
        min_bytes,
        min_bytes,
    )
    spans_df = checkpoint_to_parquet(
        _merge_ranges(
            _find_repeated_ranges(texts_df, min_bytes, *seed_lengths),
            _overlaps_or_adjoins,
        )
    )
    annotated_df = texts_df.join(
        spans_df.hint("shuffle_hash"), "key", "left"
    ).selectExpr("doc_id", "data", "coalesce(ranges, array()) AS spans")
    gaps_expr = """zip_with(concat(array(0), spans.stop), concat(spans.start, array(length(data))),
                       (start, stop) -> string(substring(data, start + 1, stop - start)))"""
    return annotated_df.selectExpr(
        "doc_id",
        "bigint(length(data)) AS n_bytes",
        "spans",
        f"binary(array_join({gaps_expr}, '')) AS kept",
    )
