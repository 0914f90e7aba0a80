"""Exact top-k inner-product search using block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are sorted by id and grouped into small *blocks*. A *term* is a signed dimension, and each
block stores its maximum for every term. The query-weighted sum of these maxima is an upper bound on
the block's scores. A query scans blocks in descending bound order, scores each using its forward
index, and stops once the bound falls below its k-th best score.

Blocks are packed into *shards* and queries into *batches*, both of bounded size. A shuffle join
pairs every batch with every shard, so neither side is broadcast or collected.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import Batches, map_batches
from reelforge.llm.tables import checkpoint_with_row_ids, checkpoint_to_parquet
from reelforge.operators.ranking import top_k_per_group

# Tuning parameters; these affect performance but not results.
BLOCK_ROWS = 16
SHARD_ROWS = 8192
QUERIES_AT_ONCE = 2048

_NO_SCORE = np.iinfo(np.int64).min


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``; null, infinite and NaN components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.select("vec_id", "vector").filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``width`` components."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def build_block_index(vectors_df: DataFrame) -> DataFrame:
    """Index ``(vec_id, vector)`` rows as one row per shard: its ``ids``, ``forward`` index and block ``maxima``."""
    block_rows, shard_rows = BLOCK_ROWS, SHARD_ROWS

    def build_shards(batches: Batches) -> Iterator[list]:
        for shard in (
            batch[i : i + shard_rows]
            for batch in batches
            for i in range(0, len(batch), shard_rows)
        ):
            width = max(1, shard["vector"].value_lengths().to_numpy().max())
            forward = np.pad(
                _to_padded_matrix(shard["vector"], width),
                [(0, -len(shard) % block_rows), (0, 0)],
                "edge",
            )
            blocks = forward.reshape(-1, block_rows, width)
            maxima = np.hstack([blocks.max(axis=1), -blocks.min(axis=1)])
            yield [
                [shard["vec_id"].to_numpy()],
                [width],
                [forward.ravel()],
                [maxima.ravel()],
            ]

    sorted_df = (
        _filter_valid_vectors(vectors_df)
        .repartitionByRange("vec_id")
        .sortWithinPartitions("vec_id")
    )
    return checkpoint_to_parquet(
        map_batches(
            sorted_df,
            build_shards,
            "ids array<long>, width int, forward array<long>, maxima array<long>",
        )
    )


def _select_exact_dtype(queries: np.ndarray, blocks: np.ndarray) -> type:
    """Return the fastest dtype that represents every score and bound exactly."""
    max_abs_bound = (
        np.abs(queries, dtype=float) @ np.abs(blocks, dtype=float).max(axis=(0, 1))
    ).max()
    if max_abs_bound >= 2**62:
        raise OverflowError(
            "inner products don't fit 64 bits; quantise with a smaller scale"
        )
    return np.float32 if max_abs_bound < 2**24 else np.int64


def search_shard(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    blocks: np.ndarray,
    maxima: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top ``k`` scores and ids, plus the total number of blocks scored."""
    dtype = _select_exact_dtype(queries, blocks)
    queries = queries.astype(dtype)
    blocks = blocks.astype(dtype)
    upper_bounds = (
        np.hstack([queries, -queries]).clip(0) @ maxima.astype(dtype).T
    ).astype(np.int64)
    block_ids = np.resize(ids, blocks.shape[:2])
    is_padding = np.arange(block_ids.size).reshape(block_ids.shape) >= len(ids)
    top_scores = np.full((len(queries), k), _NO_SCORE)
    top_ids = np.zeros((len(queries), k), np.int64)
    active, n_scored = np.arange(len(queries)), 0
    for next_blocks in np.argsort(-upper_bounds, axis=1).T:
        # Don't prune a block whose bound ties the k-th score, as it may contain a lower id.
        active = active[
            upper_bounds[active, next_blocks[active]] >= top_scores[active, -1]
        ]
        if not len(active):
            break
        selected_blocks = next_blocks[active]
        n_scored = n_scored + len(active)
        scores = np.einsum(
            "qrd,qd->qr", blocks[selected_blocks], queries[active]
        ).astype(np.int64)
        scores[
            is_padding[selected_blocks]
            | (block_ids[selected_blocks] == query_ids[active, None])
        ] = _NO_SCORE
        has_candidate = scores.max(axis=1) >= top_scores[active, -1]
        to_update = active[has_candidate]
        scores = np.hstack([top_scores[to_update], scores[has_candidate]])
        candidate_ids = np.hstack(
            [top_ids[to_update], block_ids[selected_blocks[has_candidate]]]
        )
        order = np.lexsort([candidate_ids, ~scores])[:, :k]
        top_scores[to_update], top_ids[to_update] = (
            np.take_along_axis(x, order, 1) for x in (scores, candidate_ids)
        )
    return top_scores, top_ids, n_scored


def search_top_k(index_df: DataFrame, queries_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` inner products per ``(vec_id, vector)`` query as ``(query_id, rank, vec_id, score)``.

    Vectors must contain integers; see ``quantise``. Ties are broken by lowest id, and rows with the
    query's own id are excluded. In both inputs, rows with a null id, vector or component are dropped,
    short or empty vectors are zero-padded, duplicate rows are retained, and extra columns are
    ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive: {k}")
    queries_df = checkpoint_with_row_ids(_filter_valid_vectors(queries_df), "query")
    n_batches = max(1, math.ceil(queries_df.count() / QUERIES_AT_ONCE))
    n_buckets = max(1, index_df.count())
    batches_df = queries_df.groupBy(
        F.pmod(F.xxhash64("query"), F.lit(n_batches)).alias("batch")
    ).agg(F.collect_list(F.struct("query", "vec_id", "vector")).alias("queries"))
    batches_df = batches_df.selectExpr(
        "*", f"explode(sequence(0L, {n_buckets - 1})) AS lane"
    )
    shards_df = index_df.selectExpr(
        "*",
        f"pmod(xxhash64(ids), {n_buckets}) AS lane",
        f"explode(sequence(0L, {n_batches - 1})) AS batch",
    )

    def search_partition(batches: Batches) -> Iterator[list]:
        for pair in (row for batch in batches for row in batch.to_struct_array()):
            row_ids, query_ids, vectors = pair["queries"].values.flatten()
            ids, forward, maxima = (
                pair[name].values.to_numpy() for name in ("ids", "forward", "maxima")
            )
            width = pair["width"].as_py()
            maxima = maxima.reshape(-1, 2 * width)
            blocks = forward.reshape(len(maxima), -1, width)
            scores, top_ids, _ = search_shard(
                query_ids.to_numpy(),
                _to_padded_matrix(vectors, width),
                ids,
                blocks,
                maxima,
                k,
            )
            hits = np.nonzero(scores > _NO_SCORE)
            yield [
                row_ids.take(hits[0]),
                query_ids.take(hits[0]),
                top_ids[hits],
                scores[hits],
            ]

    pairs_df = shards_df.join(batches_df.hint("merge"), ["lane", "batch"])
    hits_df = map_batches(
        pairs_df, search_partition, "query long, query_id long, vec_id long, score long"
    )
    top_k_df = top_k_per_group(hits_df, ["query"], [F.desc("score"), "vec_id"], k)
    return top_k_df.selectExpr("query_id", "position AS rank", "vec_id", "score")
