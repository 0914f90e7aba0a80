"""Find exact set-similarity links within large buckets, without materialising a row per pair.

Thousands of texts may be similar yet mostly fall below the link threshold, so no filter can prune
them. Such a bucket is split into *blocks* of bounded size, and a pair of blocks forms a *tile*. One
matrix product computes all overlaps within a tile, which emits at most one link per member.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm.tables import checkpoint_to_parquet
from reelforge.operators.joins import salted_join

# Takes the overlap and sizes of two sets and returns whether they are linked.
LinkPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Performance tuning only; results are unaffected. A block is full once it reaches either of the first two limits.
BLOCK_MEMBERS = 1024
_BLOCK_SHINGLES = 2**18
_SHINGLE_BATCH_SIZE = 1024


def _pairwise_overlaps(sets: pa.Array) -> np.ndarray:
    """Return the number of shingles shared by each pair of sets."""
    set_ids = sets.value_parent_indices().to_numpy()
    shingles = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    batch_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[shingles[shared_mask]], _SHINGLE_BATCH_SIZE
    )
    set_ids = set_ids[shared_mask]
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sets), columns[in_batch].max() + 1), np.float32)
        incidence[set_ids[in_batch], columns[in_batch]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _label_components(sets: pa.Array, is_linked: LinkPredicate) -> np.ndarray:
    """Label each set with the lowest index in its connected component."""
    overlaps = _pairwise_overlaps(sets)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    labels = np.full(len(sets), -1)
    for root in range(len(sets)):
        if labels[root] >= 0:
            continue
        labels[root], stack = root, [root]
        while stack:
            node = stack.pop()
            neighbours = np.flatnonzero(
                (labels < 0)
                & is_linked(overlaps[node].astype(np.int64), sizes[node], sizes)
            )
            labels[neighbours] = root
            stack += neighbours.tolist()
    return labels


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a ``block``, to be compared with the first ``n_partners`` blocks of its bucket.

    The last blocks are reserved for the bucket's largest group. They need no comparison with each
    other, so a huge group with a few other members has a cost linear in its size.
    """
    block_fraction = F.greatest(
        F.col("size") / _BLOCK_SHINGLES, F.lit(1 / BLOCK_MEMBERS)
    )
    groups = members.groupBy("bucket", "leader").agg(
        F.sum(block_fraction).alias("blocks")
    )
    layouts = groups.groupBy("bucket").agg(
        F.expr("max_by(leader, blocks) AS largest"),
        F.expr("ceil(max(blocks)) AS n_largest"),
        F.expr("ceil(sum(blocks) - max(blocks)) AS n_rest"),
    )
    return salted_join(
        members, checkpoint_to_parquet(layouts.filter("n_rest > 0")), "bucket"
    ).selectExpr(
        "bucket",
        "node",
        "leader",
        "IF(leader = largest, n_rest + pmod(xxhash64(node), n_largest), pmod(xxhash64(node), n_rest)) AS block",
        "IF(leader = largest, n_rest, n_rest + n_largest) AS n_partners",
    )


def find_links_within_buckets(
    members: DataFrame, sets: DataFrame, is_linked: LinkPredicate
) -> DataFrame:
    """Return pairs of leaders that give the same connected components as all within-bucket links would.

    ``members`` is ``(bucket, node, leader, size)``, where nodes with the same leader are already
    connected, and ``sets`` is ``(node, shingles)``.
    """

    def find_tile_links(tile: pa.Table) -> pa.Table:
        leaders = tile["leader"].to_numpy()
        root_leaders = leaders[
            _label_components(tile["shingles"].combine_chunks(), is_linked)
        ]
        return pa.table({"a": leaders, "b": root_leaders}).filter(
            leaders != root_leaders
        )

    with_blocks = _assign_blocks(members).join(sets, "node")
    with_partners = with_blocks.selectExpr(
        "*", "explode(sequence(0L, n_partners - 1)) AS partner"
    )
    tiles = with_partners.selectExpr(
        "bucket",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "leader",
        "shingles",
    )
    return checkpoint_to_parquet(
        tiles.groupBy("bucket", "low", "high")
        .applyInArrow(find_tile_links, "a long, b long")
        .distinct()
    )
