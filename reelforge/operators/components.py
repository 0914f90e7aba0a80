"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into a connected node with a low pseudo-random rank and relabels
the edges. This removes a constant fraction of the nodes, so the number of iterations is logarithmic
even for a single long chain, and each iteration processes less data than the previous one.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.joins import salted_join
from reelforge.sources.scratch import materialise, materialise_and_count

# Number of Arrow batches of edges that a task holds in memory at once.
BATCHES_PER_CHUNK = 50


def _find_local_roots(edges: DataFrame, seed: int, batches_at_once: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable within any single chunk of a task's edges."""

    def find_chunk_roots(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = (
            pa.chunked_array([*chunk["a"].chunks, *chunk["b"].chunks])
            .combine_chunks()
            .dictionary_encode()
        )
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate([chunk["rank_a"], chunk["rank_b"]])
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[endpoints.indices], 2)
        root = np.arange(len(ranks))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch(
            [nodes, ranks[rank_order][root], nodes.take(root)],
            ["node", "rank", "leader"],
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_at_once)):
            yield find_chunk_roots(pa.Table.from_batches(chunk))

    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    candidates = ranked.mapInArrow(
        process_partition, f"node {node_type}, rank bigint, leader {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.expr("min(struct(rank, leader)).leader AS leader")
    )


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = salted_join(df, roots.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, batches_at_once: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, leader)`` for a two-column edge list. Nodes share a ``leader`` iff they are connected."""
    edges = materialise(edges.toDF("a", "b"))
    root_mappings = []
    for seed in count():
        root_mappings.append(
            materialise(_find_local_roots(edges, seed, batches_at_once))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", root_mappings[-1]), "b", root_mappings[-1]
        ).filter("a <> b")
        edges, n_edges = materialise_and_count(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        if not n_edges:
            break
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        roots = materialise(_relabel_nodes(mapping, "leader", roots))
    return roots
