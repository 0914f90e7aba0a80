"""Iterative algorithms on bipartite graphs and parent-child hierarchies.

Intermediate results are written to the shared scratch directory to truncate lineage and make recovery
from executor loss cheap. None of the loops has a depth limit.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelforge.operators.columns import union_all
from reelforge.operators.joins import salted_join
from reelforge.session import run_concurrently
from reelforge.sources.scratch import (
    new_scratch_path,
    is_small,
    materialise,
    materialise_and_count,
)

# Approximate maximum number of neighbours per row. Hubs are split into several rows that are joined separately.
BLOCK_SIZE = 2000
HOT_HUB_BLOCKS = 50

# Breadth-first search sorts adjacency lists into this many hash buckets to enable data skipping.
NODE_BUCKETS = 4096

# PageRank iterations in one query plan reuse the edge shuffle. Scores are materialised between plans.
ITERATIONS_PER_PLAN = 5


def build_adjacency_lists(
    edges: DataFrame, node_col: str, neighbour_col: str, block_size: int | None = None
) -> DataFrame:
    """Build bounded-size adjacency lists as ``(node, degree, block, neighbours)``. ``edges`` must be distinct."""
    pairs = edges.select(
        F.col(node_col).alias("node"), F.col(neighbour_col).alias("neighbour")
    )
    with_degree = salted_join(
        pairs, pairs.groupBy("node").agg(F.count("*").alias("degree")), "node"
    )
    block = F.pmod(
        F.xxhash64("neighbour"), F.ceil(F.col("degree") / (block_size or BLOCK_SIZE))
    )
    return with_degree.groupBy("node", "degree", block.alias("block")).agg(
        F.collect_list("neighbour").alias("neighbours")
    )


def _build_bidirectional_adjacency(
    edges: DataFrame, left_col: str, right_col: str
) -> list[DataFrame]:
    return run_concurrently(
        edges.sparkSession,
        lambda: materialise(build_adjacency_lists(edges, left_col, right_col)),
        lambda: materialise(build_adjacency_lists(edges, right_col, left_col)),
    )


def _node_bucket() -> Column:
    return F.pmod(F.hash("node"), F.lit(NODE_BUCKETS)).alias("bucket")


def _build_bucketed_adjacency(
    edges: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    adjacency = build_adjacency_lists(edges, node_col, neighbour_col).select(
        "*", _node_bucket()
    )
    return materialise(
        adjacency.repartitionByRange("bucket", "block").sortWithinPartitions("bucket")
    )


def _write_nodes(nodes: DataFrame, path: str) -> tuple[DataFrame, list[int]]:
    """Write ``nodes`` to Parquet, collecting their bucket IDs in the same pass."""
    observation = Observation()
    nodes.observe(
        observation, F.collect_set(_node_bucket()).alias("buckets")
    ).write.parquet(path)
    return (
        nodes.sparkSession.read.schema(nodes.schema).parquet(path),
        observation.get["buckets"],
    )


def _expand_frontier(
    adjacency: DataFrame, nodes: DataFrame, buckets: list[int] | None = None
) -> DataFrame:
    """Return the distinct neighbours of ``nodes``, pruning the scan to their ``buckets`` if there are few."""
    if buckets is not None and len(buckets) <= NODE_BUCKETS // 8:
        adjacency = adjacency.filter(
            f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
    hubs = adjacency.filter(F.col("degree") > BLOCK_SIZE)
    matched = salted_join(
        adjacency, nodes, "node", "left_semi", hot_rows=HOT_HUB_BLOCKS, keys_like=hubs
    )
    return matched.select(F.explode("neighbours").alias("node")).distinct()


def compute_hop_distances(
    edges: DataFrame, node_col: str, via_col: str, seeds: DataFrame
) -> DataFrame:
    """Return the minimum ``hops`` from any seed to each reachable node. Nodes sharing a ``via_col`` value are one hop apart."""
    spark = edges.sparkSession
    scratch_path = new_scratch_path(edges.sparkSession)
    forward, reverse = run_concurrently(
        spark,
        lambda: _build_bucketed_adjacency(edges, node_col, via_col),
        lambda: _build_bucketed_adjacency(edges, via_col, node_col),
    )
    frontier = seeds.select(F.col(node_col).alias("node")).distinct()
    reader = spark.read.schema(frontier.withColumn("hops", F.lit(0)).schema)
    level_paths = []
    for hops in count():
        level_paths.append(f"{scratch_path}/{hops}")
        frontier, buckets = _write_nodes(
            frontier.withColumn("hops", F.lit(hops)), level_paths[-1]
        )
        if not buckets:
            return reader.parquet(*level_paths).withColumnRenamed("node", node_col)
        via_nodes = _expand_frontier(forward, frontier, buckets)
        buckets = None
        if not is_small(reverse):
            via_nodes, buckets = _write_nodes(via_nodes, new_scratch_path(spark))
        # Edges are undirected, so any already visited neighbour is in one of the last two levels.
        frontier = _expand_frontier(reverse, via_nodes, buckets).join(
            reader.parquet(*level_paths[-2:]), "node", "left_anti"
        )


def page_rank(
    edges: DataFrame, node_col: str, via_col: str, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` and ``degree`` for the ``node_col`` side of an undirected bipartite graph.

    Each side's scores depend only on the other side's previous scores, so each iteration computes only
    the side needed for the final result.
    """
    sides = _build_bidirectional_adjacency(edges, node_col, via_col)
    degrees = [side.select("node", "degree").distinct() for side in sides]
    n_nodes = union_all(degrees).count() or 1
    scores = degrees[iterations % 2].withColumn("score", F.lit(1 / n_nodes))
    for remaining in range(iterations, 0, -1):
        # Replicate a hub's contribution per block so that its edges are distributed across tasks.
        blocks = f"explode(sequence(0, (degree - 1) DIV {BLOCK_SIZE})) AS block"
        contributions = scores.selectExpr("node", blocks, "score / degree AS share")
        messages = (
            sides[remaining % 2]
            .join(contributions, ["node", "block"])
            .selectExpr("explode(neighbours) AS node", "share")
        )
        scores = messages.groupBy("node").agg(
            ((1 - damping) / n_nodes + damping * F.sum("share")).alias("score"),
            F.count("*").alias("degree"),
        )
        if remaining % ITERATIONS_PER_PLAN == 1 and remaining > 1:
            scores = materialise(scores)
    return scores.withColumnRenamed("node", node_col)


def resolve_parent_chains(nodes: DataFrame) -> DataFrame:
    """Resolve each ``(id, parent, name, flag)`` row to the root of its hierarchy.

    Returns ``id``, ``top`` (the root), ``dangling`` (the root references a missing parent), ``depth``,
    ``path`` (slash-separated names) and ``flag`` (set on the node or any ancestor). All columns except
    ``id`` are null if the chain runs into a cycle. Pointer doubling is applied to internal nodes only;
    leaves are attached in a final join.
    """
    initial = nodes.selectExpr(
        "id",
        "parent AS next",
        "id AS top",
        "false AS dangling",
        "0 AS depth",
        "name AS path",
        "flag",
    )

    def advance_pointers(descendants: DataFrame, ancestors: DataFrame) -> DataFrame:
        lookup = ancestors.select(F.col("id").alias("next"), F.struct("*").alias("up"))
        return salted_join(descendants, lookup, "next", "left").selectExpr(
            "id",
            "up.next AS next",
            "coalesce(up.top, top) AS top",
            "coalesce(up.dangling, dangling OR next IS NOT NULL) AS dangling",
            "depth + coalesce(up.depth + 1, 0) AS depth",
            "concat_ws('/', up.path, path) AS path",
            "flag OR coalesce(up.flag, false) AS flag",
        )

    internal = initial.join(
        nodes.selectExpr("parent AS id").distinct(), "id", "left_semi"
    )
    internal, n_unresolved = materialise_and_count(internal, "next IS NOT NULL")
    prev_unresolved = None
    # Every unresolved acyclic chain resolves a node per iteration, so no progress means only cycles remain.
    while n_unresolved not in (0, prev_unresolved):
        prev_unresolved = n_unresolved
        internal, n_unresolved = materialise_and_count(
            advance_pointers(internal, internal), "next IS NOT NULL"
        )
    result_exprs = [
        f"IF(next IS NULL, {name}, NULL) AS {name}"
        for name in ("top", "dangling", "depth", "path", "flag")
    ]
    return advance_pointers(initial, internal).selectExpr("id", *result_exprs)
