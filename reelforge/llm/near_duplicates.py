"""Cluster near-duplicate documents with circulant MinHash LSH, verifying every edge on the full shingle sets.

Buckets are never expanded into all pairs and never truncated:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is compared with one pivot per bucket, which connects a group of near-duplicates in linear time.
3. Buckets whose non-pivot members still span several components are resolved exactly, using their rarest
   shingles (the prefix and positional filters of Xiao et al., 2008) and only cross-component pairs.
4. Nodes that would still have many candidates after filtering are compared by tiled matrix multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelforge.llm.batches import Batches, map_batches, cache_per_worker, split_batches
from reelforge.llm.circulant import CirculantMinHash, compute_shingle_sets
from reelforge.llm.set_tiles import find_links_within_buckets
from reelforge.llm.tables import (
    checkpoint_with_row_ids,
    checkpoint_to_parquet,
    row_as_struct,
)
from reelforge.operators.components import connected_components
from reelforge.operators.joins import salted_join

# Pairs carry full shingle sets, so the hot-key threshold for salting is much lower than usual.
_HOT_SHINGLE_PAIRS = 1000

# Shingles that would generate more pairs per node use tiled comparison. Affects performance only, not results.
PAIRS_PER_NODE = 32

_ROW_KEY_SCHEMA = "struct<unnamed boolean, doc_id long, hash long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    LSH banding misses a pair with probability ``(1 - similarity ** band_rows) ** n_bands``. With the
    defaults that is one in a million at the threshold, and two in a billion at 0.8.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    n_bands: int = 50
    band_rows: int = 5

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with these sizes and overlap meet the Jaccard threshold, using integer arithmetic."""
        ratio = Fraction(str(self.threshold))
        return (
            overlap * ratio.denominator
            >= (size + other_size - overlap) * ratio.numerator
        )


def _row_key() -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids; the lowest id sorts first."""
    # Match the type read back from Parquet exactly, as an implicit cast in joins would lose their partitioning.
    return (
        F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
        .cast(_ROW_KEY_SCHEMA)
        .alias("identity")
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's key, shingle set size and digest, and LSH buckets."""
    get_minhash = cache_per_worker(
        docs.sparkSession, CirculantMinHash, similarity.n_bands, similarity.band_rows
    )
    width = similarity.shingle_words

    def sketch_batches(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            sets = list(compute_shingle_sets(batch["text"], width))
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            yield [
                batch["identity"],
                [len(shingles) for shingles in sets],
                digests,
                list(get_minhash().buckets(sets)),
            ]

    output_schema = (
        f"identity {_ROW_KEY_SCHEMA}, size long, digest binary, buckets array<long>"
    )
    return checkpoint_to_parquet(
        map_batches(docs.select(_row_key(), "text"), sketch_batches, output_schema)
    )


def _build_shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Return ``(node, shingles)`` for the given ``nodes`` only, since shingle sets are larger than their texts."""

    def shingle_batches(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            yield [
                batch["node"],
                [
                    shingles.view(np.int64)
                    for shingles in compute_shingle_sets(batch["text"], width)
                ],
            ]

    texts = (
        docs.select(_row_key(), "text")
        .join(nodes.hint("shuffle_hash"), "identity")
        .dropDuplicates(["identity"])
    )
    return checkpoint_to_parquet(
        map_batches(
            texts.select("node", "text"),
            shingle_batches,
            "node long, shingles array<long>",
        )
    )


def _confirm(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
    joined = pairs = checkpoint_to_parquet(pairs.toDF("a", "b").distinct())
    for side in "ab":
        joined = salted_join(
            joined,
            sets.toDF(side, f"set_{side}"),
            side,
            hot_rows=_HOT_SHINGLE_PAIRS,
            keys_like=pairs,
        )
    sizes = (
        F.size(column).cast("long")
        for column in (F.array_intersect("set_a", "set_b"), "set_a", "set_b")
    )
    return checkpoint_to_parquet(
        joined.filter(similarity.is_reached(*sizes)).select("a", "b")
    )


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the prefix-filter index for ``sets (node, leader, shingles)``.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the length of
    either one's suffix from their first shared shingle (``room``). Only a short prefix of each set
    needs indexing, so boilerplate shared by many documents generates no candidate pairs. ``as_smaller``
    flags the even shorter prefix that applies when a set is compared with one at least as large.
    """
    node_shingles = sets.selectExpr(
        "node",
        "leader",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = checkpoint_to_parquet(
        node_shingles.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    )
    shingles_by_frequency = F.expr(
        "sort_array(collect_list(struct(n, shingle))).shingle AS shared"
    )
    sorted_sets = (
        salted_join(node_shingles, shared_shingles, "shingle")
        .groupBy("node", "leader", "size")
        .agg(shingles_by_frequency)
    )
    shingle_positions = sorted_sets.selectExpr(
        "node",
        "leader",
        "size",
        "size(shared) AS n",
        "posexplode(shared) AS (at, shingle)",
    )
    size, max_overlap = F.col("size"), F.col("room")
    entries = shingle_positions.selectExpr(
        "shingle", "node", "leader", "size", "bigint(n - at) AS room"
    )
    prefixes = entries.filter(similarity.is_reached(max_overlap, size, max_overlap))
    return checkpoint_to_parquet(
        prefixes.withColumn(
            "as_smaller", similarity.is_reached(max_overlap, size, size)
        )
    )


def _find_hot_shingles(prefixes: DataFrame) -> DataFrame:
    """Find shingles that would generate too many cross-component pairs, without materialising the pairs."""
    component_counts = prefixes.groupBy("shingle", "leader").agg(
        F.expr("double(count(*)) AS n"), F.expr("count_if(as_smaller) AS n_smaller")
    )
    pairs_per_node = F.expr("sum(n_smaller) - sum(n * n_smaller) / sum(n) AS per_node")
    return checkpoint_to_parquet(
        component_counts.groupBy("shingle")
        .agg(pairs_per_node)
        .filter(F.col("per_node") > PAIRS_PER_NODE)
        .select("shingle")
    )


def _cross_component_candidates(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs of nodes in different components that pass the prefix and positional filters."""
    size, max_overlap = F.col("size"), F.col("room")
    other_prefixes = prefixes.filter("as_smaller").selectExpr(
        "shingle",
        "node AS other",
        "leader AS other_leader",
        "size AS other_size",
        "room AS other_room",
    )
    component_min_sizes = other_prefixes.groupBy("shingle", "other_leader").agg(
        F.min("other_size").alias("smallest")
    )
    candidate_components = salted_join(prefixes, component_min_sizes, "shingle").filter(
        "leader <> other_leader AND smallest <= size"
    )
    candidate_components = candidate_components.filter(
        similarity.is_reached(max_overlap, size, F.col("smallest"))
    )
    pairs = salted_join(
        candidate_components,
        other_prefixes,
        ["shingle", "other_leader"],
        many_to_many=True,
    ).filter("other_size <= size")
    can_meet_threshold = similarity.is_reached(
        F.least("room", "other_room"), size, F.col("other_size")
    )
    return pairs.filter(can_meet_threshold).select("node", "other")


def _find_missed_edges(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges the pivot pass missed among ``sets (node, leader, shingles)``, given their buckets in ``members``."""
    prefixes = _build_prefix_index(sets, similarity)
    sets = sets.select("node", "shingles")
    hot_shingles = _find_hot_shingles(prefixes)
    pairs = _cross_component_candidates(
        salted_join(prefixes, hot_shingles, "shingle", "left_anti"), similarity
    )
    edges = _confirm(pairs, sets, similarity)
    if hot_shingles.isEmpty():
        return edges
    hot_nodes = (
        salted_join(prefixes, hot_shingles, "shingle", "left_semi")
        .select("node", "leader", "size")
        .distinct()
    )
    return edges.union(
        find_links_within_buckets(
            checkpoint_to_parquet(members.join(hot_nodes, "node")),
            sets,
            similarity.is_reached,
        )
    )


def _assign_bucket_pivots(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, pivot)`` for buckets with more than one node.

    The pivot is the member with the most bucket collisions across all bands. It is the most likely
    source text of the other members, and therefore the most likely to match all of them.
    """
    node_buckets = nodes.selectExpr("node", "explode(buckets) AS bucket")
    bucket_sizes = checkpoint_to_parquet(
        node_buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    )
    members = checkpoint_to_parquet(salted_join(node_buckets, bucket_sizes, "bucket"))
    scored_members = members.withColumn(
        "meetings", F.sum("n").over(Window.partitionBy("node"))
    )
    pivots = scored_members.groupBy("bucket").agg(
        F.expr("max(struct(meetings, node)).node AS pivot")
    )
    return checkpoint_to_parquet(salted_join(members.drop("n"), pivots, "bucket"))


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return connected component labels ``(node, leader)`` for nodes with at least one edge."""
    members = _assign_bucket_pivots(nodes)
    candidates = checkpoint_to_parquet(
        nodes.select("node", "identity").join(members.select("node").distinct(), "node")
    )
    sets = _build_shingle_sets(docs, candidates, similarity.shingle_words)
    non_pivots = members.filter("node <> pivot")
    components = connected_components(
        _confirm(non_pivots.select("node", "pivot"), sets, similarity)
    )
    non_pivots = _with_component_labels(non_pivots, components)
    unresolved_buckets = (
        non_pivots.groupBy("bucket")
        .agg(F.expr("min(leader) <> max(leader) AS divided"))
        .filter("divided")
    )
    unresolved_nodes = salted_join(
        non_pivots, unresolved_buckets, "bucket", "left_semi", keys_like=members
    ).select("node", "leader")
    unresolved_sets = checkpoint_to_parquet(
        sets.join(unresolved_nodes.distinct().hint("shuffle_hash"), "node")
    )
    missed_edges = _find_missed_edges(
        members.drop("pivot"), unresolved_sets, similarity
    )
    return (
        components
        if missed_edges.isEmpty()
        else connected_components(components.union(missed_edges))
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key (``identity``), its shingle set ``size``, and the lowest key in its group (``first``)."""
    sketches = _compute_sketches(docs, similarity)
    by_digest = sketches.filter("size > 0").groupBy("digest")
    nodes = checkpoint_with_row_ids(
        by_digest.agg(
            F.min("identity").alias("identity"), F.first("buckets").alias("buckets")
        ),
        "node",
    )
    labelled_nodes = checkpoint_to_parquet(
        _with_component_labels(
            nodes.drop("buckets"), _cluster_nodes(docs, nodes, similarity)
        )
    )
    canonical_keys = salted_join(
        labelled_nodes,
        labelled_nodes.groupBy("leader").agg(F.min("identity").alias("first")),
        "leader",
    )
    assignments = salted_join(
        sketches.drop("buckets"),
        canonical_keys.select("digest", "first"),
        "digest",
        "left",
    )
    return assignments.selectExpr(
        "identity", "size", "coalesce(first, identity) AS first"
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the group) and ``kept`` for each row.

    Words are split on ASCII whitespace, with A-Z lower-cased. Texts may have any length; null texts and
    texts without words match nothing. Rows with null ids can connect other rows, but ``component_id`` is
    null only if every id in the group is. Duplicate rows get the same result, rows that share only an
    id are evaluated independently, other columns are ignored, and empty input returns no rows.
    """
    return _assign_groups(docs, similarity).selectExpr(
        "identity.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "identity.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per ``near_duplicate_groups`` group or set of exact duplicates, keeping all columns."""
    canonical_keys = checkpoint_to_parquet(
        _assign_groups(docs, similarity)
        .filter("identity = first")
        .select("identity")
        .distinct()
    )
    canonical_docs = docs.select(_row_key(), row_as_struct(docs)).join(
        canonical_keys.hint("shuffle_hash"), "identity", "left_semi"
    )
    return canonical_docs.dropDuplicates(["identity"]).select("row.*")
