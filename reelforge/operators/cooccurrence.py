"""Exact co-occurrence counts (groups shared by two members) without a full self-join of large groups.

Both operators take a table of ``(member, group)`` in that column order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.graph import build_adjacency_lists
from reelforge.operators.joins import join_summary, salted_join
from reelforge.operators.ranking import top_k_per_group
from reelforge.sources.scratch import materialise, materialise_and_count

# Groups up to this size are self-joined directly. Larger groups are handled separately.
LARGE_GROUP_THRESHOLD = 100


def _prepare_links_and_large_groups(
    links: DataFrame, crowd_size: int
) -> tuple[DataFrame, DataFrame | None]:
    links = materialise(links.toDF("member", "group").distinct())
    sizes = links.groupBy("group").agg(F.count("*").alias("crowd"))
    large_groups, n_large_groups = materialise_and_count(
        sizes.filter(F.col("crowd") > crowd_size)
    )
    return links, large_groups if n_large_groups else None


def _small_group_pairs(links: DataFrame) -> DataFrame:
    return (
        links.toDF("a", "group")
        .join(links.toDF("b", "group"), "group")
        .select("a", "b")
    )


def _tiled_pairs(links: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs from the remaining large-group links, in tiles distributed across all partitions."""
    blocks = build_adjacency_lists(links, "group", "member", tile_size).select(
        "node", "block", "neighbours"
    )
    tiles = blocks.toDF("node", "row", "firsts").join(
        blocks.toDF("node", "column", "seconds"), "node"
    )
    n_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = tiles.repartition(n_partitions, "node", "row", "column")
    return repartitioned.selectExpr("explode(firsts) AS a", "seconds").selectExpr(
        "a", "explode(seconds) AS b"
    )


def _split_by_group_size(
    links: DataFrame, large_groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    flagged = join_summary(links, large_groups, "group", "left").select(
        "member", "group", "crowd"
    )
    return flagged.filter("crowd IS NULL").drop("crowd"), flagged.filter(
        "crowd IS NOT NULL"
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n_shared"))


def _count_pairs_with_prefix_filter(
    links: DataFrame, large_groups: DataFrame, min_shared: int, crowd_size: int
) -> DataFrame:
    """Count shared groups using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

    Two members that share ``min_shared`` groups still share one after excluding each member's suffix,
    its top ``min_shared - 1`` large groups by size. Candidate pairs are generated from the remaining
    groups, and their counts are completed by looking up the suffixes.
    """
    small_links, large_links = _split_by_group_size(links, large_groups)
    largest = top_k_per_group(
        large_links, ["member"], [F.desc("crowd"), "group"], min_shared - 1
    )
    suffix = materialise(largest.select("member", "group"))
    prefix = large_links.join(suffix, ["member", "group"], "left_anti")
    candidates = materialise(
        _count_pairs(
            _small_group_pairs(small_links)
            .union(_tiled_pairs(prefix, crowd_size))
            .filter("a < b")
        )
    )

    def find_suffix_matches(side: str, other_side: str) -> DataFrame:
        probes = salted_join(candidates, suffix.toDF(side, "group"), side)
        return salted_join(
            probes, links.toDF(other_side, "group"), [other_side, "group"], "left_semi"
        ).select("a", "b", "group")

    suffix_counts = _count_pairs(
        find_suffix_matches("a", "b").union(find_suffix_matches("b", "a")).distinct()
    )
    return (
        candidates.union(suffix_counts)
        .groupBy("a", "b")
        .agg(F.sum("n_shared").alias("n_shared"))
    )


def find_frequent_pairs(
    links: DataFrame, min_shared: int, crowd_size: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return member pairs ``a < b`` with ``n_shared >= min_shared``, plus their group counts ``n_a`` and ``n_b``."""
    links, large_groups = _prepare_links_and_large_groups(links, crowd_size)
    eligible_members = (
        links.groupBy("member").count().filter(F.col("count") >= min_shared)
    )
    links = salted_join(links, eligible_members, "member", "left_semi")
    if large_groups is None:
        counts = _count_pairs(_small_group_pairs(links).filter("a < b"))
    else:
        counts = _count_pairs_with_prefix_filter(
            materialise(links), large_groups, min_shared, crowd_size
        )
    frequent = materialise(counts.filter(F.col("n_shared") >= min_shared))
    return salted_join(
        salted_join(frequent, eligible_members.toDF("a", "n_a"), "a"),
        eligible_members.toDF("b", "n_b"),
        "b",
    )


def _find_top_k_candidates(
    links: DataFrame, large_groups: DataFrame, k: int, crowd_size: int
) -> DataFrame:
    """Return every pair that could be in a member's top ``k``, with its exact count.

    Members of exactly the same large groups form an equivalence class (the ``circle`` column) and
    differ only in their small groups. A member's top matches therefore either share a small group
    with it or are among the top matches for its whole class.
    """
    small_links, large_links = _split_by_group_size(links, large_groups)
    fingerprint = F.expr(
        "concat_ws(':', count(*), bit_xor(xxhash64(group)), bit_xor(xxhash64(1, group)))"
    )
    classes = materialise(
        large_links.groupBy("member").agg(fingerprint.alias("circle"))
    )
    class_links = (
        salted_join(large_links, classes, "member")
        .selectExpr("circle AS member", "group")
        .distinct()
    )
    overlap = materialise(
        _count_pairs(_tiled_pairs(class_links, crowd_size)).toDF(
            "circle_a", "circle_b", "n_crowds"
        )
    )

    representatives = top_k_per_group(
        classes, ["circle"], ["member"], k + 1
    ).selectExpr("circle AS circle_b", "member AS b")
    top_matches = top_k_per_group(
        salted_join(overlap, representatives, "circle_b"),
        ["circle_a"],
        [F.desc("n_crowds"), "b"],
        k + 1,
    )
    member_matches = salted_join(classes.toDF("a", "circle_a"), top_matches, "circle_a")
    class_pairs = member_matches.selectExpr("a", "b", "n_crowds AS n_shared")

    direct_pairs = materialise(_count_pairs(_small_group_pairs(small_links)))
    for side in ("a", "b"):
        direct_pairs = salted_join(
            direct_pairs, classes.toDF(side, f"circle_{side}"), side, "left"
        )
    direct_pairs = salted_join(direct_pairs, overlap, ["circle_a", "circle_b"], "left")
    candidates = direct_pairs.selectExpr(
        "a", "b", "n_shared + coalesce(n_crowds, 0) AS n_shared"
    ).union(class_pairs)
    return candidates.groupBy("a", "b").agg(F.max("n_shared").alias("n_shared"))


def find_top_cooccurrences(
    links: DataFrame, k: int, crowd_size: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return the top ``k`` other members ``b`` by ``n_shared`` for each member ``a``, breaking ties by lowest ``b``."""
    links, large_groups = _prepare_links_and_large_groups(links, crowd_size)
    if large_groups is None:
        counts = _count_pairs(_small_group_pairs(links))
    else:
        counts = _find_top_k_candidates(links, large_groups, k, crowd_size)
    return top_k_per_group(counts.filter("a <> b"), ["a"], [F.desc("n_shared"), "b"], k)
