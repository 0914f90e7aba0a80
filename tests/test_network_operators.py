"""Compare graph and co-occurrence operators with brute force on graphs with hubs, large groups and long chains."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from reelforge.operators.components import connected_components
from reelforge.operators.cooccurrence import find_frequent_pairs, find_top_cooccurrences
from reelforge.operators.graph import resolve_parent_chains
from tests.support import frame, rows


def generate_memberships(seed):
    """Map members to groups: four large groups of different sizes, many small ones, and a hub member in all of them."""
    rng = random.Random(seed)
    groups = defaultdict(set)
    for group, size in enumerate(
        [50, 40, 25, 12, *(rng.randint(1, 4) for _ in range(120))]
    ):
        for member in {0, *rng.sample(range(60), size)}:
            groups[member].add(group)
    return groups


def create_membership_df(spark, groups):
    return frame(
        spark,
        [(member, group) for member in groups for group in groups[member]] * 2,
        "member int, group int",
    )


@pytest.mark.parametrize("at_least", [1, 3])
def test_frequent_pairs_are_exact_with_large_groups(spark, at_least):
    groups = generate_memberships(at_least)
    pairs = [
        (a, b, len(groups[a] & groups[b]), len(groups[a]), len(groups[b]))
        for a, b in combinations(sorted(groups), 2)
    ]
    result_df = find_frequent_pairs(
        create_membership_df(spark, groups), at_least, crowd_size=8
    )
    assert rows(result_df, "a", "b", "n_shared", "n_a", "n_b") == [
        pair for pair in pairs if pair[2] >= at_least
    ]


def test_top_cooccurrences_are_exact_with_large_groups(spark):
    groups = generate_memberships(7)
    expected = []
    for a in sorted(groups):
        ranked = sorted(
            (-len(groups[a] & groups[b]), b)
            for b in groups
            if b != a and groups[a] & groups[b]
        )
        expected += [
            (a, position, b, -negated_count)
            for position, (negated_count, b) in enumerate(ranked[:5], 1)
        ]
    assert (
        rows(
            find_top_cooccurrences(
                create_membership_df(spark, groups), 5, crowd_size=8
            ),
            "a",
            "position",
            "b",
            "n_shared",
        )
        == expected
    )


def test_group_of_200_000_avoids_pair_explosion(spark):
    large_group = spark.range(200_000).selectExpr("int(id) AS member", "0 AS group")
    memberships = large_group.union(
        frame(spark, [(7, 1), (9, 1), (7, 2), (9, 2)], "member int, group int")
    )
    assert rows(find_frequent_pairs(memberships, 3), "a", "b", "n_shared") == [
        (7, 9, 3)
    ]
    cooccurrences = find_top_cooccurrences(memberships, 2)
    assert cooccurrences.count() == 400_000
    assert rows(cooccurrences.filter("a = 9"), "position", "b", "n_shared") == [
        (1, 7, 3),
        (2, 0, 1),
    ]


def test_connected_components_are_correct_with_small_edge_batches(spark, as_if_large):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 500)
    chain = nodes[:300]
    star = nodes[300:498]
    pair = nodes[498:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        tuple(pair),
    ]
    rng.shuffle(edges)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        labels = rows(
            connected_components(
                frame(spark, edges, "a int, b int"), batches_at_once=1
            ),
            "node",
            "leader",
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    components = defaultdict(list)
    for node, component_id in labels:
        components[component_id].append(node)
    assert sorted(components.values()) == sorted(map(sorted, [chain, star, pair]))


def test_parent_resolution_distinguishes_deep_chains_from_cycles(spark):
    chain = [(f"n{i}", f"n{i - 1}" if i else None, "x", i == 100) for i in range(300)]
    cycle = [(f"c{i}", f"c{(i + 1) % 700}", "y", False) for i in range(700)]
    resolved = resolve_parent_chains(
        frame(
            spark, chain + cycle, "id string, parent string, name string, flag boolean"
        )
    )
    assert set(rows(resolved)) == {
        *(
            (f"n{i}", "n0", False, i, "/".join("x" * (i + 1)), i >= 100)
            for i in range(300)
        ),
        *((f"c{i}", None, None, None, None, None) for i in range(700)),
    }
