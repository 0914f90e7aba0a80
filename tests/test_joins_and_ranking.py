"""Skew-aware joins and row numbering match their built-in equivalents without sending a hot key to a single task."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelforge.operators import joins
from reelforge.operators.joins import (
    flag_contains_any,
    pending_keys,
    restrict_to_keys,
    salted_join,
)
from reelforge.operators.ranking import (
    first_per_key,
    add_row_numbers,
    limit_with_position,
    top_k_per_group,
)
from tests.support import frame, get_physical_plan, rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with one hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"
    return spark.range(0, 6000, numPartitions=24).selectExpr(
        f"{key_expr} AS key", f"{key_expr} AS fact"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, skewed, how):
    lookup = frame(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key bigint, found string"
    )
    assert rows(salted_join(skewed, lookup, "key", how)) == rows(
        skewed.join(lookup, "key", how)
    )


def test_salting_distributes_hot_and_null_keys_across_partitions(
    spark, as_if_large, skewed
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = salted_join(
            skewed, spark.range(6000).selectExpr("id AS key", "id"), "key", "left"
        )
        partition_sizes = [
            size for _, size in rows(joined.groupBy(F.spark_partition_id()).count())
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1500


def test_pending_keys_ignores_null_keys_on_both_sides(spark):
    candidates = frame(spark, [("a",), ("b",), (None,)], "key string")
    assert rows(
        pending_keys(
            candidates, frame(spark, [("a",), ("a",), (None,)], "key string"), "key"
        )
    ) == [("b",)]


def test_missing_key_column_raises_key_error(spark):
    with pytest.raises(KeyError, match="crew has no key column tconst"):
        restrict_to_keys({"crew": spark.range(1)}, spark.range(1), {"crew": "tconst"})


@pytest.mark.parametrize("inline_limit", [0, 100], ids=["joined", "pattern"])
@pytest.mark.parametrize("needles", [[], ["tt1", "t.2", "a,b", "🎬 (", None], [""]])
def test_join_and_regex_strategies_match_the_same_substrings(
    spark, monkeypatch, inline_limit, needles
):
    monkeypatch.setattr(joins, "MAX_INLINE_NEEDLES", inline_limit)
    texts = ["tt10", "tt10", "tt2", "t.2", "x,a,b", "TT1", "a🎬 (", "", None]
    df = frame(spark, enumerate(texts), "at int, list string")
    needles_df = frame(spark, zip(needles), "key string")
    assert [
        row[1]
        for row in rows(
            flag_contains_any(df, F.col("list"), needles_df, "hit"), "at", "hit"
        )
    ] == [
        text is not None
        and any(needle in text for needle in needles if needle is not None)
        for text in texts
    ]


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    df = frame(
        spark,
        [("k", 2, "late", "x"), ("k", 1, None, "y")],
        "key string, seq int, a string, b string",
    )
    assert rows(first_per_key(df, ["key"], "seq")) == [("k", 1, None, "y")]


@pytest.mark.parametrize("limit, taken", [(0, ""), (2, "ab"), (9, "abcde")])
def test_limit_with_position_returns_lowest_keys(spark, limit, taken):
    df = frame(spark, zip("dbeac"), "key string")
    assert rows(limit_with_position(df, limit, ["key"])) == [
        (key, position) for position, key in enumerate(taken, 1)
    ]


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert (
        "Partial"
        in get_physical_plan(top_k_per_group(skewed, ["key"], ["fact"], 5)).split(
            "Exchange"
        )[1]
    )


def test_range_partitioned_row_numbers_match_window_function(spark):
    rng = random.Random(1)
    df = frame(
        spark,
        [(rng.choice(["hot"] * 8 + ["b", None]), rng.random()) for _ in range(3000)],
        "g string, x double",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = add_row_numbers(df, "g", ["x"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    window = Window.partitionBy("g")
    assert len(numbered.inputFiles()) == 8
    assert rows(numbered) == rows(
        df.select(
            "*", F.row_number().over(window.orderBy("x")), F.count("*").over(window)
        )
    )
