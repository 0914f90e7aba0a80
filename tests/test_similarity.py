"""Tests for the trigram similarity join, using synthetic names that mostly share a suffix but don't match."""

import random
import string

import pytest
from pyspark.sql import functions as F

from reelforge.operators import similarity
from tests.support import frame, get_physical_plan, rows


@pytest.fixture
def names(spark):
    rng = random.Random(3)
    random_names = [
        "".join(rng.choices(string.ascii_lowercase, k=2 + i % 8)) + "thefadedlighthouse"
        for i in range(200)
    ]
    long_name = "".join(rng.choices(string.ascii_lowercase + "\u00e9\U0001f39e", k=400))
    edge_cases = ["abcdefghijkl", "abcdefghi", long_name, long_name[:330], "ab", None]
    return frame(spark, [(name,) for name in random_names + edge_cases], "name string")


def test_candidate_pairs_are_verified_before_shuffle(names):
    matches_df = similarity.find_similar_strings(names, names, 0.7)
    assert matches_df.collect()
    post_join_plan = get_physical_plan(matches_df).partition("Join")[0]
    _, exact_check, pre_check_plan = post_join_plan.partition("array_intersect")
    assert exact_check and "Exchange" not in pre_check_plan


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_bitmap_filter_has_no_false_negatives(names, monkeypatch, threshold):
    matches = rows(similarity.find_similar_strings(names, names, threshold))
    assert ("abcdefghi", "abcdefghijkl", 0.7) in matches and len(set(matches)) == len(
        matches
    )
    monkeypatch.setattr(similarity, "_highest_similarity", lambda: F.lit(1.0))
    assert rows(similarity.find_similar_strings(names, names, threshold)) == matches
