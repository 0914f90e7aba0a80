"""Tests for the ML models on synthetic data with known structure."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelforge import jobs
from reelforge.operators.learning import cross_fit_regression, cross_fit_text_classes
from reelforge.plans.models.title_links import (
    _count_agreements,
    _agreement_levels,
    _generate_candidate_pairs,
    link_payloads,
)
from tests.support import frame, get_physical_plan, rows


def test_cross_fit_regression_has_no_label_leakage(spark):
    def predict(first_label):
        records = [
            (i, first_label if i == 0 else 2.0 * (i % 5), float(i % 5))
            for i in range(200)
        ]
        df = frame(spark, [*records, (200, None, None)], "key int, y double, x double")
        scored = cross_fit_regression(
            df.withColumn("tags", F.lit(["a"])), "key", "y", ["x"], "tags"
        )
        return dict(rows(scored, "key", "prediction"))

    baseline = predict(0.0)
    perturbed = predict(1000.0)
    assert abs(baseline[0] - perturbed[0]) < 1e-6 and baseline != perturbed
    assert abs(baseline[4] - 8) < 0.2 and baseline[200] is not None


def test_cross_fit_classification_has_no_label_leakage(spark):
    records = [
        (i, *[("ghost", "Horror"), ("joke", "Comedy")][i % 2]) for i in range(40)
    ]
    df = frame(
        spark,
        [*records, (40, "spur", "Western"), (41, "ghost", None)],
        "key int, text string, genre string",
    )
    examples = df.select(
        "key",
        F.split("text", " ").alias("words"),
        F.split("genre", ",").alias("labels"),
    )
    predicted = dict(
        rows(
            cross_fit_text_classes(examples, "key", "words", "labels"),
            "key",
            "prediction",
        )
    )
    assert (predicted[0], predicted[1], predicted[41]) == (
        "Horror",
        "Comedy",
        "Horror",
    ) and predicted[40] != "Western"


def test_classifier_retains_rare_classes_and_words(spark):
    filler = spark.range(2).selectExpr(
        "-1 - id AS key",
        "transform(sequence(1, 70000), n -> string(n)) AS words",
        "array('filler') AS labels",
    )
    rare = spark.range(250 * 12).selectExpr(
        "id AS key",
        "array('word' || id % 250) AS words",
        "array('class' || id % 250) AS labels",
    )
    scored = cross_fit_text_classes(rare.union(filler), "key", "words", "labels")
    assert scored.filter("key >= 0 AND prediction = labels[0]").count() == rare.count()


def test_agreement_counts_match_brute_force_join_on_name(spark):
    rng = random.Random(1)

    def create_profiles(flag_col, profile_col):
        records = [
            ["ab"[i % 2], rng.randrange(2), *rng.choices([None, *range(5)], k=3)]
            for i in range(250)
        ]
        df = frame(
            spark,
            records,
            f"name string, {flag_col} int, year bigint, minutes bigint, genres bigint",
        )
        return df.selectExpr(
            "name", flag_col, f"struct(year, minutes, genres) AS {profile_col}"
        )

    payloads = create_profiles("fold", "claimed")
    titles = create_profiles("is_film", "listed")
    expected = Counter()
    for *pattern, n in (
        payloads.join(titles, "name")
        .groupBy("fold", *_agreement_levels())
        .count()
        .collect()
    ):
        fields = zip(("year", "minutes", "genres", "is_film"), pattern[1:])
        expected.update(
            {(pattern[0], field, level): n for field, level in fields if level}
        )
    assert {
        row[:3]: row.n for row in _count_agreements(payloads, titles).collect()
    } == expected


def test_record_linkage_finds_match_among_1000_titles_with_same_name(spark):
    rng = random.Random(5)
    profile = "struct(year, minutes, genres)"
    profile_schema = "year bigint, minutes bigint, genres bigint"
    title_rows = [
        (f"tt{i}", rng.randrange(1900, 2020), rng.randrange(60, 180), rng.randrange(30))
        for i in range(1000)
    ]
    payload_rows = [
        (key, year + rng.choice([0, 0, 1]), minutes + rng.choice([0, -2]), genres)
        for key, year, minutes, genres in title_rows[:200]
    ]
    titles = frame(spark, title_rows, f"tconst string, {profile_schema}").selectExpr(
        "tconst", "'Salt' AS name", "1 AS is_film", f"{profile} AS listed"
    )
    payloads = frame(spark, payload_rows, f"label string, {profile_schema}").selectExpr(
        "label AS details_key", "'Salt' AS name", "label", f"{profile} AS claimed"
    )
    linked = rows(
        link_payloads(payloads, titles),
        "n_candidates",
        "true_tconst",
        "predicted_tconst",
    )
    assert (
        len(linked) == 200
        and sum(n == 1000 and label == predicted for n, label, predicted in linked)
        >= 190
    )


@pytest.mark.parametrize("look_up", [_generate_candidate_pairs, _count_agreements])
def test_exploded_lookup_keys_are_not_broadcast_for_small_input(spark, look_up):
    profile = "struct(1990 + id AS year, 90 + id AS minutes, id AS genres)"
    titles = spark.range(50).selectExpr(
        "'tt' || id AS tconst", "'Salt' AS name", "1 AS is_film", f"{profile} listed"
    )
    payloads = spark.range(5).selectExpr(
        "0 AS fold", "'Salt' AS name", "50 AS n_candidates", f"{profile} claimed"
    )
    result_df = look_up(payloads, titles)
    assert result_df.collect() and "Broadcast" not in get_physical_plan(result_df)


def test_held_out_titles_with_shared_principals_are_recommended_first(spark, make_data):
    rng = random.Random(9)
    keys = {(studio, i): f"tt{studio}x{i}" for studio in range(10) for i in range(12)}
    titles = [
        (key, "movie", key, *[None] * 5, rng.choice(["Drama", "Comedy"]))
        for key in keys.values()
    ]
    credits = [
        (key, str(person), f"nm{studio}x{person}" if person else "nm_everywhere")
        for (studio, _), key in keys.items()
        for person in [0, *rng.sample(range(1, 8), 5)]
    ]
    data_dir = make_data(
        title_basics=titles,
        title_principals=credits,
        wanted=[(keys[3, i],) for i in range(6)],
    )
    recommended = {
        key
        for (key,) in rows(jobs.recommend_wanted_titles(spark, data_dir, k=6), "tconst")
    }
    assert recommended == {keys[3, i] for i in range(6, 12)}
