import random
from collections import Counter

import pytest

from reelforge.llm import mixing
from reelforge.llm.mixing import mix_to_targets
from reelforge.llm.queries import MIX_KEEP_SHARE, MIX_TARGETS, source_mix
from reelforge.llm.topics import with_topics
from tests.llm.corpus import (
    make_documents,
    edge_case_records,
    sort_records,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame

TARGETS = {"source": {"web": 2, "books": 1, None: 1, "absent": 5}, "lang": 0.5}


def skewed(spark):
    rng = random.Random(0)
    sources = rng.choices(["web", "books", None, "spam"], [12, 3, 3, 2], k=20_000)
    langs = [
        rng.choices(["en", "de"], [9, 1] if source == "web" else [1, 1])[0]
        for source in sources
    ]
    records = [
        (i, source, lang, rng.randint(1, 99))
        for i, (source, lang) in enumerate(zip(sources, langs))
    ]
    return frame(
        spark, records, "doc_id bigint, source string, lang string, n_tokens bigint"
    )


def sum_tokens_by(rows, dimension, weight_col=None):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * (row[weight_col] if weight_col else 1)
    return totals


def assert_targets_met(rows, targets, keep_share, weight_col, tolerance):
    budget = keep_share * sum(row.n_tokens for row in rows)
    for dimension, target in targets.items():
        totals = sum_tokens_by(rows, dimension).items()
        weights = {
            value: target.get(value, 0) if isinstance(target, dict) else n**target
            for value, n in totals
        }
        expected = {
            value: budget * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        assert dict(sum_tokens_by(rows, dimension, weight_col)) == pytest.approx(
            expected, rel=tolerance
        )


def test_probabilities_and_sample_match_target_marginals(spark):
    mixed = mix_to_targets(skewed(spark), TARGETS, 0.5).collect()
    assert_targets_met(mixed, TARGETS, 0.5, "probability", 1e-5)
    assert_targets_met(mixed, TARGETS, 0.5, "sampled", 0.04)


def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch, as_if_large):
    in_memory = mix_to_targets(skewed(spark), TARGETS, 0.55, max_sweeps=3).collect()
    monkeypatch.setattr(mixing, "MAX_CELLS_IN_MEMORY", 1)
    distributed = mix_to_targets(
        skewed(spark).repartition(3), TARGETS, 0.55, max_sweeps=3
    ).collect()
    assert sort_records(distributed) == sort_records(in_memory)


def test_underrepresented_source_is_fully_sampled(spark):
    records = [(1, "rare", 1), (2, "common", 99), (3, "common", None), (4, "blank", 0)]
    mixed = mix_to_targets(
        frame(spark, records, "doc_id bigint, source string, n_tokens bigint"),
        {"source": 0},
        0.66,
    )
    assert [row.probability for row in sorted(mixed.collect())] == pytest.approx(
        [1, 1 / 3, 1 / 3, 0]
    )


def test_topics_match_subjects_regardless_of_language_and_partitioning(spark):
    subjects = [
        "planet orbit telescope galaxy comet".split(),
        "butter recipe saucepan garlic simmer".split(),
    ]
    languages = {"en": ["because", "through"], "de": ["während", "zwischen"]}
    records = [
        (
            i,
            " ".join(
                random.Random(i).choices(subjects[i % 2] + 4 * languages[lang], k=300)
            ),
            lang,
        )
        for i, lang in enumerate(["en", "en", "de", "de"] * 20)
    ]
    docs = make_documents(spark, records)
    topics, rerun = (
        [row.topic for row in sorted(with_topics(docs.repartition(n), 2).collect())]
        for n in (1, 3)
    )
    assert topics == rerun == [topics[0], 1 - topics[0]] * 40


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, edge_case_records()))
    mixed = mix_to_targets(with_topics(docs), MIX_TARGETS, 0.5)
    assert mixed.columns == [*docs.columns, "sampled"]
    rows = mixed.collect()
    assert sort_records(row[:5] for row in rows) == sort_records(edge_case_records())
    assert all(
        row.n_tokens == len(split_words(row.text)) and 0 <= row.probability <= 1
        for row in rows
    )
    assert {row.row for row in rows} == {row.weight for row in rows} == {"theirs"}


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_to_targets(
            with_topics(make_documents(spark, [])), MIX_TARGETS, 0.5
        ).collect()
        == []
    )


def test_sample_data_meets_targets(spark, sample_dir):
    assert_targets_met(
        source_mix(spark, sample_dir).collect(),
        MIX_TARGETS,
        MIX_KEEP_SHARE,
        "probability",
        1e-4,
    )
