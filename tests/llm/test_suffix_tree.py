import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelforge.llm import suffix_tree, token_blocks
from reelforge.llm.queries import language_model_scores
from reelforge.llm.suffix_tree import _CANDIDATE_WEIGHTS, score_with_suffix_tree
from tests.llm.corpus import (
    make_documents,
    edge_case_records,
    prose,
    read_sample_records,
    with_conflicting_columns,
    split_words,
)

BOUNDARY = " "


class ReferenceSuffixTree:
    """Reference implementation of the suffix tree language model, using dictionaries keyed by word tuples."""

    def __init__(self, texts, min_count):
        self.followers = defaultdict(Counter)
        for history, word in (event for text in texts for event in self.events(text)):
            for i in range(len(history) + 1):
                self.followers[history[i:]][word] += 1
        self.totals = Counter(
            {
                context: sum(counts.values())
                for context, counts in self.followers.items()
            }
        )
        self.weights = {}
        for context in sorted(self.totals, key=len):
            if context and self.totals[context] >= min_count:
                gain, weight = max(
                    (self.gain(context, weight), weight)
                    for weight in _CANDIDATE_WEIGHTS
                )
                if gain >= 4:
                    self.weights[context] = weight

    @staticmethod
    def events(text):
        tokens = (BOUNDARY, *split_words(text), BOUNDARY)
        return [(tokens[max(i - 3, 0) : i], tokens[i]) for i in range(1, len(tokens))]

    def gain(self, context, weight):
        return sum(
            n
            * math.log(
                1
                - weight
                + weight
                * (n - 1)
                / (self.totals[context] - 1)
                / self.chance(context[1:], word, 1)
            )
            for word, n in self.followers[context].items()
        )

    def chance(self, context, word, n_left_out=0):
        if context and context not in self.weights:
            return self.chance(context[1:], word, n_left_out)
        count = self.followers[context][word] - n_left_out
        total = self.totals[context] - n_left_out
        if not context:
            return (count + 0.1) / (total + 0.1 * (len(self.followers[()]) + 1))
        weight = self.weights[context]
        return weight * count / total + (1 - weight) * self.chance(
            context[1:], word, n_left_out
        )

    def row(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(word in self.followers[()] for _, word in events),
            self.totals[()],
            sum(math.log10(self.chance((), word)) for _, word in events),
            sum(math.log10(self.chance(history, word)) for history, word in events),
            sum(
                any(history[i:] in self.weights for i in range(len(history)))
                for history, _ in events
            ),
        )


def assert_matches_reference_tree(scored, records, is_held_out, min_count=2):
    tree = ReferenceSuffixTree(
        [text for doc_id, text, *_ in records if not is_held_out(doc_id)], min_count
    )
    expected = [
        (doc_id, is_held_out(doc_id), *tree.row(text)) for doc_id, text, *_ in records
    ]
    sort_kwargs = {"key": lambda row: (repr(row[0]), row[2], round(row[5], 4))}
    for actual_row, expected_row in zip(
        sorted(scored, **sort_kwargs), sorted(expected, **sort_kwargs), strict=True
    ):
        assert tuple(actual_row)[:5] == expected_row[:5]
        assert tuple(actual_row)[5:7] == pytest.approx(expected_row[5:7], rel=1e-9)
        assert actual_row.n_in_context == expected_row[7]
    return tree


def test_retains_only_informative_contexts(spark, monkeypatch):
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 2000)
    rng = random.Random(0)
    phrases = ["salt and pepper", "bread and butter", "a", "b", "c"]
    records = [(i, " ".join(rng.choices(phrases, k=30))) for i in range(100)]
    scored = score_with_suffix_tree(
        make_documents(spark, records).repartition(3), F.col("doc_id") < 10
    ).collect()
    tree = assert_matches_reference_tree(scored, records, lambda doc_id: doc_id < 10)
    assert ("salt", "and") in tree.weights and ("a", "b") not in tree.weights
    assert all(row.score > 0.6 * row.base_score for row in scored if row.held_out)
    words = [*tree.followers[()], "unknown"]
    assert sum(
        tree.chance(("a", "salt", "and"), word) for word in words
    ) == pytest.approx(1)


def test_retains_context_seen_twice_regardless_of_corpus_size(spark):
    rare = ["red old oak door", "big old oak tree"]
    records = list(enumerate([rare[0], *rare, *rare, *["filler " * 1000] * 60]))
    scored = score_with_suffix_tree(
        make_documents(spark, records), F.col("doc_id") == 0
    ).collect()
    tree = assert_matches_reference_tree(scored, records, lambda doc_id: doc_id == 0)
    assert tree.totals[("red",)] == 2 and ("red",) in tree.weights
    assert [row.n_in_context for row in scored if row.held_out] == [5]


def test_split_contexts_and_multiple_passes_match_reference(spark, monkeypatch):
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(token_blocks, "_MIN_TOKENS_PER_PASS", 100)
    monkeypatch.setattr(suffix_tree, "_SPLIT_COUNT", 5)
    records = [(i, prose(i % 40, 50, vocabulary=30)) for i in range(130)]
    scored = score_with_suffix_tree(
        make_documents(spark, records).repartition(3), F.col("doc_id") < 20
    ).collect()
    tree = assert_matches_reference_tree(scored, records, lambda doc_id: doc_id < 20)
    covered_cases = {
        (len(context), tree.totals[context] > 5) for context in tree.weights
    }
    assert covered_cases >= {(1, True), (2, True), (2, False), (3, True), (3, False)}


@pytest.mark.parametrize("min_count", [2, 46])
def test_handles_edge_cases_and_conflicting_columns(spark, min_count):
    docs = with_conflicting_columns(make_documents(spark, edge_case_records()))
    scored = score_with_suffix_tree(
        docs, F.col("doc_id") == 5, min_count=min_count
    ).collect()
    assert_matches_reference_tree(
        scored, edge_case_records(), lambda doc_id: doc_id == 5, min_count=min_count
    )


def test_scores_are_zero_without_training_rows(spark):
    scored = score_with_suffix_tree(make_documents(spark, [(1, "a b")]), F.lit(True))
    assert tuple(scored.first()) == (1, True, 3, 0, 0, 0.0, 0.0, 0)


def test_empty_input_returns_no_rows(spark):
    assert (
        score_with_suffix_tree(make_documents(spark, []), F.lit(False)).collect() == []
    )


def test_sample_data_scores_match_reference_and_beat_held_out_baseline(
    spark, sample_dir
):
    scored = language_model_scores(spark, sample_dir).collect()
    assert_matches_reference_tree(
        scored,
        read_sample_records(sample_dir),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0,
    )
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0
