import math
import re
from collections import Counter

import pytest

from reelforge.llm.quality_rules import apply_quality_rules, fit_log_ratio_weights
from reelforge.llm.queries import quality_verdicts
from tests.llm.corpus import (
    make_documents,
    edge_case_records,
    sort_records,
    prose,
    read_sample_records,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, read_table_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(doc_id, text, *_):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return doc_id, *counts, len(words) < 20 or 100 * n_repeated > 30 * len(words)


def test_handles_thresholds_edge_cases_and_conflicting_columns(spark):
    texts = [
        "a " * 8,
        "a " * 9,
        "a\n\n \n \na\r\na\n<b>|",
        prose(1, 19),
        prose(1, 20),
        f"{prose(2, 50_000)} " * 2,
    ]
    texts += [f"{prose(3, 15)} {prose(4, n)} {prose(3, 15)}" for n in (69, 70)]
    records = [*edge_case_records(), *enumerate(texts, 20)]
    rows = apply_quality_rules(
        with_conflicting_columns(make_documents(spark, records)),
        [0, 0],
        min_log_ratio=0,
    ).collect()
    assert sort_records(row[:7] for row in rows) == sort_records(
        reference_counts(*record) for record in records
    )
    assert all(row.kept != row.base_failed and row.log_ratio == 0 for row in rows)


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|!+", text)
        return [*tokens, *zip([None, *tokens], tokens)]

    texts = ["a b a b c", "b c a", "A!! B!! a"]
    n_buckets = 5003
    trusted, raw = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )
    docs = make_documents(spark, list(enumerate(texts)))
    weights = fit_log_ratio_weights(
        docs.where("doc_id < 2"), docs, n_buckets, prior=2 / n_buckets
    )
    raw_probs = {ngram: (raw[ngram] + 1) / (raw.total() + n_buckets) for ngram in raw}
    trusted_probs = {
        ngram: (trusted[ngram] + 2 * raw_probs[ngram]) / (trusted.total() + 2)
        for ngram in raw
    }
    for row in apply_quality_rules(docs, weights).collect():
        ratios = [
            trusted_probs[ngram] / raw_probs[ngram]
            for ngram in extract_ngrams(texts[row.doc_id])
        ]
        assert row.log_ratio == pytest.approx(
            sum(map(math.log, ratios)) / len(ratios), abs=1e-6
        )


def test_empty_input_returns_zero_weights_and_no_rows(spark):
    empty = make_documents(spark, [])
    assert fit_log_ratio_weights(empty, empty, 4) == [0] * 4
    assert apply_quality_rules(empty, [0] * 4).collect() == []


def test_filters_sample_data_by_quality_without_python_udfs(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    rows = verdicts.collect()
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(verdicts))
    assert sort_records(row[:7] for row in rows) == sort_records(
        reference_counts(*record) for record in read_sample_records(sample_dir)
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 10 * confusion_matrix[0, True]
    )
