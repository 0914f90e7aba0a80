import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelforge.llm import repeats
from reelforge.llm.queries import repeated_passages
from reelforge.llm.repeats import remove_repeated_passages
from reelforge.llm.run_index import RunLengthIndex
from tests.llm.corpus import (
    make_documents,
    edge_case_records,
    sort_records,
    prose,
    read_sample_records,
    with_conflicting_columns,
)


def brute_force_repeats(records, width):
    texts = [(record[0], (record[1] or "").encode()) for record in records]
    window_counts = Counter(
        data[i : i + width] for _, data in texts for i in range(len(data) - width + 1)
    )
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                mask[i : i + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )


def assert_matches_brute_force(docs, records, width):
    rows = remove_repeated_passages(docs, width).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]
    assert sort_records(actual) == sort_records(brute_force_repeats(records, width))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), max_size=30).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_repeat_at_each_position(texts):
    index = RunLengthIndex(texts)
    statistics = index.matching_statistics()
    counts = Counter(
        text[i:stop]
        for text in texts
        for i in range(len(text))
        for stop in range(i + 1, len(text) + 1)
    )
    for text, offset in zip(texts, index.offsets):
        for i in range(len(text)):
            assert statistics[offset + i] == sum(
                counts[text[i:stop]] > 1 for stop in range(i + 1, len(text) + 1)
            )


def test_duplicate_texts_add_only_terminator_runs():
    text = prose(1, 300).encode()
    assert (
        len(RunLengthIndex([text] * 50).run_lengths)
        == len(RunLengthIndex([text]).run_lengths) + 49
    )


@given(
    st.lists(
        st.builds(
            bytes.__mul__,
            st.sampled_from([b"a", b"ab", b"abc", b"x"]),
            st.integers(1, 30),
        ),
        min_size=6,
    )
)
def test_collapsing_periodic_runs_covers_each_window_once(runs):
    data, starts = b"".join(runs), []
    for offset, segment, n_collapsed in repeats._collapse_periodic_runs(data, 6):
        covered = range(offset, offset + len(segment) - 5 + n_collapsed)
        counts = Counter(data[i : i + 6] for i in covered)
        assert set(counts) == {
            segment[i : i + 6] for i in range(len(segment) - 5)
        } and data.startswith(segment, offset)
        assert not n_collapsed or min(counts.values()) > 1
        starts += covered
    assert starts == list(range(len(data) - 5))


def test_matches_require_min_length_and_respect_document_boundaries(spark):
    passage, other = prose(1, 100), prose(2, 100)
    texts = [
        f"A{passage[:200]}B",
        f"C{passage[:200]}D",
        f"E{other[:199]}F",
        f"G{other[:199]}H",
    ]
    texts += [
        passage[300:400],
        passage[400:500],
        passage[300:500],
        "y" * 200,
        "z" * 201,
        "é" * 101,
        "ü" * 100 + "ö",
    ]
    records = list(enumerate(texts))
    assert_matches_brute_force(make_documents(spark, records), records, 200)


@pytest.mark.parametrize("width", [1, 13])
def test_hot_anchors_and_small_shards_match_brute_force(
    spark, monkeypatch, as_if_large, width
):
    monkeypatch.setattr(repeats, "CROWD", 3)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 500)
    rng = random.Random(width)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    texts += [
        f"{prose(i, 3)} a passage that many share {prose(-i, 3)}" for i in range(1, 30)
    ] + [texts[0]] * 9
    texts += [
        f"{i}{'tick tock ' * (i % 9)}{i}{'tick tock ' * 4}"[: 70 + i] + "z" * i
        for i in range(40)
    ]
    records = list(enumerate(texts))
    assert_matches_brute_force(
        make_documents(spark, records).repartition(3), records, width
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    assert_matches_brute_force(
        with_conflicting_columns(make_documents(spark, edge_case_records())),
        edge_case_records(),
        200,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_sample_data_report_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(
            read_sample_records(sample_dir), 200
        )
    ]
    assert sort_records(repeated_passages(spark, sample_dir).collect()) == sort_records(
        expected
    )
