import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reelforge.llm.licenses import NoticeFinder, scan_licenses
from reelforge.llm.notices import SHORT_NOTICES, Notice
from reelforge.llm.queries import license_notices
from tests.llm.corpus import (
    make_documents,
    edge_case_records,
    sort_records,
    read_sample_records,
    with_conflicting_columns,
)

PHRASES = {
    "mit": b"mit license",
    "apache": b"apache license",
    "gpl": b"general public license",
}
FINDER = NoticeFinder(SHORT_NOTICES)


def find_exact_matches(doc_id, text, *_):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (offset, label)
        for label, phrase in PHRASES.items()
        for offset in range(len(words))
        if words[offset : offset + phrase.count(b" ") + 1] == phrase.split()
    ]
    offsets = [offset for offset, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(offsets, default=None),
        max(offsets, default=None),
        labels,
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(["ab", "abc", "ba", "cab", "a", "c", "abcab", "bc", "aba"]),
        max_size=9,
    )
)
@example(["cab", "ab", "cab"])
def test_seed_matching_agrees_with_brute_force(words):
    phrase, text = "abc ab cab", " ".join(words)
    spans = [
        " ".join(words[start:stop])
        for start in range(len(words))
        for stop in range(start + 1, len(words) + 1)
    ]
    _, matches = NoticeFinder([Notice("x", phrase, 2)]).scan(text.encode())
    assert bool(matches) == any(edit_distance(span, phrase) <= 2 for span in spans)
    assert all(
        edit_distance(text[match[0] : match[1]], phrase) == match[5]
        for match in matches
    )


# The misspellings are synthetic test data.
@pytest.mark.parametrize(
    "found, label, edits",
    [
        ("GNU Genera1 Public\n  Licence", "gpl", 2),
        ("under the MIT Licnse", "mit", 1),
        ("ALL RIGHTS, RESERVD", "proprietary", 1),
        ("Licensed under CC BY-NC", "cc-by-nc", 0),
        (
            "Permision is herby granted free of charge to any persn obtaining acopy",
            "mit",
            4,
        ),
    ],
)
def test_fuzzy_match_returns_span_label_and_edit_distance(found, label, edits):
    text = f"Été — 漢字 ... {found}. And so on."
    [(start, stop, word_offset, actual_label, _, actual_edits, _)] = FINDER.scan(
        text.encode()
    )[1]
    assert (text[start:stop], word_offset, actual_label, actual_edits) == (
        found,
        3,
        label,
        edits,
    )


@pytest.mark.parametrize(
    "text",
    [
        "under the MPL License",
        "all nights deserve",
        "the general public likes licences",
    ],
)
def test_ignores_other_license_names_and_ordinary_text(text):
    assert FINDER.scan(text.encode())[1] == []


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    records = [
        *edge_case_records(),
        (
            20,
            "submit license, MIT licenses, MIT_license; apache\n-LICENSE ÉMIT license",
        ),
    ]
    records += [
        (21, "mit license " * 20_000),
        (22, "x" * 100_000 + " general public license"),
    ]
    with_conflicting_columns(make_documents(spark, records)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = license_notices(spark, str(tmp_path)).collect()
    assert sort_records(row[:6] for row in report) == sort_records(
        find_exact_matches(*record) for record in records
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.labels)
        for row in report
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_sample_report_preserves_exact_matches_and_adds_labels(spark, sample_dir):
    records = read_sample_records(sample_dir)
    report = sorted(license_notices(spark, sample_dir).collect())
    for record, row in zip(sorted(records), report, strict=True):
        assert row[:6] == find_exact_matches(*record)
        extra_phrases = {"cc-by-nc": "CC BY-NC", "proprietary": "All rights reserved"}
        expected_labels = {
            *row.base_labels.split(","),
            *(label for label, phrase in extra_phrases.items() if phrase in record[1]),
        } - {""}
        assert row.labels == ",".join(sorted(expected_labels))
