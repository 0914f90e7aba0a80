import zlib

import numpy as np
import pytest

from reelforge.llm.compression_quality import train_compression_classifier
from reelforge.llm.queries import train_quality_classifier, quality_scores
from tests.llm.corpus import (
    make_documents,
    edge_case_records,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed, n_words):
    return prose(seed, n_words).upper().replace(" ", "?! ")


def examples(spark):
    return make_documents(
        spark,
        [
            (doc_id, (prose if doc_id % 2 else junk)(doc_id, 200))
            for doc_id in range(100, 200)
        ],
    )


def collect_scores(classifier, docs):
    return [row[0] for row in docs.select(classifier.score("text")).collect()]


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    scored_rows = quality_scores(spark, sample_dir).collect()
    assert len(scored_rows) == len(read_table_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.95
    )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out_rows])
        <= 0.04
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def train_classifier(flip_held_out):
        labels = [
            (
                doc_id,
                doc_id % 2 ^ (flip_held_out and zlib.crc32(b"%d" % doc_id) % 4 == 2),
            )
            for doc_id in range(100, 200)
        ]
        frame(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{flip_held_out}/labels.parquet"
        )
        return train_quality_classifier(
            spark,
            examples(spark).repartition(1 + flip_held_out),
            f"{tmp_path}/{flip_held_out}",
        )

    assert train_classifier(False) == train_classifier(True)


def test_scores_full_text_and_handles_edge_case_rows(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(100, 200)] + [
        (None, 1),
        (1, 0),
        (2, None),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
    ]
    docs = with_conflicting_columns(
        examples(spark).union(make_documents(spark, edge_case_records()))
    )
    classifier = train_compression_classifier(docs, frame(spark, labels, LABELS_SCHEMA))
    assert all(0 <= score <= 1 for score in collect_scores(classifier, docs))
    texts = [prose(1, 300) + junk(2, 20_000), junk(1, 300) + prose(2, 20_000), None, ""]
    junk_score, prose_score, null_score, empty_score = collect_scores(
        classifier, make_documents(spark, list(enumerate(texts)))
    )
    assert junk_score < 0.1 and prose_score > 0.9 and null_score == empty_score


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(101, 1), (103, 1), (105, 1)], 0.5, 1)]
)
def test_scores_are_valid_with_empty_or_single_class_labels(spark, labels, low, high):
    classifier = train_compression_classifier(
        examples(spark), frame(spark, labels, LABELS_SCHEMA)
    )
    assert all(
        low <= score <= high for score in collect_scores(classifier, examples(spark))
    )
    assert collect_scores(classifier, make_documents(spark, [])) == []
