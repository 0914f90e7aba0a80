"""A text quality classifier that compares compression under dictionaries trained on good and bad text.

Texts are compressed in short frames, because a long input would mostly back-reference itself instead
of the dictionary. Labelled rows are split into two folds with one dictionary pair each, so that
calibration uses only out-of-fold scores.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import Batches, map_batches, apply_arrow_udf
from reelforge.llm.tables import sample_by_label, checkpoint_to_parquet

_FRAME_BYTES = 1024
_COMPRESSION_LEVEL = 3
_MIN_DICTIONARY_BYTES = 1024
_FOLDS = (0, 1)
_BAD, _GOOD = 0, 1

# Text length at which the compression difference gets half the weight it has for a very long text.
_SHRINKAGE_BYTES = 256
_RIDGE_PENALTY = 1e-3


class _CompressionScorer:
    """Scores texts with one ``(bad, good)`` pair of compression dictionaries."""

    def __init__(self, dictionaries: Sequence[bytes]):
        self._bad, self._good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
                write_dict_id=False,
            )
            for dictionary in dictionaries
        )

    def difference(self, data: bytes) -> float:
        """Return the bytes saved by the good dictionary relative to the bad one, per input byte."""
        frames = (
            data[offset : offset + _FRAME_BYTES]
            for offset in range(0, len(data), _FRAME_BYTES)
        )
        bytes_saved = sum(
            len(self._bad.compress(frame)) - len(self._good.compress(frame))
            for frame in frames
        )
        return bytes_saved / max(len(data), 1)


def _train_dictionary(frames: list[bytes], size: int) -> bytes:
    """Train a zstd dictionary, falling back to the concatenated frames if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, frames, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(frames)[:size]


def _train_dictionary_pairs(
    sample: DataFrame, max_frames: int, max_bytes: int
) -> list[tuple[bytes, ...]]:
    """Train each fold's ``(bad, good)`` dictionaries.

    Up to ``max_frames`` frames per label are sampled evenly across documents.
    """
    n_frames_expr = f"(length(data) + {_FRAME_BYTES - 1}) DIV {_FRAME_BYTES}"
    exploded = sample.filter("length(data) > 0").selectExpr(
        "*", f"explode(sequence(0, {n_frames_expr} - 1)) AS at"
    )
    frames = exploded.selectExpr(
        "label",
        "fold",
        f"substring(data, int(at * {_FRAME_BYTES} + 1), {_FRAME_BYTES}) AS frame",
        f"pmod(xxhash64(doc_id, at), {2**31}) * ({n_frames_expr}) AS draw",
    )
    rows_by_label = [
        frames.filter(F.col("label") == label)
        .orderBy("draw", "frame")
        .limit(max_frames)
        .collect()
        for label in (_BAD, _GOOD)
    ]
    pairs = []
    for fold in _FOLDS:
        frames_by_label = [
            [bytes(row.frame) for row in rows if row.fold == fold]
            for rows in rows_by_label
        ]
        # Use equal sizes so that a larger dictionary doesn't bias scores towards the majority class.
        size = min(
            max_bytes,
            max(
                _MIN_DICTIONARY_BYTES,
                min(sum(map(len, label_frames)) for label_frames in frames_by_label)
                // 2,
            ),
        )
        pairs.append(
            tuple(
                _train_dictionary(label_frames, size)
                for label_frames in frames_by_label
            )
        )
    return pairs


def _calibration_features(differences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build the calibration features, down-weighting the less reliable differences of short texts."""
    reliability = sizes / (sizes + _SHRINKAGE_BYTES)
    return np.column_stack(
        [np.ones(len(sizes)), reliability, reliability * differences]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with Newton's method. Smoothed targets prevent overconfidence on separable data."""
    n_good = labels.sum()
    n_bad = len(labels) - labels.sum()
    targets = np.where(labels, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    weights = np.zeros(features.shape[1])
    ridge = _RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(100):
        probabilities = _logistic(features @ weights)
        hessian = features.T * (probabilities * (1 - probabilities)) @ features + ridge
        weights -= (
            np.linalg.solve(
                hessian, features.T @ (probabilities - targets) + ridge @ weights
            )
            / 2
        )
    return weights


@dataclass(frozen=True)
class CompressionClassifier:
    """A trained model: each fold's ``(bad, good)`` dictionaries and the probability calibration weights."""

    dictionaries: list[tuple[bytes, ...]]
    weights: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, without truncating it. Null and empty texts get a fixed score."""
        dictionaries = self.dictionaries
        weights = self.weights

        def score_quality(texts: pa.Array) -> pa.Array:
            scorers = [_CompressionScorer(pair) for pair in dictionaries]
            texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            differences = np.mean(
                [list(map(scorer.difference, texts)) for scorer in scorers], axis=0
            )
            return pa.array(
                _logistic(
                    (
                        _calibration_features(
                            differences, np.array(list(map(len, texts)))
                        )
                        * weights
                    ).sum(axis=1)
                )
            )

        return apply_arrow_udf(score_quality, "double", text)


def train_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    dictionary_bytes: int = 2**15,
) -> CompressionClassifier:
    """Train a classifier on the ``docs`` labelled 1 (good) or 0 (bad) in ``labels (doc_id, quality)``.

    Per label, at most ``max_examples`` ids are sampled and at most that many 1 KB frames are collected.
    Rows without a valid label are skipped, duplicate rows count once, and other columns are ignored.
    With only one class, all scores are biased towards it; with no labelled rows, all scores are 0.5.
    """
    bad_docs, good_docs = (
        sample_by_label(docs, labels, label, max_examples).withColumn(
            "label", F.lit(label)
        )
        for label in (_BAD, _GOOD)
    )
    # Assign folds by text hash so that duplicate texts can't leak across folds.
    examples = (
        bad_docs.union(good_docs)
        .groupBy("doc_id", "label")
        .agg(F.expr("binary(coalesce(max(text), '')) AS data"))
    )
    sample = checkpoint_to_parquet(
        examples.selectExpr("*", f"pmod(xxhash64(data), {len(_FOLDS)}) AS fold")
    )
    dictionaries = _train_dictionary_pairs(sample, max_examples, dictionary_bytes)

    def score_out_of_fold(batches: Batches) -> Iterator[list]:
        out_of_fold_scorers = [
            _CompressionScorer(pair) for pair in reversed(dictionaries)
        ]
        for batch in batches:
            texts, folds = batch["data"].to_pylist(), batch["fold"].to_pylist()
            differences = [
                out_of_fold_scorers[fold].difference(data)
                for data, fold in zip(texts, folds)
            ]
            yield [differences, list(map(len, texts)), batch["label"]]

    scored_rows = sorted(
        map_batches(
            sample, score_out_of_fold, "difference double, size long, label int"
        ).collect()
    )
    differences, sizes, true_labels = np.array(scored_rows, float).reshape(-1, 3).T
    return CompressionClassifier(
        dictionaries,
        tuple(
            _fit_platt_scaling(
                _calibration_features(differences, sizes), true_labels
            ).tolist()
        ),
    )
