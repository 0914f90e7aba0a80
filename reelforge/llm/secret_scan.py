"""Detect and redact credentials: high-recall patterns find candidates, and a random forest removes false positives.

The forest is trained by MLlib on all labelled findings. Its size is bounded by its depth, so it is
serialised in the task closure, and scanning needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import (
    Batches,
    map_batches,
    apply_arrow_udf,
    split_row_ranges,
)
from reelforge.llm.secret_candidates import features, find_candidates
from reelforge.sources.scratch import checkpoint, new_scratch_path

REDACTION_MARKER = "[SECRET]"
FINDING_SCHEMA = "struct<start long, stop long, rule string, candidate string, before string, after string, score double>"
_FEATURE_INPUT_COLUMNS = ("rule", "candidate", "before", "after", "path")


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as flat node arrays.

    Each node has a split feature (``tested``), a threshold (``limits``), two ``children`` (itself,
    for a leaf) and the fraction of its training samples that are secrets (``shares``).
    """

    roots: np.ndarray
    tested: np.ndarray
    limits: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the probability that each row of features is a secret."""
        rows = np.arange(len(feature_matrix))[:, None]
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        while (self.tested[nodes] >= 0).any():
            nodes = self.children[
                nodes,
                (feature_matrix[rows, self.tested[nodes]] > self.limits[nodes]).astype(
                    int
                ),
            ]
        return self.shares[nodes].mean(axis=1)

    def _judge(
        self, texts: pa.Array, paths: pa.Array
    ) -> Iterator[tuple[str | None, list[tuple]]]:
        """Yield each decoded text with its scored candidates."""
        for rows in split_row_ranges(texts):
            decoded = [
                data if data is None else data.decode(errors="replace")
                for data in texts[rows].to_pylist()
            ]
            matches = [find_candidates(text or "") for text in decoded]
            with_paths = zip(matches, paths[rows].fill_null("").to_pylist())
            feature_matrix = np.array(
                [
                    features(*match[2:], path)
                    for candidates, path in with_paths
                    for match in candidates
                ]
            )
            scores = iter(self.predict(feature_matrix).tolist())
            yield from (
                (text, [(*match, next(scores)) for match in candidates])
                for text, candidates in zip(decoded, matches)
            )

    def findings(self, text: Column, path: Column) -> Column:
        """Return all candidates in a text as ``FINDING_SCHEMA`` records.

        A null text has no findings; a null path is treated as empty.
        """

        def find_secrets(texts: pa.Array, paths: pa.Array) -> pa.Array:
            string_fields = [
                (name, pa.string()) for name in _FEATURE_INPUT_COLUMNS[:-1]
            ]
            finding_type = pa.struct(
                [
                    ("start", pa.int64()),
                    ("stop", pa.int64()),
                    *string_fields,
                    ("score", pa.float64()),
                ]
            )
            return pa.array(
                [matches for _, matches in self._judge(texts, paths)],
                pa.list_(finding_type),
            )

        return apply_arrow_udf(
            find_secrets,
            f"array<{FINDING_SCHEMA}>",
            text.cast("binary"),
            path.cast("string"),
        )

    def redacted(self, text: Column, path: Column, min_score: float = 0.5) -> Column:
        """Replace each finding that scores at least ``min_score`` with ``REDACTION_MARKER``; null stays null."""

        def redact(text: str, matches: list[tuple]) -> str:
            bounds = [
                0,
                *(
                    pos
                    for start, stop, *_, score in matches
                    if score >= min_score
                    for pos in (start, stop)
                ),
                None,
            ]
            return REDACTION_MARKER.join(
                text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            )

        def redact_secrets(texts: pa.Array, paths: pa.Array) -> pa.Array:
            return pa.array(
                [
                    text and redact(text, matches)
                    for text, matches in self._judge(texts, paths)
                ],
                pa.string(),
            )

        return apply_arrow_udf(
            redact_secrets, "string", text.cast("binary"), path.cast("string")
        )


def _featurise_batches(batches: Batches) -> Iterator[list]:
    for batch in batches:
        columns = (
            batch[name].fill_null("").to_pylist() for name in _FEATURE_INPUT_COLUMNS
        )
        yield [list(map(features, *columns)), batch["label"]]


def train_secret_forest(
    labelled: DataFrame, n_trees: int = 30, max_depth: int = 10, seed: int = 0
) -> SecretForest:
    """Train a random forest on findings ``(rule, candidate, before, after, path)`` labelled by ``is_secret``.

    Findings with a null label are dropped, other nulls are treated as empty, and duplicate rows count
    each time. Without labelled findings nothing can be ruled out, so every candidate scores 1.
    """
    training = labelled.filter("is_secret IS NOT NULL").select(
        *_FEATURE_INPUT_COLUMNS, F.col("is_secret").cast("int").alias("label")
    )
    # Checkpoint first: findings often come from a Python UDF, and chaining another would permanently
    # double each executor's Python workers.
    featurised = checkpoint(
        map_batches(
            checkpoint(training),
            _featurise_batches,
            "features array<double>, label int",
        )
    )
    # Drop constant features: a node whose random feature subset is all constant would stop splitting.
    feature_stats = (
        featurised.select(F.posexplode("features"))
        .groupBy("pos")
        .agg(F.expr("min(col) < max(col) AS varies"))
    )
    varying_indices = sorted(
        row.pos for row in feature_stats.filter("varies").collect()
    )
    if not varying_indices:
        positive_rate = featurised.selectExpr("coalesce(avg(label), 1)").first()[0]
        return SecretForest(
            np.array([0]),
            np.array([-1]),
            np.zeros(1),
            np.array([[0, 0]]),
            np.array([positive_rate]),
        )
    slicer = VectorSlicer(inputCol="all", outputCol="features", indices=varying_indices)
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    model_path = new_scratch_path(labelled.sparkSession)
    classifier.fit(
        slicer.transform(
            featurised.select("label", array_to_vector("features").alias("all"))
        )
    ).save(model_path)
    model_data = labelled.sparkSession.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = model_data.selectExpr(
        "treeID",
        "id",
        "split.featureIndex",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
        "IF(leftChild < 0, id, leftChild)",
        "IF(rightChild < 0, id, rightChild)",
        "coalesce(1 - try_divide(impurityStats[0], aggregate(impurityStats, 0D, (a, b) -> a + b)), 1)",
    )
    _, ids, split_features, thresholds, left, right, probs = map(
        np.array, zip(*sorted(nodes.collect()))
    )
    tree_offsets = np.arange(len(ids)) - ids
    children = np.column_stack([tree_offsets + left, tree_offsets + right])
    return SecretForest(
        np.flatnonzero(ids == 0),
        np.array([*varying_indices, -1])[split_features],
        thresholds,
        children,
        probs,
    )


def scan_secrets(
    docs: DataFrame, forest: SecretForest, path_col: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``path`` (from ``path_col``) and the scored ``findings`` for each input row.

    Once exploded and manually labelled, the findings are the input of ``train_secret_forest``. Null and
    empty texts have no findings, texts may have any length, ids and rows may be null or duplicated,
    other columns are ignored, and an empty table returns no rows.
    """
    findings = forest.findings(F.col("text"), F.col(path_col))
    return docs.select(
        "doc_id", F.col(path_col).alias("path"), findings.alias("findings")
    )
