"""Assign coarse topics to a corpus without a topic column, using spherical k-means over hashed content words.

Vectors are mean-centred per language first, or the clusters would just reproduce the languages. They
are integer-valued, so sums are exact and the topics don't depend on how the rows are partitioned.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import (
    Batches,
    map_batches,
    apply_arrow_udf,
    split_row_ranges,
    split_words,
)
from reelforge.llm.tables import checkpoint_to_parquet, row_as_struct
from reelforge.operators.joins import salted_join

_VECTOR_DIM = 64
_VECTOR_NORM = 1000

# Shorter words are mostly function words.
_MIN_CONTENT_BYTES = 5


def _vectorise_texts(texts: pa.Array) -> pa.Array:
    """Return each text's word count and a normalised vector of its content words, using signed feature hashing."""
    chunks = []
    for rows in split_row_ranges(texts):
        words = split_words(texts[rows])
        signs = np.where(words.vocabulary >> 63, 1, -1) * (
            words.sizes >= _MIN_CONTENT_BYTES
        )
        columns = (words.vocabulary % _VECTOR_DIM).astype(np.int64)
        flat_indices = (
            np.repeat(np.arange(len(words.lengths)) * _VECTOR_DIM, words.lengths)
            + columns[words.indices]
        )
        counts = np.bincount(
            flat_indices, signs[words.indices], len(words.lengths) * _VECTOR_DIM
        ).reshape(-1, _VECTOR_DIM)
        vectors = _normalise_vectors(counts).astype(np.int32)
        chunks.append(
            pa.StructArray.from_arrays(
                [words.lengths, pa.array(list(vectors))], ["n_tokens", "vector"]
            )
        )
    return pa.concat_arrays(chunks)


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, _VECTOR_DIM).astype(np.int64)


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.rint(
        _VECTOR_NORM * vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)
    ).astype(np.int64)


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm over all rows."""

    def sum_by_cluster(batches: Batches) -> Iterator[list]:
        sums = np.zeros_like(centroids)
        for batch in batches:
            matrix = _as_matrix(batch["vector"])
            np.add.at(sums, (matrix @ centroids.T).argmax(axis=1), matrix)
        yield [np.arange(sums.size), sums.ravel()]

    totals = centroids.copy()
    for flat_index, total in (
        map_batches(vectors, sum_by_cluster, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .collect()
    ):
        totals.flat[flat_index] += total
    return _normalise_vectors(totals)


def with_topics(
    docs: DataFrame,
    n_topics: int = 8,
    n_iterations: int = 4,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus ``n_tokens``, the word count, and a zero-based ``topic``.

    Existing columns with those two names are replaced. Null texts are treated as empty, a null
    language forms its own group, and ties go to the lower topic id.
    """
    profile = apply_arrow_udf(
        _vectorise_texts, "struct<n_tokens long, vector array<int>>", "text"
    )
    passthrough = row_as_struct(docs if keep is None else docs.select(*keep))
    vectorised = checkpoint_to_parquet(
        docs.select(
            passthrough, F.struct("lang").alias("language"), profile.alias("profile")
        )
    )
    means = [
        F.expr(f"int(sum(profile.vector[{i}]) DIV count(*))")
        for i in range(_VECTOR_DIM)
    ]
    centred = salted_join(
        vectorised,
        checkpoint_to_parquet(
            vectorised.groupBy("language").agg(F.array(*means).alias("mean"))
        ),
        "language",
    )
    centred = centred.selectExpr(
        "row",
        "profile.n_tokens",
        "zip_with(profile.vector, mean, (x, m) -> x - m) AS vector",
    )
    vectors = centred.select("vector")
    seeds = (
        vectors.distinct()
        .orderBy(F.xxhash64("vector"), "vector")
        .limit(n_topics)
        .collect()
    )
    centroids = _normalise_vectors(
        np.array([row.vector for row in seeds] or [[0] * _VECTOR_DIM])
    )
    for _ in range(n_iterations):
        centroids = _update_centroids(vectors, centroids)

    def nearest_topic(vectors: pa.Array) -> pa.Array:
        return pa.array((_as_matrix(vectors) @ centroids.T).argmax(axis=1), pa.int32())

    topic = apply_arrow_udf(nearest_topic, "int", "vector")
    updated_row = (
        F.col("row").withField("n_tokens", F.col("n_tokens")).withField("topic", topic)
    )
    return centred.select(updated_row.alias("row")).select("row.*")
