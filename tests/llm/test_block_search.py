import math

import duckdb
import numpy as np
import pytest

from reelforge.definitions import build_sql_definition
from reelforge.llm import block_search
from reelforge.llm.block_search import (
    build_block_index,
    quantise,
    search_shard,
    search_top_k,
)
from reelforge.llm.queries import nearest_vectors
from tests.llm.corpus import sort_records, with_conflicting_columns
from tests.support import assert_same_rows


def brute_force_top_k(records, k):
    valid_vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in records
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in valid_vectors:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in valid_vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def search(spark, records, k):
    embeddings = spark.createDataFrame(records, "vec_id long, embedding array<double>")
    vectors = with_conflicting_columns(
        embeddings.withColumn("vector", quantise("embedding"))
    )
    return sort_records(search_top_k(build_block_index(vectors), vectors, k).collect())


def test_matches_brute_force_with_ties_across_shards_and_batches(spark, monkeypatch):
    monkeypatch.setattr(block_search, "BLOCK_ROWS", 3)
    monkeypatch.setattr(block_search, "SHARD_ROWS", 40)
    monkeypatch.setattr(block_search, "QUERIES_AT_ONCE", 70)
    records = list(
        enumerate(
            (np.random.default_rng(0).integers(-2, 3, (300, 3)) / 256).tolist(), -100
        )
    )
    assert search(spark, records, 5) == sort_records(brute_force_top_k(records, 5))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    records = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf]),
        (None, [1.0]),
        (5, []),
    ]
    records += [
        (6, [0.5, -0.001]),
        (6, [0.5, -0.001]),
        (7, [-1.0]),
        (8, [1e6 + 0.01, -3e5, 7.0]),
        (9, [1e6, 0.3]),
    ]
    assert search(spark, records, 20) == sort_records(brute_force_top_k(records, 20))


@pytest.mark.parametrize("records", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, records):
    assert search(spark, records, 5) == []


def test_prunes_blocks_from_other_clusters():
    blocks = (
        np.random.default_rng(0).integers(-3, 4, (32, 16, 32))
        + 100 * np.eye(32, dtype=int)[:, None]
    )
    ids = np.arange(32 * 16)
    block_maxima = np.hstack([blocks.max(axis=1), -blocks.min(axis=1)])
    _, neighbour_ids, n_scored = search_shard(
        ids[::16], blocks[:, 0], ids, blocks, block_maxima, 5
    )
    assert n_scored == 32 and (neighbour_ids // 16 == np.arange(32)[:, None]).all()


def test_sample_results_match_sql_definition(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(build_sql_definition("nearest_vectors")).to_arrow_table()
    assert_same_rows(nearest_vectors(spark, sample_dir).toArrow(), expected)
