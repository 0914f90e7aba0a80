"""Tests for file formats, versioned stores and scratch space."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelforge.sources import json_files, scratch, stores
from reelforge.sources.delimited import (
    load_extracts,
    read_dump,
    save_extracts,
    write_dump,
)
from reelforge.sources.json_files import read_store_files, write_store_files
from reelforge.sources.lines import read_numbered_lines, write_numbered_lines
from reelforge.sources.scratch import new_scratch_path, materialise
from reelforge.sources.stores import (
    append_store,
    load_store,
    load_upserted,
    replace_store,
    upsert_store,
)
from reelforge.sources.versions import list_live_versions
from tests.support import frame, rows

CELL_STRATEGY = st.none() | st.text(
    st.characters(codec="utf-8", exclude_characters="\t\r\n"), min_size=1
)
EDGE_CASE_CELLS = [
    '"',
    '""',
    '"Open',
    'a"b\\',
    '\\"',
    " ",
    " a ",
    "NA",
    "null",
    "#x",
    '\0"\0',
    "﻿x",
    " ",
    None,
]
TWO_COLUMN_SCHEMA = "a string, b string"


@settings(max_examples=3, deadline=None, database=None, phases=[Phase.generate])
@given(st.lists(st.tuples(CELL_STRATEGY, CELL_STRATEGY), min_size=30))
def test_dumps_and_extracts_round_trip(spark, records):
    df = frame(
        spark,
        [*records, *((a, b) for a in EDGE_CASE_CELLS for b in EDGE_CASE_CELLS)],
        TWO_COLUMN_SCHEMA,
    )
    df = df.replace("\\N", None)
    scratch_dir = new_scratch_path(spark)
    write_dump(df, f"{scratch_dir}/dump")
    assert rows(read_dump(spark, f"{scratch_dir}/dump", df.columns)) == rows(df)
    keyed_df = df.withColumn("tconst", F.lit("tt1"))
    assert rows(
        save_extracts(spark, {"table": keyed_df}, f"{scratch_dir}/extracts")["table"]
    ) == rows(keyed_df)


def test_published_dump_is_read_with_quoting_disabled(spark, tmp_path):
    (tmp_path / "d.tsv.gz").write_bytes(
        gzip.compress(b'titleId\tregion\n\\N\t\n"Open\tNA\n')
    )
    path = str(tmp_path / "d.tsv.gz")
    assert rows(read_dump(spark, path, ["region_code", "title_id"])) == [
        (None, None),
        ("NA", '"Open'),
    ]
    with pytest.raises(ValueError, match="no column tconst"):
        read_dump(spark, path, ["tconst"])


def test_numbered_lines_round_trip(spark, out_dir):
    lines_df = frame(
        spark,
        enumerate(["a\tb", "", None, "%0A\n%25\r\n"], -1),
        "line_id bigint, line_text string",
    )
    write_numbered_lines(lines_df, out_dir)
    assert rows(read_numbered_lines(spark, out_dir)) == rows(lines_df)


def create_failing_df(spark):
    return spark.range(0, 8, numPartitions=8).select(
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("stop"))
        .alias("id")
    )


def test_missing_store_loads_as_empty_only_when_schema_is_given(spark, out_dir):
    assert load_store(spark, out_dir, "id bigint").dtypes == [("id", "bigint")]
    with pytest.raises(FileNotFoundError):
        load_store(spark, out_dir)


def test_store_can_be_replaced_from_its_own_rows(spark, out_dir):
    append_store(spark.range(2), out_dir)
    replace_store(load_store(spark, out_dir).selectExpr("id + 10 AS id"), out_dir)
    append_store(spark.range(1).selectExpr("id", "'x' AS more"), out_dir)
    assert rows(load_store(spark, out_dir)) == [(0, "x"), (10, None), (11, None)]


@pytest.mark.parametrize("write", [append_store, replace_store])
def test_failed_write_leaves_store_unchanged(spark, out_dir, write):
    append_store(spark.range(1), out_dir)
    with pytest.raises(Exception, match="stop"):
        write(create_failing_df(spark), out_dir, "batch-1")
    assert rows(load_store(spark, out_dir)) == [(0,)]
    assert rows(write(spark.range(5, 6), out_dir, "batch-1")) == [(5,)]


def test_extracts_are_replaced_atomically(spark, out_dir):
    save_extracts(spark, {"a": spark.range(3), "b": spark.range(3)}, out_dir)
    save_extracts(spark, {"a": spark.range(1), "b": spark.range(1)}, out_dir)
    with pytest.raises(Exception, match="stop"):
        save_extracts(
            spark, {"a": spark.range(2), "b": create_failing_df(spark)}, out_dir
        )
    extracts = load_extracts(spark, out_dir)
    assert {name: rows(df) for name, df in extracts.items()} == {
        "a": [("0",)],
        "b": [("0",)],
    }


def test_append_is_idempotent_per_batch_label(spark, out_dir):
    append_store(spark.range(1), out_dir, "batch-1")
    assert (
        rows(append_store(spark.range(9), out_dir, "batch-1"))
        == rows(load_store(spark, out_dir))
        == [(0,)]
    )


def test_upserts_are_idempotent_across_replays_and_compaction(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(stores, "COMPACT_AT_VERSIONS", 2)
    for batch_id in (0, 1, 1, 2, 2, 0, 3):
        updates_df = frame(
            spark, [("every", 1), (f"only {batch_id}", 1)], "key string, n bigint"
        )
        upsert_store(
            updates_df,
            out_dir,
            ["key"],
            f"batch-{batch_id}",
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        )
    assert rows(load_upserted(spark, out_dir, ["key"])) == [
        ("every", 4),
        *((f"only {i}", 1) for i in range(4)),
    ]
    assert len(list_live_versions(spark, out_dir)) == 2


def test_replace_store_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    replace_store(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_materialise_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialise(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=mock_context))


def test_small_stores_write_one_file_each_and_read_into_one_partition_per_core(
    spark, tmp_path
):
    n_cores = spark.sparkContext.defaultParallelism
    store_dir = tmp_path / "old stores"
    write_store_files(
        spark.range(50 * n_cores).selectExpr("string(id) AS store_json"),
        f"file://{store_dir}",
    )
    assert len(list(store_dir.iterdir())) == 50 * n_cores
    files_df = read_store_files(spark, str(store_dir), "ratings")
    assert files_df.rdd.getNumPartitions() == n_cores
    assert rows(files_df, "store_json") == sorted(
        (f"{i}\n",) for i in range(50 * n_cores)
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_store_files_round_trip_on_mounted_and_unmounted_file_systems(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(json_files, "mounted_path", lambda *_: None)
    # Synthetic edge cases: duplicates, malformed JSON, CRLF line endings, and empty or null content.
    for name, texts in {
        "some": ["{}", "{}", '{"a":\r\n"\u00e9\U0001f39e', "", None],
        "none": [],
    }.items():
        write_store_files(
            frame(spark, [(text,) for text in texts], "store_json string"),
            f"{tmp_path}/{name}",
        )
        actual_rows = rows(
            read_store_files(spark, f"{tmp_path}/{name}", "ratings"), "store_json"
        )
        assert actual_rows == sorted((f"{text or ''}\n",) for text in texts)
