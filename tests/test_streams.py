"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelforge.jobs import JOBS
from reelforge.plans.responses.ratings import (
    merge_rating_versions,
    extract_rating_versions,
)
from reelforge.sources.stores import load_upserted
from reelforge.sources.tables import read_table
from reelforge.streaming.landing import StreamConsumer
from tests.expected import compute_expected
from tests.support import assert_same_rows, frame, rows

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def split_input_into_batches(data_dir, job_name):
    """Split the job's input at random offsets, with responses in arrival order and export lines in random order."""
    rng = random.Random(job_name)
    if job_name == "stream_export_upsert":
        table = pq.read_table(f"{data_dir}/export_lines.parquet")
        table = table.take(rng.sample(range(len(table)), len(table)))
    else:
        table = pq.read_table(f"{data_dir}/responses.parquet").sort_by("seq")
    offsets = [0, rng.randrange(12, 17), rng.randrange(17, len(table) - 5), len(table)]
    return [table[start:end] for start, end in zip(offsets, offsets[1:])]


def test_table_replay_is_idempotent(spark, awkward_dir, out_dir):
    JOBS["stream_key_ledger"](spark, awkward_dir, out_dir)
    rerun_df = JOBS["stream_key_ledger"](spark, awkward_dir, out_dir)
    assert_same_rows(
        rerun_df.toArrow(), compute_expected("stream_key_ledger", awkward_dir)
    )


def test_replay_recovers_from_partial_write_to_landing_dir(spark, awkward_dir, out_dir):
    landing_dir = Path(out_dir, "streams", "key_ledger", "landing")
    landing_dir.mkdir(parents=True)
    responses = pq.read_table(f"{awkward_dir}/responses.parquet").sort_by("seq")
    pq.write_table(responses[-5:-1], landing_dir / "part.parquet")
    ledger_df = JOBS["stream_key_ledger"](spark, awkward_dir, out_dir)
    assert_same_rows(
        ledger_df.toArrow(), compute_expected("stream_key_ledger", awkward_dir)
    )


def test_backlog_is_processed_in_bounded_batches_in_arrival_order(
    spark, tmp_path, out_dir
):
    schema_df = frame(spark, [], "seq bigint")
    batches = []
    for seq, name in enumerate("cab"):
        pq.write_table(
            frame(spark, [(seq,)], "seq bigint").toArrow(), tmp_path / f"{name}.parquet"
        )
        os.utime(tmp_path / f"{name}.parquet", (seq, seq))
    StreamConsumer(out_dir, lambda df, _: batches.append(rows(df))).drain(
        schema_df, f"{tmp_path}/*.parquet", files_per_batch=2
    )
    assert batches == [[(0,), (1,)], [(2,)]]


def test_ratings_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, out_dir
):
    versions_df = extract_rating_versions(read_table(spark, awkward_dir, "responses"))
    newer_df = versions_df.filter("seq > 100")
    older_df = versions_df.filter("seq <= 100")
    for label, batch_df in [
        ("late", newer_df),
        ("early", older_df),
        ("early", older_df),
        ("late-again", newer_df),
    ]:
        merge_rating_versions(batch_df, out_dir, label)
    current_df = load_upserted(spark, f"{out_dir}/current", ["tconst"])
    assert_same_rows(
        current_df.toArrow(), compute_expected("upsert_latest_ratings", awkward_dir)
    )
