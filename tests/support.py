"""Test helpers for building data directories, running jobs and comparing results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from reelforge.operators import graph, joins
from reelforge.sources import scratch
from reelforge.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows, ddl):
    """Build an Arrow table from rows and a DDL schema, padding short rows with nulls."""
    schema = pa.schema(
        (name.strip("`"), ARROW_TYPES[dtype])
        for name, dtype in map(str.split, ddl.split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark, records, ddl):
    """Create a DataFrame from records of primitive types, via Arrow so the planner has size statistics."""
    return spark.createDataFrame(make_arrow_table(records, ddl))


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plans of writes and checkpoints in the block, which a job's final plan doesn't show."""
    plans = []

    def with_plan_capture(method, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return method(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            with_plan_capture(DataFrame.checkpoint, lambda df: df),
        )
        for name in ("parquet", "csv", "text"):
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_capture(
                    getattr(DataFrameWriter, name), lambda writer: writer._df
                ),
            )
        yield plans


def write_tables(data_dir, **tables):
    assert set(tables) <= set(SCHEMAS)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def _sort_key(row):
    return [
        (value is not None, value if isinstance(value, (int, str)) else repr(value))
        for value in row
    ]


def _normalise_for_comparison(table):
    records = table.to_pylist()
    for record in records:
        if "record_json" in record:
            record["record_json"] = json.dumps(
                json.loads(record["record_json"]), sort_keys=True
            )
    return sorted(
        records,
        key=lambda record: repr(
            [value for value in record.values() if not isinstance(value, float)]
        ),
    )


def _close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        _normalise_for_comparison(actual), _normalise_for_comparison(expected)
    ):
        assert all(
            map(_close, actual_row.values(), expected_row.values())
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


@contextmanager
def large_data_paths(spark):
    """Force the large-data code paths: no small-input shortcuts or auto-broadcast, and a hot-key threshold of 3 rows."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "SMALL_INPUT_BYTES", -1)
        patch.setattr(joins, "HOT_KEY_ROWS", 3)
        patch.setattr(joins, "MAX_INLINE_NEEDLES", 1)
        patch.setattr(graph, "BLOCK_SIZE", 1)
        patch.setattr(graph, "HOT_HUB_BLOCKS", 1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@contextmanager
def side_by_side(request, run, *parameters):
    """Submit ``run`` for each selected test using the requesting fixture; yield futures keyed by ``parameters`` values.

    Query planning dominates on small tables, so running a few jobs concurrently saves most of the runtime.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        tuple(map(test.callspec.params.get, parameters))
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(run, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
