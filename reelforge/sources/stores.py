"""Versioned Parquet tables with atomic append, overwrite and upsert."""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelforge.operators.columns import union_with_schema_evolution
from reelforge.operators.ranking import last_per_key
from reelforge.sources.folders import list_names
from reelforge.sources.scratch import materialise_if_large
from reelforge.sources.versions import (
    Version,
    list_live_versions,
    get_latest_version,
    publish_version,
)

# Compact a store once it has this many live versions, to bound the cost of reading it.
COMPACT_AT_VERSIONS = 16


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimiser recognises as empty."""
    return spark.read.schema(schema).parquet().limit(0)


def _create_reader(spark: SparkSession, schema_json: str):
    return spark.read.schema(StructType.fromJson(json.loads(schema_json)))


def _read_version(spark: SparkSession, version: Version) -> DataFrame:
    return _create_reader(spark, version.note).parquet(version.folder)


def _write_version(
    df: DataFrame,
    path: str,
    since: int | None,
    label: str = "",
    folders: Sequence[str] = (),
) -> DataFrame:
    writer = df.write.partitionBy(*folders) if folders else df.write
    return _read_version(
        df.sparkSession,
        publish_version(
            df.sparkSession, path, writer.parquet, since, label, df.schema.json()
        ),
    )


def _empty_initial_store(
    spark: SparkSession, path: str, schema: StructType | str | None
) -> DataFrame:
    if schema is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return empty_table(spark, schema)


def _read_versions(spark: SparkSession, versions: Sequence[Version]) -> DataFrame:
    folders_by_schema = defaultdict(list)
    for version in versions:
        folders_by_schema[version.note].append(version.folder)
    return union_with_schema_evolution(
        *(
            _create_reader(spark, schema_json).parquet(*folders)
            for schema_json, folders in folders_by_schema.items()
        )
    )


def load_store(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Load a store, merging schemas across versions, or return an empty table with ``schema`` on the first run."""
    versions = list_live_versions(spark, path)
    return (
        _read_versions(spark, versions)
        if versions
        else _empty_initial_store(spark, path, schema)
    )


def replace_store(
    df: DataFrame, path: str, label: str = "", folders: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the store with ``df``, partitioned by the columns in ``folders``, and return the stored rows."""
    return _write_version(df, path, 0, label, folders)


def load_or_build_store(
    spark: SparkSession, path: str, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the store at ``path``, first overwriting it with ``build()`` unless its latest version has ``label``."""
    latest_version = get_latest_version(spark, path)
    return (
        _read_version(spark, latest_version)
        if latest_version and latest_version.label == label
        else replace_store(build(), path, label)
    )


def _compact_recent_versions(
    spark: SparkSession, path: str, live: list[Version]
) -> None:
    """Compact the most recent versions, skipping older ones with more appends than all later versions combined.

    This limits write amplification: a row is rewritten only when its version's append count at least doubles.
    """
    append_counts = [version.number - version.since + 1 for version in live]
    start_index = next(
        (
            i
            for i in range(len(live))
            if append_counts[i] <= sum(append_counts[i + 1 :])
        ),
        len(live) - 2,
    )
    _write_version(
        _read_versions(spark, live[start_index:]), path, live[start_index].since
    )


def append_store(df: DataFrame, path: str, label: str = "") -> DataFrame:
    """Append ``df`` atomically and return the stored rows. Replaying a previously used ``label`` writes nothing.

    Empty appends to an existing store are skipped, so ``df`` should be cheap to evaluate twice.
    """
    spark = df.sparkSession
    if existing_version := label and get_latest_version(spark, path, label):
        return _read_version(spark, existing_version)
    live_versions = list_live_versions(spark, path)
    if live_versions and df.isEmpty():
        return empty_table(spark, df.schema)
    # Compact before writing, so the only batch that can be replayed always has its own live version.
    if len(live_versions) >= COMPACT_AT_VERSIONS:
        _compact_recent_versions(spark, path, live_versions)
    return _write_version(df, path, None, label)


def load_upserted(
    spark: SparkSession,
    path: str,
    key: Sequence[str],
    schema: StructType | str | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return the latest row per key from an upserted store, optionally restricted to the keys in ``only``."""
    versions = list_live_versions(spark, path)
    if not versions:
        return _empty_initial_store(spark, path, schema)
    df = union_with_schema_evolution(
        *(
            _read_version(spark, version).withColumn("_version", F.lit(i))
            for i, version in enumerate(versions)
        )
    )
    if only is not None:
        df = df.join(only, list(key), "left_semi")
    return (last_per_key(df, key, "_version") if len(versions) > 1 else df).drop(
        "_version"
    )


def upsert_store(
    changes: DataFrame,
    path: str,
    key: Sequence[str],
    label: str,
    merge_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Upsert ``changes`` by ``key``, writing only the affected rows. Replaying a ``label`` is a no-op.

    ``changes`` must have one row per key, which replaces the stored row. If ``merge_fn`` is given, it
    receives the union of the stored and incoming rows and returns the row to keep for each key.
    """
    spark = changes.sparkSession
    if get_latest_version(spark, path, label):
        return
    n_versions = len(list_live_versions(spark, path))
    if merge_fn and n_versions:
        changes = materialise_if_large(changes)
        changes = merge_fn(
            load_upserted(spark, path, key, only=changes).unionByName(changes)
        )
    _write_version(changes, path, None, label)
    if n_versions >= COMPACT_AT_VERSIONS:
        replace_store(load_upserted(spark, path, key), path, label)


def replace_partitions(df: DataFrame, path: str, folders: Sequence[str]) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the newly stored rows."""
    return _write_version(df, path, None, folders=folders)


def _list_partitions(spark: SparkSession, folder: str) -> set[str]:
    names = [name for name in list_names(spark, folder) if "=" in name]
    return {
        f"/{name}{subpath}"
        for name in names
        for subpath in _list_partitions(spark, f"{folder}/{name}") or {""}
    }


def load_partitions(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Load the latest version of each partition from a store written by ``replace_partitions``."""
    dfs, seen_partitions = [], set()
    for version in reversed(list_live_versions(spark, path)):
        live_partitions = _list_partitions(spark, version.folder) - seen_partitions
        if live_partitions:
            reader = _create_reader(spark, version.note).option(
                "basePath", version.folder
            )
            dfs.append(
                reader.parquet(
                    *(version.folder + partition for partition in live_partitions)
                )
            )
            seen_partitions |= live_partitions
    return (
        union_with_schema_evolution(*dfs)
        if dfs
        else _empty_initial_store(spark, path, schema)
    )
