"""Scratch space on shared storage, where intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelforge.sources.folders import create_temp_folder, remove_temp_folder

# Inputs up to this size fit in one task, so recomputing them is cheaper than materialising or sampling.
SMALL_INPUT_BYTES = 16 * 2**20
_MIN_BYTES_PER_TASK = 2**17
_PACKED_TASK_BYTES = 16 * 2**20

_lock = threading.Lock()
_scratch_roots: dict[tuple[str, str], str] = {}
_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="reelforge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _get_scratch_root(spark: SparkSession) -> str:
    """Get or create this application's scratch root under the shared folder."""
    sc = spark.sparkContext
    with _lock:
        shared_folder = _get_shared_folder(spark)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_folder)
        if (sc.applicationId, shared_folder) not in _scratch_roots:
            root = f"{shared_folder}/reelforge-{uuid4().hex}"
            create_temp_folder(spark, root)
            _scratch_roots[sc.applicationId, shared_folder] = root
        return _scratch_roots[sc.applicationId, shared_folder]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up when the application or enclosing ``scratch_scope`` exits."""
    folder = f"{_get_scratch_root(spark)}/{uuid4().hex}"
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread wrote in the scope, so long streams don't accumulate them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            remove_temp_folder(spark, folder)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a scratch path for a trial run."""
    return out_dir or new_scratch_path(spark)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputation when several consumers each read it in full."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Unlike a checkpoint, this gives pruning and accurate size stats."""
    folder = new_scratch_path(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialise_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialise ``df`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    table = materialise(df.observe(observation, F.expr(f"count_if({condition}) AS n")))
    return table, observation.get["n"]


def _largest_input_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether each input of ``df`` fits in one task, based on file metadata. Unknown sizes count as large."""
    return _largest_input_bytes(df) <= SMALL_INPUT_BYTES


def materialise_if_large(df: DataFrame) -> DataFrame:
    """Materialise a large DataFrame to avoid recomputation; return a small one unchanged to avoid the write."""
    return df if is_small(df) else materialise(df)


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan based on input size. Spark otherwise starts a task per few dozen files, however small."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(n_cores, _largest_input_bytes(df) // _PACKED_TASK_BYTES))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by ``key`` to increase parallelism before expensive per-row work."""
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        _largest_input_bytes(df) // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(n_partitions, key) if n_partitions > 1 and is_small(df) else df
    )
