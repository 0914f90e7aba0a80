"""Lightweight metadata operations on any Hadoop-compatible file system."""

import hashlib

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for ``path``, or ``None`` if it doesn't resolve to a ``file:`` URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path) or not (statuses := fs.listStatus(hadoop_path)):
        return []
    # Serialise the listing in the JVM as {parent/a,parent/b}, which takes one Py4J call instead of several per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    parent = paths[0].toString().rpartition("/")[0]
    return sorted(f",{joined_paths}".split(f",{parent}/")[1:])


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash of the glob ``path`` and each match's total size, file count and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    metadata = [path]
    for status in fs.globStatus(hadoop_path) or ():
        summary = fs.getContentSummary(status.getPath())
        metadata += [
            summary.getLength(),
            summary.getFileCount(),
            status.getModificationTime(),
        ]
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]


def read_note(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. Raises ``OSError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")
    fs.deleteOnExit(hadoop_path)


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a subfolder of this application's temporary folder without waiting for exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
