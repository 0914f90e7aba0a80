"""JSON readers and writers: manually maintained arrays, whole-file stores and JSON Lines output."""

from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelforge.sources.folders import mounted_path
from reelforge.sources.scratch import coalesce_small_files
from reelforge.sources.versions import publish_version


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON array file as one row per object. A malformed file fails the job."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def write_json_array(df: DataFrame, path: str) -> None:
    """Write rows as JSON array files, one per partition."""
    rows_by_partition = df.groupBy(F.spark_partition_id().alias("_part")).agg(
        F.collect_list(F.struct("*")).alias("rows")
    )
    rows_by_partition.select(F.to_json("rows")).write.option(
        "maxRecordsPerFile", 1
    ).text(path)


def read_store_files(spark: SparkSession, path: str, source_name: str) -> DataFrame:
    """Read one source's column-oriented JSON files as rows of the ``saved_stores`` table."""
    return coalesce_small_files(spark.read.text(path, wholetext=True)).select(
        F.col("_metadata.file_path").alias("store_file"),
        F.lit(source_name).alias("source_name"),
        F.col("value").alias("store_json"),
    )


def write_store_files(files: DataFrame, folder: str) -> None:
    """Write each row of the ``saved_stores`` table to a separate file in a new folder.

    On a mounted file system, tasks write the files directly to avoid Hadoop's per-file overhead: it adds a
    checksum file, may spawn a process to set each file's permissions, and renames them serially on commit.
    """
    text_df = files.select(F.coalesce("store_json", F.lit("")).alias("text"))
    local_path = mounted_path(files.sparkSession, folder)
    if local_path is None:
        text_df.write.option("maxRecordsPerFile", 1).text(folder)
        return

    def write_file(row: Row) -> None:
        # Readers ignore the hidden temporary file, and a retried task produces the same final file names.
        temp_path = Path(local_path, f".{uuid4().hex}")
        temp_path.write_bytes(row["content"] + b"\n")
        temp_path.replace(Path(local_path, f"part-{row['number']}.json"))

    Path(local_path).mkdir(parents=True)
    text_df.selectExpr(
        "monotonically_increasing_id() AS number", "binary(text) AS content"
    ).foreach(write_file)


def publish_json_lines(df: DataFrame, column: str, path: str) -> str:
    """Replace the JSON Lines output at ``path`` with the strings in ``column`` and return the new version's folder."""
    return publish_version(df.sparkSession, path, df.select(column).write.text).folder
