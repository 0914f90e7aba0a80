"""Readers and writers for line-oriented text files where line order matters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.sources.folders import list_names

_FILE_PARTITION_COLUMN = "file"
_LINE_ESCAPES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed files as ``line_text`` rows, with a ``line_id`` that sorts in file order."""
    line_id = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
    )
    return (
        spark.read.schema("line_text string")
        .text(path)
        .select(line_id.alias("line_id"), "line_text")
    )


def write_json_line_files(lines: DataFrame, partition_column: str, folder: str) -> None:
    """Write raw JSON lines as gzip part files, partitioned by ``partition_column`` and sorted by ``line_id``.

    Embedded line breaks are replaced with tabs, which are valid in exactly the same positions in JSON.
    """
    sorted_df = lines.repartitionByRange(
        partition_column, "line_id"
    ).sortWithinPartitions(partition_column, "line_id")
    text_df = sorted_df.select(
        F.col(partition_column).alias(_FILE_PARTITION_COLUMN),
        F.regexp_replace("line_text", r"[\r\n]", "\t"),
    )
    text_df.write.partitionBy(_FILE_PARTITION_COLUMN).text(folder, compression="gzip")


def list_line_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map file names to paths, for both single files and partitions written by ``write_json_line_files``."""
    return {
        name.removeprefix(f"{_FILE_PARTITION_COLUMN}="): f"{folder}/{name}"
        for name in list_names(spark, folder)
    }


def write_numbered_lines(lines: DataFrame, folder: str) -> None:
    """Write each line prefixed with its ``line_id`` and a tab, so that files can be split without losing line order."""
    text = F.col("line_text")
    for character, escape in _LINE_ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(escape))
    lines.select(F.concat_ws("\t", "line_id", text)).write.text(folder)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``line_id`` and ``line_text`` from files written by ``write_numbered_lines``."""
    parts = F.split("value", "\t", 2)
    text = F.get(parts, 1)
    for character, escape in reversed(_LINE_ESCAPES):
        text = F.replace(text, F.lit(escape), F.lit(character))
    return spark.read.text(folder).select(
        parts[0].cast("bigint").alias("line_id"), text.alias("line_text")
    )
