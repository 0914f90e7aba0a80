"""TSV readers and writers for the published gzip dumps and the uncompressed extracts derived from them."""

import json
import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import quoted
from reelforge.operators.columns import nullify_tokens
from reelforge.session import map_concurrently
from reelforge.sources.tables import NULL_MARKER, string_schema
from reelforge.sources.versions import get_latest_version, publish_version

# Dump headers that map to more descriptive column names.
_HEADER_RENAMES = {
    "ordering": "ordering_no",
    "region": "region_code",
    "language": "language_code",
    "types": "alias_types",
    "attributes": "alias_attributes",
    "characters": "character_names",
}

# Quotes are escaped by doubling, per RFC 4180. By default, Spark trims fields and drops a NUL
# before a quote, so charToEscapeQuoteEscaping is set to a character that no field contains.
_EXTRACT_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": "\r",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _normalise_column_name(raw_name: str) -> str:
    return (
        _HEADER_RENAMES.get(raw_name)
        or re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", raw_name).lower()
    )


def read_dump(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a dump's ``columns`` (default: all) as strings, normalising header names to snake_case.

    ``\\N`` and empty fields become null, while ``NA`` stays a string. Dumps are unquoted, and Spark's
    CSV reader always uses a quote character, so lines are split on tabs instead. For a folder of part
    files, the header is the first line of the first file.
    """
    first_file, *remaining_files = map(
        unquote, sorted(spark.read.text(path).inputFiles())
    )
    first_file_df = spark.read.text(first_file)
    (header,) = first_file_df.first() or ("",)
    column_indices = {
        _normalise_column_name(raw_name): i
        for i, raw_name in enumerate(header.split("\t"))
    }
    missing_columns = [name for name in columns or () if name not in column_indices]
    if missing_columns:
        raise ValueError(f"{path} has no column {', '.join(missing_columns)}")
    # The start of the file is in the first input split, so only the header row gets ID 0.
    lines = first_file_df.filter(F.monotonically_increasing_id() > 0)
    if remaining_files:
        lines = lines.union(spark.read.text(remaining_files))
    split_df = lines.filter("value <> ''").select(F.split("value", "\t").alias("cells"))
    table = split_df.selectExpr(
        *(
            f"get(cells, {column_indices[name]}) AS {quoted(name)}"
            for name in columns or column_indices
        )
    )
    return nullify_tokens(table, [NULL_MARKER, ""])


def write_dump(df: DataFrame, path: str) -> None:
    """Write string columns in the dump format to a new folder of gzip part files, with the header in the first."""
    header = df.sparkSession.range(1, numPartitions=1).select(
        F.lit("\t".join(df.columns))
    )
    # Readers strip a byte order mark at the start of a file, so prepend a blank line to lines that start with one.
    line = F.regexp_replace(F.concat_ws("\t", *df.columns), r"\A\uFEFF", "\n$0")
    lines = df.fillna(NULL_MARKER).select(line)
    header.union(lines).write.text(path, compression="gzip")


def read_extract(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one extract, treating empty fields as null."""
    return spark.read.options(**_EXTRACT_CSV_OPTIONS).schema(schema).csv(path)


def write_extract(df: DataFrame, path: str) -> None:
    """Write one extract to a new folder. All rows round-trip unchanged except entirely blank ones."""
    df.write.options(**_EXTRACT_CSV_OPTIONS).csv(path)


def save_extracts(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str
) -> dict[str, DataFrame]:
    """Atomically replace a set of extracts, keeping them mutually consistent, and return the saved tables."""

    def write_extracts(folder: str) -> None:
        map_concurrently(
            spark,
            lambda name: write_extract(tables[name], f"{folder}/{name}.tsv"),
            tables,
        )

    publish_version(
        spark,
        path,
        write_extracts,
        note=json.dumps({name: table.columns for name, table in tables.items()}),
    )
    return load_extracts(spark, path)


def load_extracts(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Load the latest extracts at ``path`` with string columns, or return an empty dict if there are none."""
    version = get_latest_version(spark, path)
    columns_by_table = json.loads(version.note) if version else {}
    return {
        name: read_extract(
            spark, f"{version.folder}/{name}.tsv", string_schema(columns_by_table[name])
        )
        for name in columns_by_table
    }
