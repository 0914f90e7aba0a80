"""Reshape delimited strings, arrays and maps into rows or columns. Only column name discovery needs a shuffle."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.text import quoted
from reelforge.operators.columns import evaluate_once

NOT_FOUND = "not found"


def split_fields(
    df: DataFrame, text_col: str, separator: str, field_names: Sequence[str]
) -> DataFrame:
    """Split ``text_col`` into verbatim fields, or nulls if the field count is wrong. Quotes are treated as literals."""
    split_df = evaluate_once(df, "_fields", F.split(text_col, re.escape(separator)))
    fields = F.when(F.size("_fields") == len(field_names), F.col("_fields"))
    return split_df.withColumns(
        {name: fields[i] for i, name in enumerate(field_names)}
    ).drop("_fields")


def explode_records(
    df: DataFrame, array_col: str, position_col: str, record_col: str
) -> DataFrame:
    """Explode ``array_col`` with 1-based positions. An empty or null array yields one null record at position 0."""
    exploded_df = df.select(
        "*", F.posexplode_outer(array_col).alias(position_col, record_col)
    ).drop(array_col)
    return exploded_df.withColumn(
        position_col, F.coalesce(F.col(position_col) + 1, F.lit(0))
    )


def mark_not_found(df: DataFrame, column: str, is_not_found: Column) -> DataFrame:
    """Set ``column`` to the ``not found`` sentinel on matching rows, marking keys that got a response and need no retry."""
    return df.withColumn(
        column, F.when(is_not_found, NOT_FOUND).otherwise(F.col(quoted(column)))
    )


def attach_to_primary_row(
    df: DataFrame, columns: Sequence[str], is_primary: Column
) -> DataFrame:
    """Set document-level ``columns`` to null on non-primary rows to avoid double counting in sums."""
    return df.withColumns(
        {name: F.when(is_primary, F.col(quoted(name))) for name in columns}
    )


def collect_map_keys(df: DataFrame, map_col: Column) -> list[str]:
    """Collect the sorted distinct keys of a map column, for use as column names in ``map_to_columns``."""
    return sorted(
        key for (key,) in df.select(F.explode(F.map_keys(map_col))).distinct().collect()
    )


def map_to_columns(
    df: DataFrame, map_col: Column, column_names: Mapping[str, str]
) -> DataFrame:
    """Expand each map key into the column ``column_names[key]``. Missing keys yield null."""
    value_exprs = {name: F.col("_pairs")[key] for key, name in column_names.items()}
    return evaluate_once(df, "_pairs", map_col).withColumns(value_exprs).drop("_pairs")
