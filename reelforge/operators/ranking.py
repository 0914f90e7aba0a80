"""Deduplication and ranking operators that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelforge.functions.text import quoted
from reelforge.sources.scratch import materialise, materialise_if_large


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str, agg_func: str
) -> DataFrame:
    """Deduplicate with one aggregate per column, allowing map-side combining of hot keys and column pruning."""
    value_cols = [
        quoted(name) for name in df.columns if name not in (*key_cols, order_col)
    ]
    agg_exprs = [
        F.expr(f"{agg_func}_by({name}, {quoted(order_col)}) AS {name}")
        for name in value_cols
    ]
    deduplicated_df = df.groupBy(*key_cols).agg(
        F.expr(f"{agg_func}({quoted(order_col)}) AS {quoted(order_col)}"), *agg_exprs
    )
    return deduplicated_df.selectExpr(*map(quoted, df.columns))


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return each key's row with the lowest ``order_col``, which must be non-null and unique within a key."""
    return _deduplicate_by_key(df, key_cols, order_col, "min")


def last_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return each key's row with the highest ``order_col``, which must be non-null and unique within a key."""
    return _deduplicate_by_key(df, key_cols, order_col, "max")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``position``.

    For ``k`` up to 1000, Spark also applies the limit map-side, so skewed groups are trimmed before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def limit_with_position(
    df: DataFrame, limit: int, order_cols: Sequence[str]
) -> DataFrame:
    """Return at most the first ``limit`` rows by ascending ``order_cols``, with a 1-based ``position``."""
    if limit < 0:
        raise ValueError(f"a budget can't be negative: {limit}")
    row_struct = F.struct(
        *order_cols, *(name for name in df.columns if name not in order_cols)
    )
    top_rows_df = (
        df.orderBy(*order_cols)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(row_struct)).alias("rows"))
    )
    return top_rows_df.selectExpr("posexplode(rows) AS (at, row)").selectExpr(
        "row.*", "at + 1L AS position"
    )


def add_row_numbers(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's ``position`` within its group, and the ``group_size``. ``order_cols`` must have no ties.

    A window function would sort an entire group in one task. Instead, rows are range-partitioned and
    numbered within each partition, and the window runs only over the per-partition row counts.
    """
    sorted_df = df.repartitionByRange(group_col, *order_cols).sortWithinPartitions(
        group_col, *order_cols
    )
    indexed_df = materialise(
        sorted_df.withColumns(
            {
                "_span": F.struct(
                    F.col(group_col).alias("value"),
                    F.spark_partition_id().alias("part"),
                ),
                "_row": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy("_span.value")
    partition_stats_df = indexed_df.groupBy("_span").agg(
        F.count("*").alias("n"), F.max("_row").alias("last")
    )
    offsets_df = partition_stats_df.select(
        "_span",
        (F.sum("n").over(group_window.orderBy("_span.part")) - F.col("last")).alias(
            "_shift"
        ),
        F.sum("n").over(group_window).alias("group_size"),
    )
    joined_df = indexed_df.join(materialise_if_large(offsets_df), "_span")
    return joined_df.selectExpr(
        *map(quoted, df.columns), "_row + _shift AS position", "group_size"
    )
