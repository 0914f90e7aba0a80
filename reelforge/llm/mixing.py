"""Sample a corpus to match target token shares across several dimensions at once.

Documents are aggregated into *cells*, one per combination of dimension values. Iterative proportional
fitting (raking) then scales the cell weights to each dimension's targets in turn until they converge.
Sampling is without replacement, so effective weights are capped at 1 and other cells cover the shortfall.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.functions.text import quoted
from reelforge.llm.tables import checkpoint_to_parquet, row_as_struct
from reelforge.operators.joins import salted_join

# A dimension's relative weights by value, or an exponent applied to its current token counts.
Target = Mapping[object, float] | float

# Maximum number of cells to rake on the driver; larger inputs run the same algorithm as Spark jobs.
MAX_CELLS_IN_MEMORY = 200_000

# Without this cap, the weight of a value with too few tokens to meet its target would grow unbounded.
_MAX_WEIGHT = 1e12


def _with_target_totals(
    cells: DataFrame, axis: str, target: Target, budget: float
) -> DataFrame:
    """Add ``goal_<axis>``: the target marginal token total for each cell's value on ``axis``."""
    if isinstance(target, Mapping):
        weight_cases = [
            F.when(F.col(f"{axis}.value").eqNullSafe(value), float(weight))
            for value, weight in target.items()
        ]
        weight_expr = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        weight_expr = F.pow("tokens", float(target))
    marginals = cells.groupBy(axis).agg(F.sum("tokens").alias("tokens"))
    target_weights = checkpoint_to_parquet(
        marginals.select(
            axis, F.when(F.col("tokens") > 0, weight_expr).otherwise(0.0).alias("wish")
        )
    )
    scale = budget / (target_weights.agg(F.sum("wish")).first()[0] or 1.0)
    return salted_join(
        cells,
        target_weights.select(axis, (F.col("wish") * scale).alias(f"goal_{axis}")),
        axis,
    )


def _rake_in_memory(
    cells: DataFrame, axes: list[str], tolerance: float, max_sweeps: int
) -> DataFrame:
    table = cells.toArrow()
    tokens = table["tokens"].to_numpy()
    weights = np.ones(len(table))
    axis_values = (
        pc.struct_field(table[axis], "value").combine_chunks() for axis in axes
    )
    group_ids_by_axis = [
        pc.dictionary_encode(column, null_encoding="encode").indices.to_numpy()
        for column in axis_values
    ]
    for _ in range(max_sweeps):
        prev_probabilities = weights.clip(max=1)
        for axis, group_ids in zip(axes, group_ids_by_axis):
            expected_tokens = np.bincount(group_ids, tokens * weights.clip(max=1))[
                group_ids
            ]
            weights = (
                weights
                * table[f"goal_{axis}"].to_numpy()
                / np.where(expected_tokens > 0, expected_tokens, 1)
            ).clip(max=_MAX_WEIGHT)
        if np.abs(weights.clip(max=1) - prev_probabilities).max(initial=0) <= tolerance:
            break
    return checkpoint_to_parquet(
        cells.sparkSession.createDataFrame(
            table.select(axes).append_column("weight", pa.array(weights))
        )
    )


def _rake_in_spark(
    cells: DataFrame, axes: list[str], tolerance: float, max_sweeps: int
) -> DataFrame:
    cells = cells.withColumn("weight", F.lit(1.0))
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", F.expr("least(weight, 1)"))
        for axis in axes:
            expected_tokens = cells.groupBy(axis).agg(
                F.expr("sum(tokens * least(weight, 1)) AS drawn")
            )
            scaled_weight = F.least(
                F.expr(f"weight * goal_{axis} / IF(drawn > 0, drawn, 1)"),
                F.lit(_MAX_WEIGHT),
            )
            cells = checkpoint_to_parquet(
                salted_join(cells, expected_tokens, axis)
                .withColumn("weight", scaled_weight)
                .drop("drawn")
            )
        if cells.filter(F.expr("abs(least(weight, 1) - before)") > tolerance).isEmpty():
            break
    return cells


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    sample_fraction: float,
    seed: int = 0,
    tolerance: float = 1e-7,
    max_sweeps: int = 200,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``sampled`` flag, replacing any columns with those names.

    ``docs`` must have ``doc_id``, ``n_tokens`` and the columns named in ``targets``. In expectation, the
    sample contains ``sample_fraction`` of the tokens. An exponent of 1 preserves a dimension's shares and
    0 makes them uniform. Values missing from a mapping aren't sampled, and values missing from the data
    are ignored. If the targets can't all be met, underrepresented values are kept in full and the last
    dimension takes precedence.

    Sampling hashes ``seed`` and the id, so it is deterministic across retries, and rows with the same id
    (including null) get the same random number. Null is treated as a regular dimension value, null token
    counts are treated as zero, values with no tokens aren't sampled, and empty input returns no rows.
    """
    if not 0 <= sample_fraction <= 1 or not targets:
        raise ValueError("mixing needs at least one target and a share between 0 and 1")
    axes = [f"axis{i}" for i in range(len(targets))]
    # Wrap the join keys in structs to make the joins null-safe.
    axis_cols = [
        F.struct(F.col(quoted(name)).alias("value")).alias(axis)
        for name, axis in zip(targets, axes)
    ]
    cells = checkpoint_to_parquet(
        docs.groupBy(*axis_cols).agg(F.expr("coalesce(sum(n_tokens), 0) AS tokens"))
    )
    n_cells, n_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    for axis, target in zip(axes, targets.values()):
        cells = _with_target_totals(
            cells, axis, target, sample_fraction * (n_tokens or 0)
        )
    rake = _rake_in_memory if 0 < n_cells <= MAX_CELLS_IN_MEMORY else _rake_in_spark
    weights = rake(cells, axes, tolerance, max_sweeps).select(*axes, "weight")
    probability = F.round(F.expr("least(weight, 1)"), 9)
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id"), 11) / 2.0**53
    )
    output_row = (
        F.col("row")
        .withField("probability", probability)
        .withField("sampled", uniform_hash < probability)
    )
    weighted_docs = salted_join(
        docs.select(row_as_struct(docs), *axis_cols), weights, axes
    )
    return weighted_docs.select(output_row.alias("row")).select("row.*")
