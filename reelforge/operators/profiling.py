"""Profiling, type inference and casting for loosely typed columns.

Each inference takes one aggregation over the table; only a row of flags is collected to the driver.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType

from reelforge.functions.numbers import WHOLE_NUMBER, dollars
from reelforge.functions.text import quoted
from reelforge.sources.scratch import materialise

# Semantic type labels for string columns, in priority order. A label applies if any value matches its pattern.
TEXT_LABELS = {
    "url": r"http",
    "usd": r"\A\$[0-9,]*\z",
    "artwork": r"(?s)\A/.*\.jpg\z",
}


def describe_columns(df: DataFrame, metrics: dict[str, dict[str, str]]) -> DataFrame:
    """Compute each column's ``{name: SQL}`` aggregates in one pass and return one row per ``column_name``."""
    struct_exprs = [
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in aggregates.items())}) AS {quoted(column)}"
        for column, aggregates in metrics.items()
    ]
    wide_df = df.selectExpr(*struct_exprs)
    return wide_df.unpivot(
        [], list(map(quoted, metrics)), "column_name", "measured"
    ).select("column_name", "measured.*")


def text_label_sql(text_expr: str) -> str:
    """Build a SQL aggregate that returns the highest-priority label matched by any value of ``text_expr``."""
    cases = " ".join(
        f"WHEN bool_or({text_expr} RLIKE r'{pattern}') THEN '{label}'"
        for label, pattern in TEXT_LABELS.items()
    )
    return f"CASE {cases} END"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``column_type`` (``list``, a text label or its data type) and non-null count ``n_values``."""

    def column_type_sql(name: str, data_type: DataType) -> str:
        if isinstance(data_type, StringType):
            return f"coalesce({text_label_sql(quoted(name))}, 'string')"
        return (
            "'list'"
            if isinstance(data_type, ArrayType)
            else f"'{data_type.simpleString().split('<')[0]}'"
        )

    return describe_columns(
        df,
        {
            field.name: {
                "column_type": column_type_sql(field.name, field.dataType),
                "n_values": f"count({quoted(field.name)})",
            }
            for field in df.schema
        },
    )


def _collect_column_names(profile_df: DataFrame, condition: Column) -> list[str]:
    return [row["column_name"] for row in profile_df.filter(condition).collect()]


def parse_money(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Parse ``columns`` (by default, all profiled as ``usd``) as whole dollars. Invalid values become null."""
    if columns is None:
        columns = _collect_column_names(
            profile_columns(df), F.col("column_type") == "usd"
        )
    return df.withColumns({name: dollars(F.col(quoted(name))) for name in columns})


def _bigint_cast_sql(name: str, data_type: DataType) -> str:
    """Build SQL that casts integral values to ``bigint``. A plain cast would truncate 7.5 and reject ``'7.0'``."""
    column = quoted(name)
    if isinstance(data_type, NumericType):
        return f"IF({column} % 1 = 0, try_cast({column} AS BIGINT), NULL)"
    return f"IF({column} RLIKE r'{WHOLE_NUMBER}', CAST(substring_index({column}, '.', 1) AS BIGINT), NULL)"


def is_integral(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all of a row's values in ``columns`` are null or integral."""
    cast_exprs = {
        quoted(name): _bigint_cast_sql(name, df.schema[name].dataType)
        for name in columns
    }
    predicates = [
        f"({column} IS NULL OR {cast_expr} IS NOT NULL)"
        for column, cast_expr in cast_exprs.items()
    ]
    return F.expr(" AND ".join(["true", *predicates]))


def cast_to_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ``columns`` to ``bigint``. Non-integral values become null."""
    return df.withColumns(
        {
            name: F.expr(_bigint_cast_sql(name, df.schema[name].dataType))
            for name in columns
        }
    )


def profile_integer_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the non-null count, non-integral count and integer range of each string or numeric column."""
    fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (StringType, NumericType))
        and (columns is None or field.name in columns)
    ]
    select_exprs, metrics = [], {}
    for i, field in enumerate(fields):
        select_exprs += [
            f"{quoted(field.name)} AS cell_{i}",
            f"{_bigint_cast_sql(field.name, field.dataType)} AS whole_{i}",
        ]
        metrics[field.name] = {
            "n_values": f"count(cell_{i})",
            "n_blocking": f"count(cell_{i}) - count(whole_{i})",
            "min_value": f"min(whole_{i})",
            "max_value": f"max(whole_{i})",
        }
    return describe_columns(df.selectExpr(*select_exprs), metrics)


def get_integral_columns(profile_df: DataFrame) -> list[str]:
    """Return the columns in a ``profile_integer_columns`` result that can be cast to integers losslessly."""
    return _collect_column_names(profile_df, F.col("n_blocking") == 0)


def materialise_and_detect_integers(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Materialise string or numeric columns and, in the same pass, detect those that cast to integers losslessly."""
    observation = Observation()
    materialised_df = materialise(
        df.observe(
            observation,
            *(F.bool_or(~is_integral(df, [name])).alias(name) for name in df.columns),
        )
    )
    has_non_integral = observation.get
    return materialised_df, [name for name in df.columns if not has_non_integral[name]]


def cast_integral_columns(
    df: DataFrame, columns: Sequence[str] | None = None, strict: bool = False
) -> DataFrame:
    """Cast columns with only integral values to ``bigint``. Others are left unchanged, or raise if ``strict`` is set."""
    integral_cols = get_integral_columns(profile_integer_columns(df, columns))
    non_integral_cols = sorted(set(columns or df.columns) - set(integral_cols))
    if strict and non_integral_cols:
        raise ValueError(
            f"not all values are whole numbers in: {', '.join(non_integral_cols)}"
        )
    return cast_to_integers(df, integral_cols)
