"""Operators that select, rename and combine columns. None triggers a Spark job or a shuffle."""

import zlib
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from reelforge.functions.text import quoted


def project(df: DataFrame, *keep: str, **aliases: str) -> DataFrame:
    """Select the ``keep`` columns, then the ``new_name=old_name`` aliases. Names are treated literally."""
    return df.selectExpr(
        *map(quoted, keep),
        *(f"{quoted(old)} AS {quoted(new)}" for new, old in aliases.items()),
    )


def drop_matching_columns(df: DataFrame, substring: str) -> DataFrame:
    """Drop the columns whose name contains ``substring``."""
    return project(df, *(name for name in df.columns if substring not in name))


def harmonise_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns according to ``mapping``, ignoring any that are missing."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows where ``column`` equals ``value``."""
    return df.filter(F.col(column) == value)


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all columns)."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns or df.columns)
    )


def nullify_tokens(
    df: DataFrame, tokens: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace strings that exactly match one of ``tokens`` with null in ``columns`` (default: all columns)."""
    return df.replace(list(tokens), None, columns and list(map(quoted, columns)))


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once and reused by downstream filters and projections.

    Predicate pushdown inlines a projected expression into every pushed filter, so a parse would run
    once per reference. Catalyst does not inline the output of a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def deduplicate_column_names(
    proposed: Mapping[Hashable, str], reserved: Iterable[str] = ()
) -> dict[Hashable, str]:
    """Map each source to a unique column name, adding a stable suffix on a case-insensitive collision."""
    names = {}
    used = {name.lower() for name in reserved}
    for source, name in proposed.items():
        names[source] = (
            f"{name}_{zlib.crc32(repr(source).encode()):08x}"
            if name.lower() in used
            else name
        )
        used.add(names[source].lower())
    return names


def _leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        subpaths = (
            _leaf_paths(field.dataType)
            if isinstance(field.dataType, StructType)
            else [()]
        )
        yield from ((field.name, *subpath) for subpath in subpaths)


def _with_positional_names(data_type: DataType) -> DataType:
    """Rename struct fields by position, since Spark can't resolve names that differ only in case."""
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(f"_{i}", _with_positional_names(field.dataType))
            for i, field in enumerate(data_type)
        ]
    )


def flatten(df: DataFrame, column: str, sep: str = ".") -> DataFrame:
    """Flatten a struct into one ``parent.child`` column per leaf field. Arrays are left intact.

    An existing column takes precedence over a leaf field with exactly the same name.
    """
    other_cols = [name for name in df.columns if name != column]
    struct = df.schema[column].dataType
    path_pairs = zip(_leaf_paths(struct), _leaf_paths(_with_positional_names(struct)))
    leaves = {
        path: ".".join([quoted(column), *positions])
        for path, positions in path_pairs
        if sep.join(path) not in other_cols
    }
    names = deduplicate_column_names(
        {path: sep.join(path) for path in leaves}, other_cols
    )
    return df.withColumn(
        column, F.col(quoted(column)).cast(_with_positional_names(struct))
    ).selectExpr(
        *map(quoted, other_cols),
        *(f"{leaves[path]} AS {quoted(names[path])}" for path in leaves),
    )


def build_record_type(fields: Mapping[str, DataType]) -> DataType:
    """Return a struct of ``fields`` sorted by name, or ``StringType`` if names collide case-insensitively."""
    if len({name.lower() for name in fields}) < len(fields):
        return StringType()
    return StructType([StructField(name, fields[name]) for name in sorted(fields)])


def _field_types(struct: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in struct}


def _merge_field_types(structs: Iterable[StructType]) -> dict[str, DataType]:
    merged = {}
    for field in (field for struct in structs for field in struct):
        merged[field.name] = _common_type(
            merged.get(field.name, NullType()), field.dataType
        )
    return merged


def _common_type(left: DataType, right: DataType) -> DataType:
    """Return a common supertype of both types. ``void`` (no values observed) widens to any other type."""

    def both_are(type_class: type) -> bool:
        return isinstance(left, type_class) and isinstance(right, type_class)

    if NullType() in (left, right) or left.simpleString() == right.simpleString():
        return right if left == NullType() else left
    if both_are(ArrayType):
        return ArrayType(_common_type(left.elementType, right.elementType))
    if both_are(StructType):
        return build_record_type(_merge_field_types([left, right]))
    return (
        LongType()
        if both_are(IntegralType)
        else DoubleType() if both_are(NumericType) else StringType()
    )


def _convert_value(value: Column, from_type: DataType, to_type: DataType) -> Column:
    if NullType() in (from_type, to_type):
        return F.lit(None).cast(to_type)
    if from_type.simpleString() == to_type.simpleString():
        return value
    if isinstance(to_type, ArrayType):
        return F.transform(
            value,
            lambda element: _convert_value(
                element, from_type.elementType, to_type.elementType
            ),
        )
    if isinstance(to_type, StructType):
        source_types = _field_types(from_type)
        fields = (
            _convert_value(
                value[f.name], source_types.get(f.name, NullType()), f.dataType
            )
            for f in to_type
        )
        return F.when(
            value.isNotNull(),
            F.struct(
                *(field.alias(name) for field, name in zip(fields, to_type.names))
            ),
        )
    return (
        F.to_json(value)
        if isinstance(from_type, (ArrayType, MapType, StructType))
        else value.cast(to_type)
    )


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the columns in ``types``. Struct fields match by name; nested values cast to string become JSON."""
    casts = {
        name: _convert_value(F.col(quoted(name)), from_type, types[name])
        for name, from_type in _field_types(df.schema).items()
        if from_type.simpleString() != types.get(name, from_type).simpleString()
    }
    return df.withColumns(casts) if casts else df


def drop_void_parents(df: DataFrame) -> DataFrame:
    """Drop ``void`` columns that are the parent of flattened ``parent.child`` columns."""
    void_cols = [name for name, dtype in df.dtypes if dtype == "void"]
    parents = {
        name
        for name in void_cols
        if any(other.startswith(f"{name}.") for other in df.columns)
    }
    return (
        project(df, *(name for name in df.columns if name not in parents))
        if parents
        else df
    )


def union_with_schema_evolution(*tables: DataFrame) -> DataFrame:
    """Union tables with schema drift by casting them to a merged schema.

    Missing columns are filled with null and numeric types are widened. On any other conflict, the
    affected column, element or field falls back to string, with nested values serialised as JSON.
    """
    if len(tables) == 1:
        return tables[0]
    paths = {
        tuple(name.split(".")): name
        for name in sorted({name for table in tables for name in table.columns})
    }
    renames = {
        paths[path]: name
        for path, name in deduplicate_column_names(paths).items()
        if name != paths[path]
    }
    # A table that contained both colliding names already has the suffixed column.
    renames = {old: new for old, new in renames.items() if old not in renames.values()}
    tables = (
        [harmonise_columns(table, renames) for table in tables] if renames else tables
    )
    types = _merge_field_types(table.schema for table in tables)
    conformed = (cast_columns(table, types) for table in tables)
    return drop_void_parents(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            conformed,
        )
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, tables)
