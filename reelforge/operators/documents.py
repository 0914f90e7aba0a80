"""Convert JSON strings to typed columns: strict parsing, schema inference and column-oriented files."""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from reelforge.functions.pairs import pair, pairs_to_map
from reelforge.functions.text import quoted
from reelforge.functions.variants import get_variant_field
from reelforge.operators.columns import (
    drop_void_parents,
    evaluate_once,
    flatten,
    project,
    build_record_type,
    cast_columns,
)
from reelforge.session import apply_required_settings

# Spark's parser is recursive and needs a depth limit. ``is_too_deep`` distinguishes JSON over the limit from malformed JSON.
MAX_PARSER_DEPTH = 1000

# Schema handling recurses far more than the parser, so fields nested deeper than this are kept as JSON strings.
MAX_TYPED_DEPTH = 40

# Spark's parsers ignore trailing content after the first value. The input is therefore wrapped in a
# two-level envelope and accepted only if the parser finds this unguessable sentinel right after it.
_END_SENTINEL = uuid4().hex
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxNestingDepth": str(MAX_PARSER_DEPTH + 2),
}

# Spark can't cast to ``void``, so all-null fields temporarily use a type that is never inferred from JSON.
_VOID_PLACEHOLDER_TYPE = ByteType()


def parse_json_column(
    df: DataFrame, text: Column, schema: str, output_col: str
) -> DataFrame:
    """Parse ``text`` into ``output_col``, which is null unless it is exactly one JSON value matching ``schema``."""
    apply_required_settings(df.sparkSession)
    wrapped = F.concat(
        F.lit('{"frame":{"value":'), text, F.lit(f',"{_END_SENTINEL}":null}}}}')
    )
    parsed = evaluate_once(
        df,
        output_col,
        F.from_json(
            wrapped, f"frame map<string, {schema}>, error string", _STRICT_JSON_OPTIONS
        ),
    )
    is_valid = f"{output_col}.error IS NULL AND map_keys({output_col}.frame) = array('value', '{_END_SENTINEL}')"
    return parsed.withColumn(
        output_col, F.expr(f"IF({is_valid}, {output_col}.frame['value'], NULL)")
    )


def parse_json_objects(
    df: DataFrame, text: Column, output_col: str = "payload"
) -> DataFrame:
    """Parse ``text`` into a ``variant`` column, which is null unless it is exactly one valid JSON object."""
    return parse_json_column(
        df, F.when(text.rlike(r"\A\s*\{"), text), "variant", output_col
    )


def _exceeds_depth(text: Column, max_depth: int) -> Column:
    """Return whether JSON ``text`` has balanced brackets nested more than ``max_depth`` levels deep."""

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, F.greatest(depth, acc[1]))

    brackets = F.split(
        F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++', ""), ""
    )
    is_deeper = F.aggregate(
        brackets,
        F.lit([0, 0]),
        track_depth,
        lambda acc: (acc[0] == 0) & (acc[1] > max_depth),
    )
    return (F.regexp_count(text, F.lit(r"[\[{]")) > max_depth) & is_deeper


def is_too_deep(text: Column) -> Column:
    """Return whether ``text`` looks like one complete JSON object but exceeds ``MAX_PARSER_DEPTH``."""
    return _exceeds_depth(text, MAX_PARSER_DEPTH) & text.rlike(r"(?s)\A\s*\{.*\}\s*\z")


def to_json_records(
    df: DataFrame, fields: Sequence[Column | str], output_col: str = "record_json"
) -> DataFrame:
    """Add a column serialising ``fields`` as one JSON object per row, preserving nesting and nulls."""
    return df.withColumn(
        output_col, F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    )


def _to_parquet_type(
    data_type: DataType, fallback_type: DataType, in_array: bool = False
) -> DataType:
    """Return the closest Parquet-compatible type. Mixed types become ``fallback_type``, or string inside arrays."""
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _to_parquet_type(data_type.elementType, StringType(), in_array=True)
        )
    if data_type in (NullType(), StructType()):
        return _VOID_PLACEHOLDER_TYPE
    if isinstance(data_type, StructType):
        fields = {
            field.name: _to_parquet_type(field.dataType, fallback_type, in_array)
            for field in data_type
        }
        return (
            build_record_type(fields)
            if in_array
            else StructType([StructField(*field) for field in fields.items()])
        )
    if isinstance(data_type, DecimalType):
        return DoubleType()
    return fallback_type if isinstance(data_type, VariantType) else data_type


def _restore_void_types(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_restore_void_types(data_type.elementType))
    if isinstance(data_type, StructType):
        return build_record_type(
            {field.name: _restore_void_types(field.dataType) for field in data_type}
        )
    return NullType() if data_type == _VOID_PLACEHOLDER_TYPE else data_type


def infer_variant_schema(df: DataFrame, column: str) -> DataType:
    """Infer the merged schema of a ``variant`` column in a single pass over all rows."""
    variant_ddl = df.agg(F.schema_of_variant_agg(column)).first()[0]
    quoted_name_or_object = r"`(?:[^`]|``)*`|OBJECT<"
    ddl = re.sub(
        quoted_name_or_object,
        lambda match: "STRUCT<" if match[0] == "OBJECT<" else match[0],
        variant_ddl,
    )
    return DataType.fromDDL(ddl)


def _stringify_deep_fields(document: Column) -> Column:
    def is_deep(value: Column) -> Column:
        return _exceeds_depth(F.to_json(value), MAX_TYPED_DEPTH)

    def stringify_if_deep(_: Column, value: Column) -> Column:
        return F.when(is_deep(value), F.to_json(value).cast("variant")).otherwise(value)

    fields = F.transform_values(
        document.try_cast("map<string, variant>"), stringify_if_deep
    )
    return F.when(is_deep(document), F.to_variant_object(fields)).otherwise(document)


def _flatten_typed(df: DataFrame, column: str, fallback_type: DataType) -> DataFrame:
    schema = _to_parquet_type(infer_variant_schema(df, column), fallback_type)
    if isinstance(schema, VariantType):
        return _flatten_typed(
            df.withColumn(column, F.when(_is_object(F.col(column)), F.col(column))),
            column,
            fallback_type,
        )
    if not isinstance(schema, StructType):
        return df.drop(column)
    flat = flatten(df.withColumn(column, F.col(column).try_cast(schema)), column)
    leaves = flat.schema.fields[len(df.columns) - 1 :]
    flat = cast_columns(
        flat, {leaf.name: _restore_void_types(leaf.dataType) for leaf in leaves}
    )
    mixed_cols = {
        leaf.name: F.col(quoted(leaf.name))
        for leaf in leaves
        if isinstance(leaf.dataType, VariantType)
    }
    if not mixed_cols:
        return flat

    def pack_mixed(objects: bool) -> Column:
        fields = (
            F.when(_is_object(value) == objects, value).alias(name)
            for name, value in mixed_cols.items()
        )
        return F.to_variant_object(F.struct(*fields))

    # A field that is an object in only some rows gets both flattened and plain columns, as it would across batches.
    object_col = f"_{uuid4().hex}"
    non_object_col = f"_{uuid4().hex}"
    split = flat.withColumns(
        {
            object_col: pack_mixed(objects=True),
            non_object_col: pack_mixed(objects=False),
        }
    )
    split = project(split, *(name for name in split.columns if name not in mixed_cols))
    return _flatten_typed(
        _flatten_typed(split, object_col, VariantType()), non_object_col, StringType()
    )


def _is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def extract_map_columns(
    df: DataFrame, fields: Sequence[str], column: str = "payload"
) -> DataFrame:
    """Move ``fields`` (objects with dynamic keys) out of a ``variant`` column into separate map columns."""
    if not fields:
        return df
    remaining = F.map_filter(
        F.col(column).try_cast("map<string, variant>"),
        lambda name, _: ~name.isin(list(fields)),
    )
    map_cols = {
        name: get_variant_field(column, name, as_type="map<string, string>")
        for name in fields
    }
    return df.withColumns({**map_cols, column: F.to_variant_object(remaining)})


def flatten_variant(
    df: DataFrame, column: str = "payload", as_text: bool = False
) -> DataFrame:
    """Flatten a ``variant`` column of objects into one typed ``parent.child`` column per observed field.

    All-null fields are typed ``void`` so that a later batch can still determine their type. With
    ``as_text``, each top-level field becomes one string column regardless of its contents. Extract
    objects with dynamic keys first, using ``extract_map_columns``.
    """
    df = df.withColumn(column, _stringify_deep_fields(F.col(column)))
    if not as_text:
        return drop_void_parents(_flatten_typed(df, column, VariantType()))
    schema = infer_variant_schema(df, column)
    if not isinstance(schema, StructType):
        return df.drop(column)
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    return flatten(df.withColumn(column, F.col(column).try_cast(string_schema)), column)


def parse_column_json(files: DataFrame, text_col: str) -> DataFrame:
    """Parse column-oriented JSON (``{column: {row label: value}}``) into ``columns``; null for any other input."""
    parsed = parse_json_column(
        files, F.col(text_col), "map<string, map<string, variant>>", "_file"
    )
    columns = F.when(
        F.forall(F.map_values("_file"), Column.isNotNull),
        pairs_to_map(F.map_entries("_file")),
    )
    return evaluate_once(parsed, "columns", columns).drop("_file")


def explode_column_json(parsed: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode parsed files into ``(column_name, row_label, cell)`` rows. An empty column gets a null label."""
    columns = parsed.select(
        *keep_cols, F.explode("columns").alias("column_name", "cells")
    )
    cells = F.explode_outer(pairs_to_map(F.map_entries("cells"))).alias(
        "row_label", "cell"
    )
    rows = columns.select(*keep_cols, "column_name", cells)
    return rows.withColumn("cell", F.expr("IF(is_variant_null(cell), NULL, cell)"))


def import_column_json(parsed: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return one row per file and ``row_label``, with its cells in ``payload`` and their non-null count in ``n_values``."""
    cells = explode_column_json(parsed, file_key).filter(F.col("row_label").isNotNull())
    row = F.map_from_entries(F.collect_list(pair(F.col("column_name"), F.col("cell"))))
    return cells.groupBy(*file_key, "row_label").agg(
        F.to_variant_object(row).alias("payload"),
        F.count("cell").cast("int").alias("n_values"),
    )
