"""Parse and profile the column-oriented JSON files saved by earlier enrichment runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.dates import from_epoch_ms
from reelforge.functions.pairs import pairs_to_map
from reelforge.functions.variants import (
    integer_value,
    key_value,
    get_variant_field,
    string_value,
    whole_value,
)
from reelforge.operators.columns import evaluate_once
from reelforge.operators.documents import (
    explode_column_json,
    import_column_json,
    parse_column_json,
)
from reelforge.operators.profiling import text_label_sql
from reelforge.plans.enrichment.source import KEY
from reelforge.sources.tables import read_table


def _key_column_name() -> Column:
    """Return the name of a saved file's key column, based on its ``source_name``."""
    return F.expr(
        "CASE source_name WHEN 'ratings' THEN 'imdbID' WHEN 'details' THEN 'id' ELSE 'tconst' END"
    )


def extract_saved_keys(files: DataFrame) -> DataFrame:
    """Return ``source_name`` and ``request_key`` for each saved row with a key, without rebuilding full rows."""
    key_cells = pairs_to_map(F.map_entries(F.col("columns")[_key_column_name()]))
    keys = parse_column_json(files, "store_json").select(
        "source_name", F.explode(F.map_values(key_cells)).alias("cell")
    )
    return (
        evaluate_once(keys, KEY, key_value(F.col("cell")))
        .select("source_name", KEY)
        .dropna()
    )


def parse_saved_rows(files: DataFrame) -> DataFrame:
    """Parse all readable files into rows with ``request_key``, ``captured`` and all cells in ``payload``."""
    rows = import_column_json(
        parse_column_json(files, "store_json"), ["store_file", "source_name"]
    )
    key = F.try_variant_get(
        "payload", F.concat(F.lit("$."), _key_column_name()), "variant"
    )
    captured_at = from_epoch_ms(integer_value(get_variant_field("payload", "captured")))
    return rows.withColumns({KEY: key_value(key), "captured": captured_at})


def profile_store_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the saved files: list, url, usd, artwork or a primitive type."""
    files = parse_column_json(read_table(spark, data_dir, "saved_stores"), "store_json")
    cell = F.col("cell")
    typed_cells = explode_column_json(files, ["source_name"]).withColumns(
        {
            "kind": F.schema_of_variant(cell),
            "text": string_value(cell),
            "whole": whole_value(cell),
        }
    )
    column_type_sql = f"""coalesce(
        IF(bool_or(startswith(kind, 'ARRAY')), 'list', NULL),
        {text_label_sql("text")},
        CASE WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
             WHEN count(cell) > 0 AND count(whole) = count(cell) THEN 'bigint'
             WHEN bool_and(kind RLIKE '^(BIGINT|DOUBLE|DECIMAL)') THEN 'double'
             ELSE 'string' END
    )"""
    return typed_cells.groupBy("source_name", "column_name").agg(
        F.expr(column_type_sql).alias("column_type"), F.count(cell).alias("n_values")
    )
