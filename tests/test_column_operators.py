"""Tests for operators that cast, flatten and combine columns."""

import pytest
from pyspark.sql import functions as F

from reelforge.operators import documents
from reelforge.operators.columns import (
    drop_matching_columns,
    harmonise_columns,
    project,
    drop_null_rows,
    union_with_schema_evolution,
)
from reelforge.operators.documents import parse_json_objects, flatten_variant
from reelforge.operators.profiling import (
    materialise_and_detect_integers,
    cast_integral_columns,
    parse_money,
    profile_columns,
)
from tests.support import frame, get_physical_plan, rows


def parse_payloads(spark, *bodies):
    return parse_json_objects(
        frame(spark, enumerate(bodies), "seq int, body string"), F.col("body")
    ).drop("body")


def test_column_names_with_dots_and_spaces_are_treated_literally(spark):
    df = spark.sql("VALUES (1, 2, 3), (4, NULL, 6) AS t(`a.b`, `c d`, Rating_x)")
    cleaned_df = drop_null_rows(
        drop_matching_columns(
            harmonise_columns(df, {"c d": "e.f", "absent": "x"}), "Rating_"
        )
    )
    assert (
        project(cleaned_df, "a.b", g="e.f").first().asDict() == {"a.b": 1, "g": 2}
        and cleaned_df.count() == 1
    )


def test_column_is_cast_only_if_all_values_are_integral(spark):
    df = spark.sql(
        "VALUES ('1.0', '1', 7.0D, 7.5D, true), (NULL, 'x', 8.0D, 8.0D, false) AS t(a, b, c, d, e)"
    )
    cast_df = cast_integral_columns(df)
    assert [dtype for _, dtype in cast_df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "double",
        "boolean",
    ]
    assert rows(cast_df) == [(None, "x", 8, 8.0, False), (1, "1", 7, 7.5, True)]
    with pytest.raises(ValueError, match="in: b"):
        cast_integral_columns(df, ["a", "b"], strict=True)


def test_column_profile_uses_highest_priority_value_label(spark):
    df = spark.sql("""VALUES ('$5', '$1,000', '/a.jpg', '$1.50', array(1), 1),
                  ('see http', 'N/A', NULL, 'x', NULL, 2) AS t(a, `b.b`, c, d, e, f)""")
    assert [row[1] for row in rows(profile_columns(df))] == [
        "url",
        "usd",
        "artwork",
        "string",
        "list",
        "int",
    ]
    assert rows(parse_money(df), "a", "`b.b`") == [("$5", 1000), ("see http", None)]


def test_schema_drift_widens_types_or_falls_back_to_string(spark):
    old = spark.sql(
        "SELECT 1L AS n, 1L AS money, array(1) AS tags, array(struct(1 AS id)) AS items, 'x' AS Name"
    )
    new = spark.sql(
        "SELECT 1.5D AS n, '$5' AS money, 'none' AS tags, array(struct('y' AS tag)) AS items, 'z' AS name"
    )
    merged = union_with_schema_evolution(old, new)
    assert rows(merged) == [
        (1.0, "1", "[1]", [(1, None)], "x", None),
        (1.5, "$5", "none", [(None, "y")], None, "z"),
    ]


def test_json_parsing_requires_one_complete_object_and_allows_duplicate_keys(spark):
    invalid = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1},"b":2',
        '{"a":1}{"a":2}',
        "{'a':1}",
        '{"a":NaN}',
        "[{}]",
        "1",
        "",
        None,
    ]
    parsed = parse_payloads(spark, ' {"a": 1, "a": 2}\n', *invalid)
    assert rows(
        parsed.filter("payload IS NOT NULL").select("seq", F.to_json("payload"))
    ) == [(0, '{"a":2}')]


def test_body_is_parsed_once_with_multiple_filters(spark, sample_dir):
    parsed = parse_json_objects(
        spark.read.parquet(f"{sample_dir}/responses.parquet"), F.col("body")
    )
    fields = parsed.selectExpr(
        "payload:Title::string AS a", "payload:Year::string AS b"
    ).filter("a <> '' AND b <> ''")
    assert get_physical_plan(fields).count("from_json") == 1


def test_flattening_creates_a_typed_column_per_field(spark):
    flattened_df = flatten_variant(
        parse_payloads(
            spark,
            '{"n": 1, "a": {"b c": 1, "OBJECT<": {}}, "list": [{"id": 1}], "mixed": 1, "seq": "shadowed"}',
            '{"n": 1.5, "a": null, "list": [{"name": "x"}], "mixed": {"x": 1}, "never": null, "N": true}',
        )
    )
    assert {name.partition("_")[0]: dtype for name, dtype in flattened_df.dtypes} == {
        "seq": "int",
        "N": "boolean",
        "a.OBJECT<": "void",
        "a.b c": "bigint",
        "list": "array<struct<id:bigint,name:string>>",
        "mixed": "bigint",
        "mixed.x": "bigint",
        "n": "double",
        "never": "void",
    }
    assert rows(flattened_df, "seq", "mixed", "`mixed.x`", "`a.b c`") == [
        (0, 1, None, 1),
        (1, None, 1, None),
    ]


def test_objects_extracted_as_maps_are_not_flattened(spark):
    bodies = '{"id": 7, "by_day": {"a": 1, "b": "x", "c": [3]}}', '{"id": 8}'
    flattened_df = flatten_variant(
        documents.extract_map_columns(parse_payloads(spark, *bodies), ["by_day"])
    )
    assert rows(flattened_df) == [
        (0, {"a": "1", "b": "x", "c": "[3]"}, 7),
        (1, None, 8),
    ]


def test_integral_columns_are_detected_during_materialisation(spark):
    records = [("1", "2", None), ("7.0", "2.5", None), (None, "3", None)]
    df, int_cols = materialise_and_detect_integers(
        spark.createDataFrame(records, "`a.b` string, c string, d string")
    )
    assert int_cols == ["a.b", "d"] and set(map(tuple, df.collect())) == set(records)
