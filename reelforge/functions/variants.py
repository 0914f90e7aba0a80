"""Typed access to parsed JSON.

Spark coerces types when casting from ``variant``: ``"12"`` and ``true`` become numbers and ``12.5`` becomes 12.
The ``*_value`` functions instead return null when the JSON type doesn't match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelforge.functions.numbers import dollars


def get_variant_field(
    document: Column | str, *field_path: str, as_type: str = "variant"
) -> Column:
    """Return the value at ``field_path`` cast to ``as_type``, or null if it is missing."""
    return F.try_variant_get(
        document, "$" + "".join(f'["{name}"]' for name in field_path), as_type
    )


def get_variant_text(document: Column | str, *field_path: str) -> Column:
    """Return a field as text: strings verbatim, other values as JSON, and JSON null as null."""
    return get_variant_field(document, *field_path, as_type="string")


def string_value(value: Column) -> Column:
    """Extract a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def boolean_value(value: Column) -> Column:
    """Extract a JSON boolean."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def integer_value(value: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def number_value(value: Column) -> Column:
    """Extract any JSON number as a double."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)"),
        value.try_cast("double"),
    )


def whole_value(value: Column) -> Column:
    """Extract a JSON number with no fractional part, including values such as ``7.0``."""
    may_be_whole = F.schema_of_variant(value).rlike(
        r"^(BIGINT|DOUBLE|DECIMAL\(\d+,0\))"
    )
    return F.when(
        may_be_whole & (value.try_cast("double") % 1 == 0), value.try_cast("bigint")
    )


def money_value(value: Column) -> Column:
    """Extract whole dollars from a number or a string such as ``$1,200``."""
    return F.coalesce(whole_value(value), dollars(string_value(value)))


def key_value(value: Column) -> Column:
    """Cast a key to a string, formatting whole numbers in plain decimal notation."""
    return F.coalesce(whole_value(value).cast("string"), value.cast("string"))
