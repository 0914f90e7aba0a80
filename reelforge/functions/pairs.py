"""Helpers for arrays of ``(key, value)`` pairs, which can be reshaped within a row without a shuffle."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair(key: Column, value: Column) -> Column:
    """Build a ``(key, value)`` struct."""
    return F.struct(key.alias("key"), value.alias("value"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if nested lambdas reference it."""
    return F.transform(F.array(value), func)[0]


def pairs_to_map(pairs: Column) -> Column:
    """Convert pairs to a map, keeping the last value for duplicate keys. Keys must not be null.

    Duplicates are found by sorting, since an array may hold an entire column of a saved file.
    """

    def get_last_indices(by_key: Column) -> Column:
        last_per_key = F.filter(
            by_key,
            lambda entry, i: ~entry["key"].eqNullSafe(F.get(by_key, i + 1)["key"]),
        )
        return F.sort_array(last_per_key["value"])

    def deduplicate_keys(entries: Column) -> Column:
        last_indices = bind_once(
            F.sort_array(F.transform(entries["key"], pair)), get_last_indices
        )
        deduplicated = F.transform(last_indices, lambda i: entries[i])
        return F.when(
            F.size(F.array_distinct(entries["key"])) == F.size(entries), entries
        ).otherwise(deduplicated)

    return F.map_from_entries(bind_once(pairs, deduplicate_keys))


def literal_map(entries: Mapping) -> Column:
    """Build a small literal map for lookups."""
    return F.create_map(*(F.lit(value) for entry in entries.items() for value in entry))


def ensure_row(rows: Column, key: str, value: str) -> Column:
    """Number an array of maps as ``(row_no, cells)`` from 1, appending ``key: value`` as row 0 if no row has it."""

    def add_row_number(cells: Column, index: Column) -> Column:
        return F.struct((index + 1).alias("row_no"), cells.alias("cells"))

    def append_if_missing(numbered: Column) -> Column:
        has_row = F.exists(numbered, lambda row: row["cells"][key] == value)
        return F.when(has_row, numbered).otherwise(
            F.array_append(
                numbered, add_row_number(literal_map({key: value}), F.lit(-1))
            )
        )

    return bind_once(
        F.transform(F.coalesce(rows, F.array()), add_row_number), append_if_missing
    )
