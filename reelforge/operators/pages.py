"""DataFrame transformations for parsing HTML pages. None of them requires a shuffle."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions import markup
from reelforge.functions.anchors import decode_entities, raw_hrefs
from reelforge.functions.arrow import apply_text_udf
from reelforge.functions.pairs import literal_map, pair
from reelforge.functions.text import (
    clean_text,
    label_key,
    squeeze_space,
    strip_whitespace,
)
from reelforge.operators.columns import evaluate_once

_PAIRS_SCHEMA = "array<struct<key: string, value: string>>"
_PAGE_SCHEMA = f"struct<tables: array<array<array<string>>>, section: {_PAIRS_SCHEMA}, labelled: {_PAIRS_SCHEMA}>"


def extract_links(
    pages_df: DataFrame, html_col: str, keep_cols: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Return one row per link whose ``href`` ends in ``suffix``. ``link_no`` is assigned before filtering."""
    anchors_df = pages_df.select(
        *keep_cols, F.posexplode(raw_hrefs(html_col)).alias("at", "raw")
    )
    decoded_df = evaluate_once(anchors_df, "href", decode_entities(F.col("raw")))
    links_df = decoded_df.selectExpr(*keep_cols, "at + 1 AS link_no", "href")
    return links_df.filter(F.col("href").endswith(suffix)) if suffix else links_df


def _zip_rows_with_header(grid: Column) -> Column:
    return F.transform(
        F.slice(grid, 2, F.size(grid)), lambda row: F.zip_with(grid[0], row, pair)
    )


def _clean_grid(grid: Column) -> Column:
    def clean_cell(cell: Column) -> Column:
        return F.regexp_substr(squeeze_space(cell), F.lit(".+"))

    return F.transform(grid, lambda row: F.transform(row, clean_cell))


def parse_pages(
    pages_df: DataFrame,
    html_col: str,
    tables: bool = False,
    heading: str | None = None,
    anchor: str | None = None,
) -> DataFrame:
    """Parse each page once and add the requested columns as arrays of cleaned ``(key, value)`` pairs.

    ``tables``
        The cells of each table's data rows, keyed by header. Empty cells are null.
    ``section_pairs``
        The label and last span of each sibling div of the first ``h2`` that contains ``heading``.
    ``labelled_pairs``
        The first two spans of each div around the text ``anchor``.

    The last two are null rather than empty if the heading or anchor text is not found.
    """
    parsed_df = evaluate_once(
        pages_df,
        "_outline",
        apply_text_udf(markup.outline, _PAGE_SCHEMA, html_col, tables, heading, anchor),
    )
    output_exprs = {}
    if tables:
        output_exprs["tables"] = F.transform(
            F.transform("_outline.tables", _clean_grid), _zip_rows_with_header
        )
    if heading is not None:
        output_exprs["section_pairs"] = F.transform(
            "_outline.section",
            lambda entry: pair(
                label_key(strip_whitespace(entry["key"])),
                strip_whitespace(entry["value"]),
            ),
        )
    if anchor is not None:
        output_exprs["labelled_pairs"] = F.transform(
            "_outline.labelled",
            lambda entry: pair(
                clean_text(entry["key"], collapse=False), clean_text(entry["value"])
            ),
        )
    cleaned_df = evaluate_once(
        parsed_df,
        "_parts",
        F.struct(*(expr.alias(name) for name, expr in output_exprs.items())),
    )
    return cleaned_df.select(*pages_df.columns, "_parts.*")


def drop_boilerplate(
    pairs: Column, boilerplate_by_key: Mapping[str, str], exclude_keys: Collection[str]
) -> Column:
    """Drop pairs whose key is in ``exclude_keys`` and remove ``boilerplate_by_key[key]`` from the remaining values."""
    boilerplate_map = literal_map(boilerplate_by_key)

    def strip_boilerplate(entry: Column) -> Column:
        return pair(
            entry["key"],
            F.replace(
                entry["value"], F.coalesce(boilerplate_map[entry["key"]], F.lit(""))
            ),
        )

    return F.transform(
        F.filter(pairs, lambda entry: ~entry["key"].isin(list(exclude_keys))),
        strip_boilerplate,
    )


def extract_tables(
    pages_df: DataFrame, html_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per HTML table data cell, with 1-based table, row and column numbers."""
    return (
        parse_pages(pages_df, html_col, tables=True)
        .selectExpr(*keep_cols, "posexplode(tables) AS (t, rows)")
        .selectExpr(*keep_cols, "t", "posexplode(rows) AS (r, cells)")
        .selectExpr(*keep_cols, "t", "r", "posexplode(cells) AS (c, cell)")
        .selectExpr(
            *keep_cols,
            "t + 1 AS table_no",
            "r + 1 AS row_no",
            "c + 1 AS col_no",
            "cell.key AS header",
            "cell.value AS cell_text",
        )
    )


def _explode_pairs(
    pages_df: DataFrame, pairs: Column, keep_cols: Sequence[str]
) -> DataFrame:
    exploded_df = pages_df.select(*keep_cols, F.posexplode(pairs).alias("at", "pair"))
    return exploded_df.selectExpr(
        *keep_cols,
        "at + 1 AS pair_no",
        "pair.key AS fact_name",
        "pair.value AS fact_value",
    )


def extract_section_pairs(
    pages_df: DataFrame, html_col: str, keep_cols: Sequence[str], heading: str
) -> DataFrame:
    """Return one row per key-value pair in the ``heading`` section, in document order."""
    return _explode_pairs(
        parse_pages(pages_df, html_col, heading=heading),
        F.col("section_pairs"),
        keep_cols,
    )


def extract_labelled_pairs(
    pages_df: DataFrame,
    html_col: str,
    keep_cols: Sequence[str],
    anchor: str,
    boilerplate_by_key: Mapping[str, str],
    exclude_keys: Collection[str],
) -> DataFrame:
    """Return one row per key-value pair around ``anchor``, in document order, after applying ``drop_boilerplate``."""
    pairs = drop_boilerplate(F.col("labelled_pairs"), boilerplate_by_key, exclude_keys)
    return _explode_pairs(
        parse_pages(pages_df, html_col, anchor=anchor), pairs, keep_cols
    )
