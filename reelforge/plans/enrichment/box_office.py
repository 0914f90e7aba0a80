"""The box-office source: an HTML page per film with release tables, gross totals and labelled facts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.numbers import dollars
from reelforge.functions.pairs import ensure_row, literal_map, pair, pairs_to_map
from reelforge.functions.paths import url_matches_key
from reelforge.functions.variants import (
    get_variant_field,
    get_variant_text,
    money_value,
)
from reelforge.operators.attempts import add_provenance
from reelforge.operators.columns import evaluate_once, nullify_tokens, project
from reelforge.operators.pages import drop_boilerplate, parse_pages
from reelforge.operators.profiling import parse_money
from reelforge.operators.reshape import attach_to_primary_row, mark_not_found
from reelforge.plans.enrichment.source import KEY, Source
from reelforge.plans.responses.pages import (
    FACT_CAPTIONS,
    FACTS_ANCHOR,
    IGNORED_FACTS,
    TOTALS_HEADING,
)
from reelforge.sources.scratch import repartition_if_small

# Page labels: equivalent headers, the primary row that holds the facts, and the null placeholder.
HEADER_SYNONYMS = {
    "Area": "Release Group",
    "Release Date": "Rollout",
    "Gross": "Domestic",
}
RELEASE_GROUP = "Release Group"
PRIMARY_RELEASE = "Original Release"
DISTRIBUTOR = "Domestic Distributor"
NULL_PLACEHOLDER = "\N{EN DASH}"

# Map entries promoted to top-level columns, and the subset that holds monetary values.
PROMOTED_FIELDS = {
    "cells": (RELEASE_GROUP, "Rollout", "Domestic", "Worldwide"),
    "totals": ("AllDomestic", "AllWorldwide"),
    "facts": (DISTRIBUTOR, "Budget", "Earliest Release Date"),
}
MONEY_COLUMNS = ("Domestic", "Worldwide", "AllDomestic", "AllWorldwide", "Budget")


def _cells_by_header(row: Column) -> Column:
    synonyms = literal_map(HEADER_SYNONYMS)
    cells_with_header = F.filter(row, lambda cell: cell["key"].isNotNull())
    renamed = F.transform(
        cells_with_header,
        lambda cell: pair(
            F.coalesce(synonyms[cell["key"]], cell["key"]), cell["value"]
        ),
    )
    return pairs_to_map(renamed)


def merge_entry_maps() -> Column:
    """Merge a row's ``cells``, ``totals`` and ``facts`` into a single map.

    A total's label may include a percentage on a second line, as in ``AllDomestic\\n(35%)``. The
    suffix is stripped so that each field has a consistent key.
    """

    def normalise_total_key(total: Column) -> Column:
        return pair(
            F.regexp_replace(total["key"], r"(?s)\A(All[A-Za-z]+).*", "$1"),
            total["value"],
        )

    cells, totals, facts = (
        F.coalesce(F.map_entries(map_column), F.array())
        for map_column in PROMOTED_FIELDS
    )
    return pairs_to_map(
        F.concat(cells, F.transform(totals, normalise_total_key), facts)
    )


def _clean_maps(df: DataFrame) -> DataFrame:
    """Replace dash placeholders in the maps with null and add ``amounts``, all monetary entries in whole dollars."""
    cleaned_maps = {
        name: F.transform_values(
            name, lambda _, text: F.when(text != NULL_PLACEHOLDER, text)
        )
        for name in PROMOTED_FIELDS
    }
    money_entries = F.map_filter(
        merge_entry_maps(), lambda _, text: text.rlike(r"\A-?\$")
    )
    return df.withColumns(
        {
            **cleaned_maps,
            "amounts": F.transform_values(money_entries, lambda _, text: dollars(text)),
        }
    )


class BoxOffice(Source):
    """Box-office source for films. Any page marks its key as complete, even an empty or redirected one.

    Headers and fact labels vary by page, so all entries are stored in the ``cells``, ``totals`` and
    ``facts`` maps, with monetary values also parsed into ``amounts``. This keeps the store's schema
    fixed regardless of page content.
    """

    name = "boxoffice"
    schema = (
        f"{KEY} string, tconst string, seq bigint, search string, captured timestamp_ntz, row_no int, "
        "cells map<string, string>, totals map<string, string>, facts map<string, string>, `Release Group` string, "
        "Rollout string, Domestic bigint, Worldwide bigint, AllDomestic bigint, AllWorldwide bigint, "
        "`Domestic Distributor` string, Budget bigint, `Earliest Release Date` string, amounts map<string, bigint>"
    )
    url_template = "https://boxoffice.example/title/{key}?ref_=bo_se_r_1"
    budget = 2000
    row_key = (KEY, "row_no")

    def candidates(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return project(tables["films"], request_key="tconst")

    def extract(self, responses: DataFrame) -> DataFrame:
        return add_provenance(responses).select(
            KEY, "seq", "search", "captured", "body"
        )

    def expand(self, responses: DataFrame) -> DataFrame:
        pages = parse_pages(
            repartition_if_small(responses, "seq"),
            "body",
            True,
            TOTALS_HEADING,
            FACTS_ANCHOR,
        )
        facts = pairs_to_map(
            drop_boilerplate(F.col("labelled_pairs"), FACT_CAPTIONS, IGNORED_FACTS)
        )
        # Ignore tables from another title's page. Also ignore facts on pages without totals, as they are unreliable.
        is_requested_title = url_matches_key(F.col("search"), F.col(KEY))
        table_rows = F.when(
            is_requested_title, F.transform(F.flatten("tables"), _cells_by_header)
        )
        enriched = evaluate_once(
            pages, "rows", ensure_row(table_rows, RELEASE_GROUP, PRIMARY_RELEASE)
        ).withColumns(
            {
                "tconst": F.col(KEY),
                "totals": pairs_to_map(F.col("section_pairs")),
                "facts": F.when(F.col("section_pairs").isNotNull(), facts),
            }
        )
        exploded = enriched.select(
            KEY,
            "tconst",
            "seq",
            "search",
            "captured",
            F.inline("rows"),
            "totals",
            "facts",
        )
        is_primary = F.col("cells")[RELEASE_GROUP] == PRIMARY_RELEASE
        promoted = attach_to_primary_row(
            exploded, ["totals", "facts"], is_primary
        ).withColumns(
            {
                name: F.col(map_column)[name]
                for map_column, names in PROMOTED_FIELDS.items()
                for name in names
            }
        )
        flagged = mark_not_found(
            promoted, DISTRIBUTOR, is_primary & F.col("facts").isNull()
        )
        return _clean_maps(
            parse_money(nullify_tokens(flagged, [NULL_PLACEHOLDER]), MONEY_COLUMNS)
        )

    def from_saved(self, saved: DataFrame) -> DataFrame:
        text_fields = (RELEASE_GROUP, "Rollout", DISTRIBUTOR, "tconst", "search")
        text_columns = {name: get_variant_text("payload", name) for name in text_fields}
        money_columns = {
            name: money_value(get_variant_field("payload", name))
            for name in MONEY_COLUMNS
        }
        return nullify_tokens(
            saved.withColumns({**text_columns, **money_columns}),
            [NULL_PLACEHOLDER],
            list(text_columns),
        )

    def report(self, df: DataFrame) -> DataFrame:
        return project(
            df,
            "tconst",
            "row_no",
            release_group=RELEASE_GROUP,
            rollout="Rollout",
            domestic="Domestic",
            worldwide="Worldwide",
            all_domestic="AllDomestic",
            all_worldwide="AllWorldwide",
            distributor=DISTRIBUTOR,
            budget="Budget",
            earliest_release="Earliest Release Date",
            search_url="search",
            captured="captured",
        )

    def merged_report(self, df: DataFrame) -> DataFrame:
        return project(
            df,
            *"store_file row_label tconst".split(),
            release_group=RELEASE_GROUP,
            rollout="Rollout",
            domestic="Domestic",
            all_worldwide="AllWorldwide",
            distributor=DISTRIBUTOR,
            captured="captured",
        )
