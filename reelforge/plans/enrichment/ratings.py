"""The ratings source: one flat record per title, with ratings from several outlets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.functions.numbers import dollars
from reelforge.functions.variants import (
    get_variant_field,
    get_variant_text,
    money_value,
)
from reelforge.operators.columns import (
    deduplicate_column_names,
    drop_matching_columns,
    project,
    drop_null_rows,
)
from reelforge.operators.documents import flatten_variant
from reelforge.operators.reshape import collect_map_keys, map_to_columns
from reelforge.plans.enrichment.source import KEY, Source
from reelforge.plans.responses.ratings import RATINGS_TYPE, ratings_by_outlet
from reelforge.plans.responses.screening import REQUIRED_FIELDS
from reelforge.sources.scratch import checkpoint

# Ratings payload fields. The store always includes these columns, even if they are entirely null.
PAYLOAD_FIELDS = (
    "Title Year Rated Released Runtime Genre Director Writer Actors Plot Language Country Awards Poster Ratings "
    "Metascore imdbRating imdbVotes imdbID Type DVD BoxOffice Production Website Response"
).split()
REPORTED_FIELDS = ("Title", "Year", "Genre", "imdbVotes", "imdbID")

MAIN_OUTLETS = ("Open Reel Index", "Ripe Frames", "Critic Ledger")
OUTLET_PREFIX = "Rating_"


def _outlet_column(outlet: str) -> str:
    return OUTLET_PREFIX + outlet.replace(" ", "")


def pivot_ratings(df: DataFrame, outlets: Sequence[str] | None = None) -> DataFrame:
    """Rebuild the ``Rating_`` columns from each row's ``Ratings`` array for ``outlets`` (all outlets by default)."""
    outlet_ratings = ratings_by_outlet(F.col("Ratings"))
    if outlets is None:
        outlets = [*MAIN_OUTLETS, *collect_map_keys(df, outlet_ratings)]
    column_names = deduplicate_column_names(
        {outlet: _outlet_column(outlet) for outlet in outlets}
    )
    return map_to_columns(
        drop_matching_columns(df, OUTLET_PREFIX), outlet_ratings, column_names
    )


def _with_reported_fields(df: DataFrame) -> DataFrame:
    text_columns = {name: get_variant_text("payload", name) for name in REPORTED_FIELDS}
    return df.withColumns(
        {
            **text_columns,
            "Ratings": get_variant_field("payload", "Ratings", as_type=RATINGS_TYPE),
        }
    )


def _build_report(df: DataFrame, **columns: str) -> DataFrame:
    rating_columns = {name.lower(): name for name in map(_outlet_column, MAIN_OUTLETS)}
    return project(
        pivot_ratings(df, MAIN_OUTLETS),
        **columns,
        box_office="BoxOffice",
        **rating_columns,
    )


class Ratings(Source):
    """Ratings source for all titles. A response with no result leaves its key pending."""

    name = "ratings"
    schema = (
        f"{KEY} string, seq bigint, Title string, Year string, Genre string, imdbVotes string, imdbID string, "
        f"Ratings {RATINGS_TYPE}, BoxOffice bigint"
    )
    url_template = "https://ratings.example/?i={key}&plot=full"
    budget = 2000

    def candidates(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return project(tables["title_basics"], request_key="tconst")

    def extract(self, responses: DataFrame) -> DataFrame:
        df = _with_reported_fields(responses.select(KEY, "seq", "payload"))
        return df.withColumn(
            "BoxOffice", dollars(get_variant_text("payload", "BoxOffice"))
        )

    def from_saved(self, saved: DataFrame) -> DataFrame:
        return _with_reported_fields(saved).withColumn(
            "BoxOffice", money_value(get_variant_field("payload", "BoxOffice"))
        )

    def cleaned(self, df: DataFrame) -> DataFrame:
        return drop_null_rows(df, REQUIRED_FIELDS)

    def widen(self, df: DataFrame) -> DataFrame:
        missing_columns = {
            name: get_variant_text("payload", name)
            for name in PAYLOAD_FIELDS
            if name not in df.columns
        }
        return pivot_ratings(
            flatten_variant(checkpoint(df).withColumns(missing_columns), as_text=True)
        )

    def report(self, df: DataFrame) -> DataFrame:
        return _build_report(
            df,
            tconst=KEY,
            seq="seq",
            title="Title",
            year_text="Year",
            genre="Genre",
            votes_text="imdbVotes",
        )

    def merged_report(self, df: DataFrame) -> DataFrame:
        return _build_report(
            df,
            store_file="store_file",
            row_label="row_label",
            tconst=KEY,
            title="Title",
        )
