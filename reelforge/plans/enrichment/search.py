"""Enrichment source that searches an online shop by film title."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.functions.paths import form_encode
from reelforge.functions.variants import (
    get_variant_field,
    get_variant_text,
    number_value,
    whole_value,
)
from reelforge.operators.attempts import build_requests, add_provenance
from reelforge.operators.columns import project
from reelforge.operators.reshape import explode_records, mark_not_found
from reelforge.plans.enrichment.source import KEY, Source


def _with_hit_fields(hits: DataFrame) -> DataFrame:
    return hits.withColumns(
        {
            "tconst": F.col(KEY),
            "trackId": whole_value(get_variant_field("payload", "trackId")),
            "trackPrice": number_value(get_variant_field("payload", "trackPrice")),
            **{
                name: get_variant_text("payload", name)
                for name in ("trackName", "artistName", "releaseDate")
            },
        }
    )


def flag_exact_match(hits: DataFrame) -> DataFrame:
    """Add a non-null ``strongmatch`` flag that is true when the search term equals ``trackName``."""
    return hits.withColumn("strongmatch", F.expr("coalesce(name = trackName, false)"))


class SearchSource(Source):
    """Film search source. An empty result is stored as a ``not found`` row so the film isn't requested again."""

    name = "search"
    schema = (
        f"{KEY} string, seq bigint, search string, captured timestamp_ntz, name string, hit_no int, tconst string, "
        "trackId bigint, trackPrice double, trackName string, artistName string, releaseDate string, "
        "strongmatch boolean"
    )
    url_template = (
        "https://search.example/search?term={term}&explicit=Y&media=movie&country=us"
    )
    budget = 1000
    row_key = (KEY, "hit_no")

    def candidates(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return project(tables["films"], request_key="tconst", name="primary_title")

    def requests(self, pending: DataFrame) -> DataFrame:
        return build_requests(
            pending, self.url_template, term=form_encode(F.col("name"))
        )

    def extract(self, responses: DataFrame) -> DataFrame:
        has_results = number_value(get_variant_field("payload", "resultCount")) > 0
        hits = F.when(
            has_results,
            get_variant_field("payload", "results", as_type="array<variant>"),
        )
        return add_provenance(responses).select(
            KEY, "seq", "search", "captured", hits.alias("hits")
        )

    def expand(self, responses: DataFrame) -> DataFrame:
        hits = _with_hit_fields(explode_records(responses, "hits", "hit_no", "payload"))
        return flag_exact_match(mark_not_found(hits, "trackName", F.col("hit_no") == 0))

    def from_saved(self, saved_rows: DataFrame) -> DataFrame:
        provenance_columns = {
            name: get_variant_text("payload", name) for name in ("name", "search")
        }
        return flag_exact_match(
            _with_hit_fields(saved_rows).withColumns(provenance_columns)
        )

    def report(self, rows: DataFrame) -> DataFrame:
        return project(
            rows,
            "tconst",
            "hit_no",
            "name",
            track_id="trackId",
            track_name="trackName",
            artist_name="artistName",
            track_price="trackPrice",
            strong_match="strongmatch",
            search_url="search",
            captured="captured",
        )

    def merged_report(self, rows: DataFrame) -> DataFrame:
        return project(
            rows,
            *"store_file row_label tconst name".split(),
            track_name="trackName",
            track_price="trackPrice",
            captured="captured",
            strong_match="strongmatch",
        )
