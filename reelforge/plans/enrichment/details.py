"""The details source: one nested record per id in the second catalogue, with an evolving schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.variants import (
    key_value,
    get_variant_field,
    number_value,
    string_value,
    whole_value,
)
from reelforge.operators.columns import project
from reelforge.plans.enrichment.source import KEY, Source
from reelforge.plans.exports.matching import find_matched_ids

CERTIFICATE_FIELD = "release.certificate.code"

# Converters for fixed-type fields, keyed by dotted path. Other fields' types are inferred from their values.
TYPED_FIELDS = {
    "id": whole_value,
    "imdb_id": string_value,
    "title": string_value,
    "release_date": string_value,
    "runtime": whole_value,
    "budget": whole_value,
    "revenue": whole_value,
    "vote_average": number_value,
    "belongs_to_collection.id": whole_value,
    "belongs_to_collection.name": string_value,
    CERTIFICATE_FIELD: key_value,
}


def _extract_typed_fields(get_field: Callable[[str], Column]) -> dict[str, Column]:
    return {name: convert(get_field(name)) for name, convert in TYPED_FIELDS.items()}


class DetailsSource(Source):
    """Details source for export ids whose name exactly matches a title."""

    name = "details"
    schema = (
        f"{KEY} string, seq bigint, id bigint, imdb_id string, title string, release_date string, runtime bigint, "
        "budget bigint, revenue bigint, vote_average double, `belongs_to_collection.id` bigint, "
        f"`belongs_to_collection.name` string, `{CERTIFICATE_FIELD}` string, genre_names array<string>"
    )
    url_template = "https://details.example/3/movie/{key}"
    budget = 2000

    def candidates(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return find_matched_ids(tables).select(F.col("id").cast("string").alias(KEY))

    def extract(self, responses: DataFrame) -> DataFrame:
        genres = get_variant_field("payload", "genres", as_type="array<variant>")
        return responses.select(KEY, "seq", "payload").withColumns(
            {
                **_extract_typed_fields(
                    lambda name: get_variant_field("payload", *name.split("."))
                ),
                "genre_names": F.transform(
                    genres, lambda genre: string_value(get_variant_field(genre, "name"))
                ),
            }
        )

    def from_saved(self, saved: DataFrame) -> DataFrame:
        return saved.withColumns(
            _extract_typed_fields(lambda name: get_variant_field("payload", name))
        )

    def report(self, df: DataFrame, **extra_columns: str) -> DataFrame:
        return project(
            df.withColumn("id", F.col(KEY).try_cast("bigint")),
            *"id seq imdb_id title release_date runtime budget revenue vote_average".split(),
            collection_id="belongs_to_collection.id",
            collection_name="belongs_to_collection.name",
            genre_names="genre_names",
            **extra_columns,
        )

    def merged_report(self, df: DataFrame) -> DataFrame:
        return project(
            df,
            *"store_file row_label id title runtime budget".split(),
            collection_name="belongs_to_collection.name",
            certificate_code=CERTIFICATE_FIELD,
        )
