"""Schemas and readers for a data folder's input tables, each a Parquet file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelforge.functions.text import quoted
from reelforge.operators.columns import filter_equals, nullify_tokens
from reelforge.sources.folders import exists
from reelforge.sources.stores import empty_table, load_store

DUMP_COLUMNS = {
    "name_basics": "nconst primary_name birth_year death_year primary_profession known_for_titles".split(),
    "title_basics": (
        "tconst title_type primary_title original_title is_adult start_year end_year runtime_minutes genres".split()
    ),
    "title_akas": (
        "title_id ordering_no title region_code language_code alias_types alias_attributes is_original_title".split()
    ),
    "title_episode": "tconst parent_tconst season_number episode_number".split(),
    "title_principals": "tconst ordering_no nconst category job character_names".split(),
}
DUMPS = tuple(DUMP_COLUMNS)

# The null marker used in the dumps, and the title type that identifies a film.
NULL_MARKER = "\\N"
FILM_TITLE_TYPE = "movie"


def string_schema(columns: list[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{quoted(column)} string" for column in columns)


SCHEMAS = {
    **{name: string_schema(columns) for name, columns in DUMP_COLUMNS.items()},
    "wanted": "tconst string, primary_name string",
    "export_lines": "line_id bigint, export_file string, line_text string",
    "responses": (
        "seq bigint, source_name string, request_key string, http_status int, final_url string, body string, "
        "run_at timestamp_ntz"
    ),
    "saved_stores": "store_file string, source_name string, store_json string",
    "local_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "remote_items": "item_id string, item_name string, mime_type string, trashed boolean, parent_id string, seq bigint",
    "recipe_lines": "line_id bigint, line_text string",
}

# Tables that don't exist until data has been fetched. They are read as empty when missing.
FETCHED_TABLES = ("export_lines", "local_files", "responses", "saved_stores")


def _scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    if name in FETCHED_TABLES and not exists(spark, path) and exists(spark, data_dir):
        return empty_table(spark, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def filter_films(titles: DataFrame) -> DataFrame:
    """Return the titles that are films."""
    return filter_equals(titles, "title_type", FILM_TITLE_TYPE)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name. ``films`` reads ``title_basics`` with the film filter pushed down to the scan.

    In dump tables, ``\\N`` and empty strings become null.
    """
    table = (
        filter_films(_scan_table(spark, data_dir, "title_basics"))
        if name == "films"
        else _scan_table(spark, data_dir, name)
    )
    return (
        nullify_tokens(table, [NULL_MARKER, ""]) if name in (*DUMPS, "films") else table
    )


class Tables(dict):
    """Lazily loaded input tables of a data folder, keyed by name, with access to the outputs of previous runs."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        super().__init__()
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, read_table(self.spark, self.data_dir, name))

    def use_titles(self, titles: DataFrame) -> None:
        """Override ``title_basics`` with ``titles`` and derive ``films`` from it."""
        self.update(title_basics=titles, films=filter_films(titles))

    def output(self, name: str, schema: str) -> DataFrame:
        """Load the current contents of the output store ``name``, or an empty table if it doesn't exist."""
        if self.out_dir is None:
            return empty_table(self.spark, schema)
        return load_store(self.spark, f"{self.out_dir}/{name}", schema)
