"""Expected results for all jobs with an exact output, computed without Spark."""

from functools import cache

from reelforge.definitions import build_sql_definition
from reelforge.jobs import JOBS
from tests.network_model import build_network_tables
from tests.page_model import build_page_tables
from tests.support import connect_duckdb

# These jobs are approximate within stated bounds or have a data-dependent schema, so they are tested separately.
INEXACT_JOBS = {
    "approx_column_cardinality",
    "approx_gross_quantiles",
    "approx_hot_keys",
    "box_office_wide",
    "fuzzy_title_match",
    "impute_domestic_gross",
    "learn_title_links",
    "predict_genre_from_plot",
    "predict_title_rating",
    "profile_enriched_columns",
    "recommend_wanted_titles",
    "sample_catalogue",
}
EXACT_JOBS = [name for name in JOBS if name not in INEXACT_JOBS]


@cache
def _build_reference_tables(data_dir):
    return {**build_page_tables(data_dir), **build_network_tables(data_dir)}


def compute_expected(job_name, data_dir):
    connection = connect_duckdb(data_dir)
    reference_tables = dict(_build_reference_tables(data_dir))
    if job_name == "refresh_all_sources":
        titles_sql = build_sql_definition("clean_titles")
        cohort_sql = build_sql_definition("cohort_person_titles")
        reference_tables["catalogue_titles"] = connection.sql(
            f"FROM ({titles_sql}) SEMI JOIN ({cohort_sql}) USING (tconst)"
        ).to_arrow_table()
    for table_name, table in reference_tables.items():
        connection.register(table_name, table)
    return connection.sql(
        build_sql_definition(job_name, reference_tables)
    ).to_arrow_table()
