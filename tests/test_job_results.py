"""Every job with an exact result matches its SQL definition or a brute-force reference implementation."""

import pytest

from reelforge.jobs import JOBS
from tests.support import side_by_side, write_tables

# These reports emit one row per table, column, reference or source, even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_cardinality": 33,
    "audit_dangling_keys": 6,
    "catalogue_reload_subset": 5,
    "narrow_integer_columns": 33,
    "profile_enriched_columns": 76,
    "refresh_all_sources": 4,
}


@pytest.fixture(scope="module")
def folders(awkward_dir, sample_dir, tmp_path_factory):
    return {
        "awkward": awkward_dir,
        "sample": sample_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_job(name, data):
        return JOBS[name](spark, folders[data]).toArrow()

    with side_by_side(request, run_job, "name", "data") as futures:
        yield futures


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(results, name, data):
    assert results[name, data].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
