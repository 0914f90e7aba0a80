"""Tests for results and query plans with salting forced on and broadcasts disabled to simulate large inputs."""

import re

import pytest

from reelforge.jobs import JOBS
from reelforge.plans.responses import linking
from tests.expected import compute_expected
from tests.support import assert_same_rows, get_physical_plan, rows, written_plans

JOBS_WITH_JOINS = """
    apply_media_sync audit_repeated_people catalogue_components catalogue_load_full classify_responses
    cohort_person_titles duplicate_remote_items expand_cohort_hops export_people_json fetch_run_summary
    film_master_table frequent_collaborators localised_titles match_export_by_alias match_media_to_titles
    person_box_office refresh_all_sources related_titles resolve_cast_names resolve_remote_paths schedule_backlog
    select_cohort_by_token series_season_rollup stream_enrich_ratings stream_key_ledger title_centrality
    title_id_crosswalk cohort_library_gaps plan_refresh recheck_not_found
""".split()


def find_body_column_scans(plans):
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if re.search("ReadSchema: .*body", line)
    ]


@pytest.mark.parametrize(
    "name, source", [("enrich_search", "search"), ("enrich_box_office", "boxoffice")]
)
def test_bodies_are_read_only_for_pending_keys(
    spark, as_if_large, make_data, out_dir, name, source
):
    films = [(f"tt{i}", "movie", "Name") for i in range(4)]
    responses = [(100 * i, source, f"tt{i}", 200, None, "{}") for i in range(4)]
    JOBS[name](spark, make_data(title_basics=films, responses=responses[:3]), out_dir)
    updated_dir = make_data(title_basics=films, responses=responses)
    for job in ("plan_refresh", name):
        with written_plans() as plans:
            JOBS[job](spark, updated_dir, out_dir)
        # Any box office page marks its key as complete, so planning does not need to read page bodies.
        assert len(find_body_column_scans(plans)) == (
            0 if (job, source) == ("plan_refresh", "boxoffice") else 1
        )
        assert all(
            "GreaterThanOrEqual(seq,300), LessThanOrEqual(seq,300)" in scan
            for scan in find_body_column_scans(plans)
        )
    with written_plans() as plans:
        assert JOBS[name](spark, updated_dir, out_dir).isEmpty()
    assert plans and not find_body_column_scans(plans)


def test_compaction_pushes_down_date_filter_and_shuffles_bodies_once(
    spark, as_if_large, awkward_dir
):
    with written_plans() as plans:
        JOBS["compact_response_log"](
            spark, awkward_dir, days=["2021-01-01", "2021-03-01"]
        )
    [plan] = plans
    assert all(
        "GreaterThanOrEqual(run_at" in scan for scan in find_body_column_scans(plans)
    )
    block_exchange, digest_exchange = re.findall("Exchange .*", plan)
    assert "block" in block_exchange and "body" not in digest_exchange


def test_small_frontier_reads_only_matching_buckets(spark, as_if_large, make_data):
    people = [
        (f"nm{i}", f"Person {i}", None, None, None, f"tt{i},tt{i + 1}")
        for i in range(4)
    ]
    data_dir = make_data(
        name_basics=people,
        title_basics=[(f"tt{i}",) for i in range(5)],
        wanted=[("tt0",)],
    )
    with written_plans() as plans:
        distances = JOBS["expand_cohort_hops"](spark, data_dir)
    assert (
        rows(distances) == [(f"nm{i}", i) for i in range(4)]
        and get_physical_plan(distances).count("FileScan") == 1
    )
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if re.search("ReadSchema: .*neighbours", line)
    ]
    assert scans and all(
        re.search(r"PushedFilters: .*(In|EqualTo)\(bucket", scan) for scan in scans
    )


def test_cast_name_resolution_is_unchanged_on_many_names_path(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(linking, "MANY_NAMES", 0)
    assert_same_rows(
        linking.resolve_cast_names(spark, awkward_dir).toArrow(),
        compute_expected("resolve_cast_names", awkward_dir),
    )


@pytest.mark.parametrize(
    "name", ["extract_page_links", "extract_page_tables", "audit_redirects"]
)
def test_per_document_jobs_do_not_shuffle(spark, as_if_large, awkward_dir, name):
    assert "Exchange" not in get_physical_plan(JOBS[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name, crossings",
    [("extract_page_links", 0), ("pending_keys", 0), ("extract_page_facts", 1)],
)
def test_python_udf_runs_at_most_once_per_page(spark, awkward_dir, name, crossings):
    assert (
        get_physical_plan(JOBS[name](spark, awkward_dir)).count("EvalPython")
        == crossings
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit_redirects",
        "fetch_run_summary",
        "expected_export_files",
        "approx_hot_keys",
    ],
)
def test_body_column_is_pruned_when_unused(spark, awkward_dir, name):
    assert "body" not in get_physical_plan(JOBS[name](spark, awkward_dir))
