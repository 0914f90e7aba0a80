"""End-to-end tests of the plan, fetch and enrich cycle, using a mock fetcher."""

import gzip
import json
from datetime import datetime

from reelforge import jobs
from reelforge.jobs import refresh_all_sources
from reelforge.plans.catalogue.build import dump_file_name
from reelforge.plans.enrichment.migration import migrate_once
from reelforge.sources.stores import load_store
from reelforge.sources.tables import DUMP_COLUMNS
from reelforge.sources.versions import get_latest_version
from tests.support import rows, written_plans

FILM_IDS = ["tt1", "tt2", "tt3"]
CATALOGUE = {
    "name_basics": [("nm1", "Ada Vale", None, None, None, ",".join(FILM_IDS))],
    "title_basics": [(key, "movie", f"Film {key}") for key in [*FILM_IDS, "tt4"]],
    "wanted": [(None, "Ada Vale")],
    "export_lines": [
        (1, "movie_ids_01_01_2021.json.gz", '{"id": 7, "original_title": "Film tt2"}')
    ],
}


def answer(source, key, url, day):
    """Build a mock response row with status 503 for the tt1 search on day 1, and 200 otherwise."""
    status = 503 if (source, key, day) == ("search", "tt1", 1) else 200
    return (
        source,
        key,
        status,
        url,
        json.dumps({"Title": key, "imdbID": key}),
        datetime(2021, 1, day),
    )


def test_budgeted_runs_process_each_key_once_and_retry_only_failures(
    spark, make_data, out_dir
):
    response_log, pending_counts = [], []
    for day in (1, 2, 3):
        data_dir = make_data(
            **CATALOGUE,
            responses=[(seq, *response) for seq, response in enumerate(response_log)],
        )
        summary_df = refresh_all_sources(
            spark, data_dir, out_dir, {"ratings": 2, "search": 2, "boxoffice": 2}
        )
        assert summary_df.filter(
            "n_saved + n_enriched + n_pending <> n_candidates"
        ).isEmpty()
        pending_counts.append(
            sum(pending for (pending,) in rows(summary_df, "n_pending"))
        )
        requests = rows(
            load_store(spark, f"{out_dir}/requests"),
            "source_name",
            "request_key",
            "request_url",
        )
        response_log += [answer(*request, day) for request in requests]

    assert pending_counts == [10, 4, 0] and len(response_log) == 11
    for source, keys in {
        "ratings": FILM_IDS,
        "details": ["7"],
        "search": FILM_IDS,
        "boxoffice": FILM_IDS,
    }.items():
        assert rows(load_store(spark, f"{out_dir}/stores/{source}"), "request_key") == [
            (key,) for key in keys
        ]


def test_file_based_refresh_persists_stores_usable_without_log_or_source_files(
    spark, make_data, tmp_path, out_dir
):
    for table, columns in DUMP_COLUMNS.items():
        lines = (
            "\t".join(cell or "\\N" for cell in row)
            for row in [columns, *CATALOGUE.get(table, [])]
        )
        (tmp_path / dump_file_name(table)).write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
    [(_, export_name, export_line)] = CATALOGUE["export_lines"]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / export_name).write_bytes(
        gzip.compress(export_line.encode())
    )
    (tmp_path / "wanted.json").write_text('[{"primary_name": "Ada Vale"}]')
    (tmp_path / "old.json").write_text(
        '{"imdbID": {"0": "tt1"}, "Title": {"0": "Saved"}}'
    )
    fetched = [
        ("ratings", "tt1"),
        ("ratings", "tt2"),
        ("details", "7"),
        ("search", "tt3"),
        ("boxoffice", "tt3"),
    ]
    log_dir = make_data(
        responses=[
            (seq, *answer(*request, None, 2)) for seq, request in enumerate(fetched)
        ]
    )
    input_dirs = {"dump_dir": str(tmp_path), "export_dir": f"{tmp_path}/exports"}
    summary_df = refresh_all_sources(
        spark,
        log_dir,
        out_dir,
        store_paths={"ratings": f"{tmp_path}/old.json"},
        **input_dirs,
    )
    assert rows(summary_df, "n_saved", "n_enriched") == [(0, 1), (0, 1), (0, 1), (1, 1)]

    titles_only_dir = make_data(title_basics=CATALOGUE["title_basics"])
    planned = rows(
        jobs.plan_refresh(spark, titles_only_dir, out_dir), "source_name", "request_key"
    )
    assert len(planned) == 8 and not set(planned) & set(fetched)
    assert (
        rows(
            jobs.pending_keys(spark, titles_only_dir, out_dir),
            "source_name",
            "request_key",
        )
        == planned
    )
    assert rows(jobs.merge_ratings_store(spark, titles_only_dir, out_dir), "title") == [
        ("Saved",),
        ("tt2",),
    ]
    for merge_job in (
        jobs.merge_details_store,
        jobs.merge_search_store,
        jobs.merge_box_office_store,
    ):
        assert rows(merge_job(spark, titles_only_dir, out_dir), "store_file") == [
            ("new",)
        ]
    master_df = jobs.film_master_table(spark, titles_only_dir, out_dir)
    assert rows(master_df.filter("n_sources > 0"), "tconst", "n_sources") == [
        ("tt2", 1),
        ("tt3", 2),
    ]


def test_migration_scans_files_once_and_quarantines_malformed_json(
    spark, tmp_path, out_dir
):
    # Both files are synthetic; the second is deliberately truncated.
    (tmp_path / "good.json").write_text('{"imdbID": {"0": "tt1"}}')
    (tmp_path / "cut.json").write_text('{"imdbID": {')
    with written_plans() as plans:
        migrate_once(spark, {"ratings": f"{tmp_path}/*.json"}, out_dir)
    assert sum("FileScan text" in plan for plan in plans) == 1
    assert rows(load_store(spark, f"{out_dir}/stores/ratings"), "request_key") == [
        ("tt1",)
    ]
    assert rows(load_store(spark, f"{out_dir}/migrated/unreadable"), "store_json") == [
        ('{"imdbID": {',)
    ]


def test_recheck_replaces_not_found_rows_idempotently_and_preserves_other_rows(
    spark, make_data, out_dir
):
    hits_json = json.dumps(
        {"resultCount": 2, "results": [{"trackId": 1, "extra": True}, {"trackId": 2}]}
    )
    responses = [
        (1, "{}", 1),
        (2, "{}", 1),
        (3, hits_json, 1),
        (4, "{}", 3),
        (1, hits_json, 2),
        (1, "{}", 3),
    ]
    response_log = [
        (seq, "search", f"tt{film_id}", 200, None, body, datetime(2021, 1, day))
        for seq, (film_id, body, day) in enumerate(responses)
    ]
    data_dir = make_data(**CATALOGUE, responses=response_log)
    store_path = f"{out_dir}/stores/search"
    first_run_df = jobs.recheck_not_found(spark, data_dir, out_dir, cutoff="2021-01-03")
    assert rows(first_run_df, "tconst", "outcome") == [
        ("tt1", "found"),
        ("tt2", "due"),
        ("tt4", "recent"),
    ]
    assert rows(load_store(spark, f"{out_dir}/recheck_requests"), "request_key") == [
        ("tt2",)
    ]
    stored_rows = rows(load_store(spark, store_path), "seq", "trackId", "extra")
    assert stored_rows == [
        (1, None, None),
        (2, 1, True),
        (2, 2, None),
        (3, None, None),
        (4, 1, True),
        (4, 2, None),
    ]
    version = get_latest_version(spark, store_path)
    assert rows(
        jobs.recheck_not_found(spark, data_dir, out_dir, cutoff="2021-01-03")
    ) == rows(first_run_df)
    assert get_latest_version(spark, store_path) == version
