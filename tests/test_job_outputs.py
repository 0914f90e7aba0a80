"""Tests for batch job outputs and rerun behaviour. All payloads and files are synthetic."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from reelforge import jobs
from reelforge.__main__ import main
from reelforge.plans.catalogue import conversion
from reelforge.plans.enrichment.ratings import PAYLOAD_FIELDS
from reelforge.plans.enrichment.stores import SOURCES, fresh_rows
from reelforge.plans.responses.log import deduplicate_responses
from reelforge.sources.stores import empty_table, load_partitions, load_store
from reelforge.sources.tables import DUMPS, Tables
from reelforge.sources.versions import get_latest_version
from tests import awkward_tables
from tests.expected import compute_expected
from tests.support import assert_same_rows, rows, read_table_rows


@pytest.fixture
def stored(spark, out_dir):
    return lambda name: load_store(spark, f"{out_dir}/{name}")


def read_json_lines(spark, path):
    files = Path(get_latest_version(spark, path).folder).glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_full_catalogue_load_stores_integral_columns_as_bigint(
    spark, awkward_dir, out_dir, stored
):
    jobs.catalogue_load_full(spark, awkward_dir, out_dir)
    dtypes = dict(stored("catalogue/people").dtypes)
    assert (dtypes["birth_year"], dtypes["death_year"]) == (
        "string",
        "bigint",
    ) and "known_for_titles" not in dtypes
    assert stored("catalogue/title_akas").columns[0] == "tconst"
    tables = {path.name for path in Path(out_dir, "catalogue").iterdir()}
    assert tables == {"people", "bridge", "person_titles", *DUMPS[1:]}


def test_exact_key_matching_excludes_substring_matches_from_cohort(spark, awkward_dir):
    substring, exact = (
        set(rows(jobs.cohort_person_titles(spark, awkward_dir, flag), "nconst"))
        for flag in (False, True)
    )
    assert exact == {("nm1",), ("nm2",)} and substring - exact == {("nm4",)}


def test_conversion_casts_valid_rows_quarantines_invalid_rows_and_is_skipped_on_rerun(
    spark, awkward_dir, out_dir, stored, monkeypatch
):
    counts = rows(jobs.convert_dumps(spark, awkward_dir, out_dir))
    assert ("tt74", "tt30", 1, None) in rows(stored("converted/title_episode/accepted"))
    assert rows(stored("converted/title_episode/rejected")) == [
        ("tt75", None, "1", "1", "missing_key")
    ]
    monkeypatch.delattr(conversion, "open_dump")
    assert rows(jobs.convert_dumps(spark, awkward_dir, out_dir)) == counts


def test_row_matching_the_header_is_treated_as_data(spark, make_data):
    episodes = [
        ("tconst", "parent_tconst", "season_number", "episode_number"),
        ("tt1", "tt2", "1", "1"),
    ]
    counts = jobs.convert_dumps(spark, make_data(title_episode=episodes))
    assert rows(counts, "outcome", "n_rows") == [("accepted", 1), ("bad_number", 1)]


def test_cohort_can_be_loaded_from_converted_dumps(
    spark, awkward_dir, make_data, out_dir
):
    jobs.convert_dumps(spark, awkward_dir, out_dir)
    wanted_only_dir = make_data(
        wanted=[tuple(row.values()) for row in read_table_rows(awkward_dir, "wanted")]
    )
    stats = jobs.catalogue_reload_subset(spark, wanted_only_dir, out_dir).select(
        "table_name", "n_rows", "n_null_cells"
    )
    assert_same_rows(
        stats.toArrow(),
        compute_expected("catalogue_reload_subset", awkward_dir).select(stats.columns),
    )


def test_only_latest_export_file_is_read(spark, tmp_path):
    lines = b'{"id": 1, "original_title": "Old"}\n{"id": 1, "original_title": "New"}\n'
    (tmp_path / "movie_ids_01_02_2021.json.gz").write_bytes(gzip.compress(lines))
    (tmp_path / "movie_ids_12_31_2020.json.gz").write_bytes(b"not gzip")
    export_df = jobs.load_latest_export(spark, "/nowhere", export_dir=str(tmp_path))
    assert rows(export_df) == [(1, "New", None, None, None, date(2021, 1, 2))]


@pytest.mark.parametrize(
    "first",
    ["_2020", "10_31", "12_31"],
    ids=["all but one", "oldest", "older come late"],
)
def test_history_ingests_each_export_once_in_any_arrival_order(
    spark, awkward_dir, make_data, out_dir, first
):
    initial = [
        tuple(row.values())
        for row in read_table_rows(awkward_dir, "export_lines")
        if first in row["export_file"]
    ]
    jobs.export_title_history(spark, make_data(export_lines=initial), out_dir)
    jobs.export_title_history(spark, awkward_dir, out_dir)
    version = get_latest_version(spark, f"{out_dir}/export_history")
    rerun_df = jobs.export_title_history(spark, awkward_dir, out_dir)
    assert get_latest_version(spark, f"{out_dir}/export_history") == version
    assert_same_rows(
        rerun_df.toArrow(), compute_expected("export_title_history", awkward_dir)
    )


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_new_rows_match_empty_store_schema(spark, awkward_dir, source):
    new_rows = fresh_rows(source, Tables(spark, awkward_dir))
    assert new_rows.drop("payload").dtypes == empty_table(spark, source.schema).dtypes


@pytest.mark.parametrize(
    "job, store, columns",
    [
        (
            jobs.enrich_ratings,
            "ratings",
            {*PAYLOAD_FIELDS, "Rating_RipeFrames", "Rating_LateOutlet", "totalSeasons"},
        ),
        (
            jobs.enrich_details,
            "details",
            {"belongs_to_collection.name", "genres", "original_title", "extra"},
        ),
        (
            jobs.enrich_search,
            "search",
            {"trackName", "releaseDate", "strongmatch", "search", "captured"},
        ),
        (
            jobs.enrich_box_office,
            "boxoffice",
            {"Release Group", "cells", "totals", "facts"},
        ),
    ],
)
def test_enrichment_stores_all_fields_and_is_idempotent(
    spark, awkward_dir, out_dir, stored, job, store, columns
):
    n_added = job(spark, awkward_dir, out_dir).count()
    assert job(spark, awkward_dir, out_dir).count() == 0
    assert stored(f"stores/{store}").count() == n_added and columns <= set(
        stored(f"stores/{store}").columns
    )


def test_merge_rebuilds_outlet_columns(spark, awkward_dir, out_dir, stored):
    jobs.merge_ratings_store(spark, awkward_dir, out_dir)
    merged = stored("merged/ratings")
    assert "Rating_Old" not in merged.columns and "Rating_LateOutlet" in merged.columns
    assert rows(merged.filter("imdbID = 'tt4'"), "Rating_RipeFrames", "BoxOffice") == [
        ("2%", 7)
    ]


def test_migration_is_idempotent_and_quarantines_corrupt_files(
    spark, tmp_path, out_dir, stored
):
    (tmp_path / "a.json").write_text('{"id": {"0": 1, "0": 2}, "a.b": {"0": 1}}')
    (tmp_path / "b.json").write_text('{"id": {"0": 3},\n "c d": {"0": "x"}}')
    (tmp_path / "c.json").write_text('{"id": {"0": 4')
    for _ in range(2):
        jobs.migrate_saved_stores(
            spark, "/nowhere", out_dir, {"details": f"{tmp_path}/*.json"}
        )
    assert rows(stored("migrated/details"), "id", "`a.b`", "`c d`") == [
        (2, 1, None),
        (3, None, "x"),
    ]
    assert rows(stored("migrated/unreadable"), "store_json") == [('{"id": {"0": 4',)]


def test_initial_refresh_plan_needs_no_store_and_respects_budgets(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "title_basics.parquet").write_bytes(
        Path(awkward_dir, "title_basics.parquet").read_bytes()
    )
    plan = jobs.plan_refresh(
        spark, str(tmp_path), budgets={"ratings": 2, "search": 0, "boxoffice": 1}
    )
    assert rows(plan, "source_name", "request_key") == [
        ("boxoffice", "tt1"),
        ("ratings", "tt1"),
        ("ratings", "tt10"),
    ]
    with pytest.raises(ValueError, match="unknown sources: rating"):
        jobs.plan_refresh(spark, str(tmp_path), budgets={"rating": 1})


def test_full_responses_are_partitioned_into_accepted_and_quarantine(
    spark, awkward_dir, out_dir, stored
):
    jobs.classify_responses(spark, awkward_dir, out_dir)
    folder = Path(get_latest_version(spark, f"{out_dir}/classified").folder)
    assert set(
        rows(
            spark.read.parquet(f"{folder}/shelf=accepted/source_name=search"), "outcome"
        )
    ) == {("accepted",)}
    assert ("malformed", "<html>Busy</html>") in rows(
        stored("classified").filter("shelf = 'quarantine'"), "outcome", "body"
    )


def test_compacting_one_day_leaves_other_partitions_unchanged(
    spark, awkward_dir, make_data, out_dir
):
    day = awkward_tables.RUN_2.date()
    initial_rows = rows(
        jobs.compact_response_log(spark, awkward_dir, out_dir),
        "seq",
        "source_name",
        "run_date",
    )
    run_times = [awkward_tables.RUN_2, awkward_tables.RUN_2, awkward_tables.RUN_1]
    new_responses = [
        (seq, "ratings", "tt1", 200, None, "{}", run_at)
        for seq, run_at in enumerate(run_times)
    ]
    jobs.compact_response_log(
        spark, make_data(responses=new_responses), out_dir, days=[day]
    )
    compacted_df = load_partitions(spark, f"{out_dir}/compacted")
    unchanged_rows = [row for row in initial_rows if row[1:] != ("ratings", day)]
    assert rows(compacted_df, "seq", "source_name", "run_date") == [
        (0, "ratings", day),
        *unchanged_rows,
    ]
    assert (
        deduplicate_responses(compacted_df.drop("n_copies")).count()
        == compacted_df.count()
    )


def test_media_sync_is_idempotent(spark, awkward_dir, out_dir, stored):
    jobs.apply_media_sync(spark, awkward_dir, out_dir)
    catalogue = stored("drive_catalogue")
    assert catalogue.select("item_id").distinct().count() == catalogue.count()
    assert rows(stored("to_upload"), "file_path") == rows(
        catalogue.filter("origin = 'created'"), "origin_key"
    )
    jobs.apply_media_sync(spark, awkward_dir, out_dir)
    assert stored("to_upload").isEmpty() and rows(stored("drive_catalogue")) == rows(
        catalogue
    )


def test_created_item_is_replaced_by_remote_item_once_listed(spark, make_data, out_dir):
    files = [("/media/v/a.mp4",)]
    jobs.apply_media_sync(spark, make_data(local_files=files), out_dir)
    post_upload_dir = make_data(
        local_files=files, remote_items=[("real", "a.mp4", "video/mp4", False, None, 1)]
    )
    assert rows(
        jobs.apply_media_sync(spark, post_upload_dir, out_dir), "origin", "origin_key"
    ) == [("existing", "real")]


def test_recipe_conversion_writes_json_lines_and_quarantines_malformed_lines(
    spark, tmp_path, out_dir, stored
):
    (tmp_path / "r.txt").write_text(
        'recipe_id|recipe_name|ingredients2\n 1 | Stew | [{"title": "salt"}]\n\n2|Broken|[\n'
    )
    jobs.recipes_to_json(spark, "/nowhere", out_dir, text_dir=str(tmp_path / "r.txt"))
    assert read_json_lines(spark, f"{out_dir}/recipes_json") == [
        {
            "recipe_id": 1,
            "recipe_name": " Stew ",
            "ingredients2": [{"title": "salt", "quantity": None}],
        }
    ]
    assert rows(stored("bad_recipes"), "line_text") == [("2|Broken|[",)]


def test_id_map_contains_only_confirmed_links(spark, awkward_dir, out_dir, stored):
    jobs.title_id_crosswalk(spark, awkward_dir, out_dir)
    assert rows(stored("id_map")) == [("7", "tt1")]


def test_cli_passes_arguments_and_saves_result(
    spark, awkward_dir, out_dir, stored, monkeypatch
):
    monkeypatch.setattr("reelforge.__main__.build_session", lambda: spark)
    main(["related_titles", awkward_dir, "--out-dir", out_dir, "--set", "k=1"])
    assert set(rows(stored("results/related_titles"), "position")) == {(1,)}
    with pytest.raises(SystemExit):
        main(["related_titles", awkward_dir, "--set", "depth=1"])
