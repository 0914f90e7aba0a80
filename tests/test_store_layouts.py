"""Tests that store layout is independent of payload width, nesting depth and ingestion mode, using synthetic data."""

import json
import time
from datetime import datetime

import pytest

from reelforge import jobs
from reelforge.functions.markup import outline
from reelforge.operators.documents import MAX_TYPED_DEPTH
from reelforge.sources import stores, versions
from reelforge.sources.stores import append_store, load_store
from tests.support import frame, rows

RUN_TIMESTAMP = datetime(2021, 1, 1)
SCHEMA_DRIFT_PAYLOADS = [
    {
        "popularity": None,
        "genres": [],
        "adult": None,
        "owner": None,
        "shape": 1,
        "tags": [{"a": 1}],
        "n": 1,
        "x": 1,
    },
    {
        "popularity": 1.5,
        "genres": [{"id": 1}],
        "adult": True,
        "owner": {"id": 2},
        "shape": {"x": 1},
        "n": 2.0,
        "X": 2,
    },
    {
        "popularity": 2,
        "genres": [{"a": None, "name": "x"}],
        "owner": {},
        "tags": [{"a": "one"}],
        "never": None,
    },
]


def build_catalogue_tables(source, payloads):
    """Build input tables where the n-th payload is the response body for the n-th request key of ``source``."""
    indices = range(len(payloads))
    export_lines = [
        json.dumps({"id": i, "original_title": f"Film {i}"}) for i in indices
    ]
    bodies = [
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    ]
    keys = [str(i) if source == "details" else f"tt{i}" for i in indices]
    return {
        "title_basics": [(f"tt{i}", "movie", f"Film {i}") for i in indices],
        "export_lines": [
            (i, "movie_ids_01_01_2021.json.gz", export_lines[i]) for i in indices
        ],
        "responses": [
            (i, source, keys[i], 200, None, bodies[i], RUN_TIMESTAMP) for i in indices
        ],
    }


def collect_schema_and_rows(store_df):
    return dict(store_df.dtypes), sorted(
        store_df.toArrow().to_pylist(), key=lambda row: row["seq"]
    )


@pytest.mark.parametrize("source", ["details", "search"])
def test_batch_incremental_and_streaming_runs_produce_identical_stores(
    spark, make_data, tmp_path, source
):
    payloads = (
        SCHEMA_DRIFT_PAYLOADS
        if source == "details"
        else [{"resultCount": 1, "results": [hit]} for hit in SCHEMA_DRIFT_PAYLOADS]
    )
    for n in (1, 2, 3):
        data_dir = make_data(**build_catalogue_tables(source, payloads[:n]))
        jobs.JOBS[f"enrich_{source}"](spark, data_dir, f"{tmp_path}/several")
    jobs.JOBS[f"enrich_{source}"](spark, data_dir, f"{tmp_path}/one")
    jobs.JOBS[f"stream_enrich_{source}"](spark, data_dir, f"{tmp_path}/stream")
    paths = (
        f"{tmp_path}/{mode}/stores/{source}" for mode in ("one", "several", "stream")
    )
    batch_result, *other_results = (
        collect_schema_and_rows(load_store(spark, path)) for path in paths
    )
    assert other_results == [batch_result, batch_result]
    column_types = [
        batch_result[0][name] for name in ("popularity", "adult", "owner.id", "tags")
    ]
    assert column_types == ["double", "boolean", "bigint", "array<struct<a:string>>"]


def test_wide_payload_preserves_columns_of_other_rows(spark, make_data, out_dir):
    wide_payload = {f"m{i}": i for i in range(501)}
    store_json = json.dumps(
        {name: {"0": value} for name, value in {**wide_payload, "id": 9}.items()}
    )
    tables = build_catalogue_tables(
        "details", [{"popularity": 1.5, "a": {"b": 1}}, wide_payload]
    )
    data_dir = make_data(**tables, saved_stores=[("old.json", "details", store_json)])
    for job in (
        jobs.merge_details_store,
        jobs.enrich_details,
        jobs.migrate_saved_stores,
    ):
        job(spark, data_dir, out_dir)
    for subdir in ("stores", "merged"):
        store_df = load_store(spark, f"{out_dir}/{subdir}/details")
        assert rows(store_df, "popularity", "`a.b`", "m500") == [
            (None, None, 500),
            (None, None, 500),
            (1.5, 1, None),
        ]
    assert set(wide_payload) <= set(
        load_store(spark, f"{out_dir}/migrated/details").columns
    )


def test_ratings_pivot_to_one_column_per_outlet(spark, make_data, out_dir):
    ratings = [{"Source": f"Outlet {i}", "Value": str(i)} for i in range(520)]
    data_dir = make_data(
        **build_catalogue_tables(
            "ratings", [{"Title": "", "imdbID": "", "Ratings": ratings}]
        )
    )
    jobs.enrich_ratings(spark, data_dir, out_dir)
    row = load_store(spark, f"{out_dir}/stores/ratings").first()
    assert [row[f"Rating_Outlet{i}"] for i in range(520)] == list(map(str, range(520)))


def test_box_office_enrichment_parses_amounts_and_converts_dashes_to_null(
    spark, make_data, out_dir
):
    html = "<table><tr><th>Opening<th>Markets<tr><td>$1,200<td>\N{EN DASH}</table>"
    responses = [
        (
            1,
            "boxoffice",
            "tt1",
            200,
            "https://boxoffice.example/title/tt1",
            html,
            RUN_TIMESTAMP,
        )
    ]
    jobs.enrich_box_office(
        spark, make_data(title_basics=[("tt1", "movie")], responses=responses), out_dir
    )
    row = load_store(spark, f"{out_dir}/stores/boxoffice").filter("row_no = 1").first()
    assert row.amounts == {"Opening": 1200} and row.cells["Markets"] is None


def test_deeply_nested_payloads_are_parsed_or_flagged_and_injected_sentinel_is_rejected(
    spark, make_data, out_dir
):
    nested_json = '{"a":' * 20_000 + '"]}"' + "}" * 20_000
    bodies = [
        nested_json,
        nested_json[:-1],
        '{"a":' * 1000 + "1" + "}" * 1000,
        '{"id":1},"end of document":null}} junk',
    ]
    data_dir = make_data(**build_catalogue_tables("details", bodies))
    outcomes = rows(jobs.classify_responses(spark, data_dir), "seq", "outcome")
    assert outcomes == list(
        enumerate(["too_deep", "malformed", "accepted", "malformed"])
    )
    leaves = rows(
        jobs.flatten_details_payloads(spark, data_dir).selectExpr(
            "seq", "length(field_path)", "text_value"
        )
    )
    assert leaves == [(0, 39_999, "]}"), (2, 1999, None)]
    jobs.enrich_details(spark, data_dir, out_dir)
    assert rows(load_store(spark, f"{out_dir}/stores/details"), "a") == [
        ('{"a":' * 999 + "1" + "}" * 999,)
    ]


def test_fields_at_max_typed_depth_become_typed_columns(spark, make_data, out_dir):
    objects = '{"a":' * MAX_TYPED_DEPTH + "1" + "}" * MAX_TYPED_DEPTH
    arrays = "[" * MAX_TYPED_DEPTH + "2" + "]" * MAX_TYPED_DEPTH
    jobs.enrich_details(
        spark,
        make_data(
            **build_catalogue_tables("details", [f'{{"a": {objects}, "b": {arrays}}}'])
        ),
        out_dir,
    )
    row = load_store(spark, f"{out_dir}/stores/details").first()
    assert row["a" + ".a" * MAX_TYPED_DEPTH] == 1 and row.b == json.loads(arrays)


def test_colspan_and_rowspan_are_clamped_to_table_bounds():
    wide_html = f"<table><tr>{'<th>h' * 1200}<tr><td colspan=99999999999>x</table>"
    tall_html = f"<table><tr><th>h<tr><td rowspan=1000000>y{'<tr>' * 70_000}</table>"
    (wide_grid, tall_grid), *_ = outline(wide_html + tall_html, True, None, None)
    assert wide_grid[1] == ["x"] * 1200 and tall_grid[1:] == [["y"]] * 70_001


def test_large_store_file_with_duplicate_row_label_migrates_within_time_limit(
    spark, make_data
):
    cells = ", ".join(f'"{i}": {i}' for i in range(100_000))
    data_dir = make_data(
        saved_stores=[("long.json", "details", f'{{"id": {{{cells}, "7": -7}}}}')]
    )
    start_time = time.monotonic()
    migrated_df = jobs.migrate_saved_stores(spark, data_dir)
    assert migrated_df.count() == 100_000 and rows(
        migrated_df.filter("row_label = '7'"), "record_key"
    ) == [("-7",)]
    assert time.monotonic() - start_time < 90


def test_appends_are_compacted_and_late_replays_add_no_duplicates(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(stores, "COMPACT_AT_VERSIONS", 4)
    for batch_id in [*range(20), 3, 19]:
        assert rows(
            append_store(
                frame(spark, [(batch_id,)], "n int"), out_dir, f"batch-{batch_id}"
            )
        ) == [(batch_id,)]
    latest_version = versions.get_latest_version(spark, out_dir)
    append_store(frame(spark, [], "n int"), out_dir, "empty")
    assert versions.get_latest_version(spark, out_dir) == latest_version
    opened_paths, read_note = [], versions.read_note
    monkeypatch.setattr(
        versions,
        "read_note",
        lambda spark, path: opened_paths.append(path) or read_note(spark, path),
    )
    assert (
        rows(load_store(spark, out_dir)) == [(n,) for n in range(20)]
        and len(opened_paths) <= 4
    )
