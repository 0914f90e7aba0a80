"""A small dataset of edge cases. All names, payloads and malformed text are synthetic."""

import json
from datetime import datetime

from tests.support import write_tables

N = "\\N"
FOLDER_MIME_TYPE = "application/vnd.google-apps.folder"

NAMES = [
    ("nm1", "Ada Vale", "1950", N, "actress", "tt1,tt2,tt1"),
    ("nm1", "Ada Vale", "1950", N, "actress", "tt1,tt2,tt1"),
    ("nm2", "Bo Reed", "c. 1950", "", "actor", "tt3,tt9"),
    ("nm2", "Bo Reed", "1951", None, "actor", "tt4,"),
    ("nm3", "Cy North", N, N, N, N),
    ("nm3", "Cy North", "", None, N, "zz"),
    ("nm4", ' "Di" Frost\\', "1960.0", "-3", "NA", "tt30, tt1"),
    ("nm5", "Bo Reed", "1970", N, "null", "tt4,tt5"),
    ("nm6", None, N, N, "#writer", "tt5,tt6"),
    ("nm7", "Émile 🎬", N, N, '"', "tt7"),
    ("nm8", "Ada Vale", N, N, N, ""),
]
TITLES = [
    ("tt1", "movie", "Salt", "Sel", "0", "2001", N, "94", "Drama,Drama,,Crime"),
    ("tt2", "movie", "Salt", "Salt", "0", "2002", N, "94.5", N),
    ("tt3", "movie", ' "Open *~ é & 🎬', "Ouvert", "1", "1999.0", N, "94 min", "Drama"),
    ("tt30", "tvSeries", "NA", N, "0", "2010", "2012", "45", "Comedy"),
    ("tt4", "Movie", "Ada's Day", "", "0", "2001", N, N, "Drama"),
    ("tt5", "movie", N, "Sel", "0", "0999", N, "1234567890", " Drama"),
    ("tt6", "movie", "not found", "Lost", "0", "2001", N, "80", "Crime"),
    ("tt7", N, "", None, None, None, None, "30", None),
    ("tt8", "movie", "ADA'S DAY!", "x", "0", "2003", N, "100", "Drama"),
    ("tt10", "movie", "A *~+ é%7E", "y", "0", "2001", N, "100", "Drama"),
    ("tt11", "movie", "Pepper", "z", "0", "2001", N, "100", "Drama"),
    ("tt12", "movie", None, "z", "0", "2001", N, "100", "Drama"),
]
ALIASES = [
    ("tt1", "1", "Sal", "ES", N, N, N, "0"),
    ("tt1", "1", "Sal", "ES", N, N, N, "0"),
    ("tt1", "10", ' \\"La Sal', "ES", N, "display", N, "0"),
    ("tt1", "9", "Salt", "ES", N, "display", N, "1"),
    ("tt1", "x", "Aaa", "NA", "null", N, '""', "0"),
    ("tt1", "11", "Sout ", "NA", N, "", " ", "0"),
    ("tt2", "1", "Sal", N, N, N, N, "0"),
    ("tt2", "2", "Sel", "FR", N, N, N, "0"),
    ("tt5", "1", "Nameless", "GB", N, N, N, "0"),
    ("tt9", "1", "Sal", "ES", N, N, N, "0"),
    ("tt8", "1", N, "ES", N, N, N, "0"),
]
EPISODES = [
    ("tt7", "tt30", "1", "1"),
    ("tt71", "tt30", "01", "4"),
    ("tt72", "tt30", "1", "4"),
    ("tt73", "tt30", "1", "0"),
    ("tt5", "tt30", N, N),
    ("tt74", "tt30", "1.0", N),
    ("tt75", N, "1", "1"),
    ("tt76", "tt99", "2", "999999999"),
]
CREDITS = [
    (title_id, str(i), person_id, "actor", N, '["Self"]')
    for title_id in ("tt1", "tt2", "tt3", "tt3", "tt99")
    for i, person_id in enumerate(
        ["nm1", "nm2", "nm1", "nm404", *(["nm5"] if title_id == "tt2" else [])]
    )
]
WANTED = [
    ("tt3", None),
    ("tt3", None),
    ("t.1", None),
    (None, "Ada Vale"),
    (None, "Cy North"),
    (None, None),
]


def _make_export_lines(file_suffix, *lines):
    return [
        (
            f"movie_ids_{file_suffix}",
            line if line is None or isinstance(line, str) else json.dumps(line),
        )
        for line in lines
    ]


def _make_export_entry(movie_id, title, **overrides):
    return {
        "id": movie_id,
        "original_title": title,
        "popularity": 1.5,
        "adult": False,
        "video": True,
        **overrides,
    }


EXPORT_LINES = [
    *_make_export_lines(
        "01_02_2021.json.gz",
        _make_export_entry(7, "Old name"),
        _make_export_entry(7, "Salt", popularity=3),
        _make_export_entry(8, "Salt", adult="no", popularity="high"),
        _make_export_entry(9, "salt"),
        _make_export_entry(10, "Pepper"),
        _make_export_entry(-4, "NA"),
        _make_export_entry(100, "NA"),
        _make_export_entry(99, "NA"),
        _make_export_entry(11, "Sel"),
        _make_export_entry(12, "Sal"),
        _make_export_entry(13, None),
        _make_export_entry(14, 1984),
        _make_export_entry(15, N),
        _make_export_entry(2**63 - 1, "Adas day"),
        _make_export_entry(2**63, "Salt"),
        _make_export_entry("16", "Salt"),
        _make_export_entry(17.0, "Salt"),
        _make_export_entry(None, "Salt"),
        '{"id": 18,\n "original_title": "Salt"} ',
        '{"id": 19} trailing',
        '{"id": 20}]',
        '[{"id": 21}]',
        '{"id": 22, "original_ti',
        "",
        None,
    ),
    *_make_export_lines(
        "12_31_2020.json.gz",
        _make_export_entry(7, "Salt"),
        _make_export_entry(9, "Salt"),
        _make_export_entry(13, None),
        _make_export_entry(30, "Gone"),
    ),
    *_make_export_lines("11_30_2020.json.gz", "broken"),
    *_make_export_lines(
        "10_31_2020.json.gz",
        _make_export_entry(7, "Salt"),
        _make_export_entry(31, "Long gone", popularity=None),
    ),
    *_make_export_lines("02_30_2021.json.gz", _make_export_entry(40, "Salt")),
    *_make_export_lines("03_01_2021.json.gz.tmp", _make_export_entry(41, "Salt")),
]

# RUN_1 falls in the daylight saving time gap of the test session's time zone.
RUN_1 = datetime(2021, 3, 14, 2, 30, 5)
RUN_2 = datetime(2021, 3, 15, 23, 59)
RUN_3 = datetime(2021, 1, 1, 0, 1)

TOTALS_HTML = """<section><h2> All Releases </h2>
  <div><span>Domestic (<span>40%</span>)</span><span><span>$400</span></span></div>
  <div class="rule"></div>
  <div><span>International</span><span>&ndash;</span></div>
  <div><span>3D run</span></div>
  <div><span>Worldwide</span><span>$1</span></div>
  <div><span>&nbsp;Worldwide</span><span>-$1,000&nbsp;</span></div>
  <div><span>Two\nlines</span><span>x</span></div>
</section>"""
FACTS_HTML = """<section>
  <div><span>Domestic Distributor</span><span>Acme  Films <a href=/co/>See full company information</a></span></div>
  <div><span>Earliest Release Date</span><span>May 1,\n   2001</span></div>
  <div><span>Budget</span><span>$5</span></div><div><span>Bud\nget</span><span>$1.50</span></div>
  <div><span>IMDbPro</span><span>ignored</span></div><div><span>Alone</span></div>
</section>"""
TABLES_HTML = """<!-- <table><tr><th>No</th></tr><tr><td>no</td></tr></table> -->
<table><tr><th>Area</th><th>Release Date</th><th>Gross</th></tr>
  <tr><td>North</td><td rowspan=2>May&nbsp; 1</td><td>$1,200</td><td>beyond</td></tr>
  <tr><td>South<td>–</table>
<TABLE><thead><tr><th>Release Group<th><th colspan="2">Worldwide<tbody>
  <tr><td>Original <b>Release</b><td>x<td>$1<td>$2<tr><td>Original Release<tr></TABLE>
<script>"<a href='/no'>"</script>"""
INDEX_HTML = """<ul><li><a href="https://files.example/title.basics.tsv.gz">a</a>
<li><A title='a > b' HREF='/delta/title.akas.tsv.gz'>b</A><li><a href=name.basics.tsv.gz>c</a>
<li><a href="/get/x.tsv.gz?a=1&amp;pack=gz"><a href="/NOTES.GZ"><a href=""><a name="end"><a href="/reader.tgz">
<li><a href="//mirror.example/old/title.basics.tsv.gz"><!-- <a href="/retired.tsv.gz"> --></ul>"""


def _make_rating_payload(imdb_id, *ratings, **overrides):
    entries = [{"Source": outlet, "Value": rating} for outlet, rating in ratings]
    return {
        "Title": f"Film {imdb_id}",
        "imdbID": imdb_id,
        "Year": "2001–",
        "imdbRating": "7.3",
        "Ratings": entries,
        **overrides,
    }


def _make_response(source, key, body, status=200, run=RUN_1, url=""):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (
        source,
        key,
        status,
        f"https://{source}.example/title/{key}/?x=1" if url == "" else url,
        text,
        run,
    )


def _make_search_payload(*hits, count=None):
    return {"resultCount": len(hits) if count is None else count, "results": list(hits)}


_OPEN, _RIPE = "Open Reel Index", "Ripe Frames"
RESPONSES = [
    _make_response("index", None, '<a href="/first/name.basics.tsv.gz">'),
    _make_response("index", None, INDEX_HTML),
    _make_response("index", None, None),
    _make_response("index", None, '<a href="/failed.tsv.gz">', 500),
    _make_response("ratings", "tt1", {"Response": "False", "Error": "No such title."}),
    _make_response("ratings", "tt1", json.dumps(_make_rating_payload("tt1")) + "}"),
    _make_response(
        "ratings",
        "tt1",
        _make_rating_payload(
            "tt1",
            *[
                (_OPEN, "6/10"),
                (_OPEN, "7.5/10"),
                (_OPEN, None),
                (None, "1%"),
                (_RIPE, "81%"),
                ("ripeframes", "B+"),
            ],
            BoxOffice="$404",
            Actors="Ada Vale, Bo Reed ,N/A,,Nobody,Ada Vale",
            Plot="A miner finds salt.",
            title="lower case",
        ),
    ),
    _make_response(
        "ratings",
        "tt2",
        _make_rating_payload(
            "tt2", (_OPEN, "1/0"), (_RIPE, "5%"), BoxOffice="$1.50", Actors="Bo Reed"
        ),
    ),
    _make_response("ratings", None, _make_rating_payload("tt3")),
    _make_response("ratings", "tt3", "[]"),
    _make_response("ratings", "tt3", None, None),
    _make_response(
        "ratings", "tt1", _make_rating_payload("tt1", imdbRating="8.0"), run=RUN_2
    ),
    _make_response("ratings", "tt3", _make_rating_payload("tt3")),
    _make_response(
        "ratings",
        "tt4",
        _make_rating_payload("tt4", BoxOffice="$" + "9" * 18),
        run=RUN_2,
    ),
    _make_response(
        "ratings",
        "tt404",
        '{"Title": "Unknown", "imdbID": "tt404", "Ratings": "N/A"}',
        run=RUN_2,
    ),
    _make_response("details", "7", None, 404),
    _make_response(
        "details",
        "7",
        {
            "id": 7,
            "imdb_id": "tt1",
            "title": "",
            "original_title": "Salt",
            "runtime": 94.0,
            "budget": 0,
            "revenue": "much",
            "vote_average": 7,
            "belongs_to_collection": {"id": 3, "name": "Spices"},
            "genres": [{"name": "Drama"}, {"id": 1}],
            "extra": 1,
        },
    ),
    _make_response(
        "details",
        "8",
        {
            "id": 8,
            "imdb_id": "tt1",
            "title": 5,
            "runtime": 94.5,
            "belongs_to_collection": None,
        },
    ),
    _make_response(
        "details",
        "9",
        {
            "imdb_id": "",
            "a.b": 1,
            "a": {"b": True, "c": {}},
            "d": {"e": [[1], None]},
            "d.e": "x",
        },
    ),
    _make_response("details", "07", {"id": 7, "imdb_id": "tt404", "original_title": N}),
    _make_response("search", "tt1", "<html>Busy</html>"),
    _make_response(
        "search",
        "tt1",
        _make_search_payload(
            {
                "trackId": 2**40,
                "trackName": "Salt",
                "trackPrice": 9,
                "releaseDate": "2002-01-01T00:00:00Z",
            },
            {"trackId": 2, "trackName": "salt", "trackPrice": 0.5, "Name": "clash"},
            {"trackId": 3, "trackName": "Salt", "releaseDate": "2000-01-01T00:00:00Z"},
            {"trackId": 4, "trackName": "Salt", "trackPrice": 1.5},
            {"trackId": 2.5, "trackPrice": "9"},
            {},
        ),
    ),
    _make_response(
        "search", "tt2", _make_search_payload({"trackName": "Salt"}, count=0)
    ),
    _make_response("search", "tt3", None, 404),
    _make_response("search", "tt3", None, 404),
    _make_response("search", "tt3", "", 404),
    _make_response("search", "tt4", _make_search_payload()),
    _make_response("search", "tt5", _make_search_payload({"trackId": 1})),
    _make_response("search", "tt6", "\n {} "),
    _make_response("boxoffice", "tt1", TOTALS_HTML + FACTS_HTML + TABLES_HTML),
    _make_response(
        "boxoffice",
        "tt2",
        TOTALS_HTML + FACTS_HTML + TABLES_HTML,
        url="https://boxoffice.example/title/tt20.html#tt2",
    ),
    _make_response(
        "boxoffice", "tt3", FACTS_HTML + TABLES_HTML.replace("Original", "Second")
    ),
    _make_response("boxoffice", "tt5", TOTALS_HTML, url=None),
    _make_response("boxoffice", "tt6", None),
    _make_response("boxoffice", "tt8", TOTALS_HTML, 503),
    _make_response("boxoffice", "tt12", '<table><tr><th>Area<tr><td>Cut <a href="/of'),
    _make_response("boxoffice", None, "", url="https://boxoffice.example?to=/tt1"),
    _make_response("other", "tt1", "{}"),
    _make_response("ratings", "tt5", _make_rating_payload("tt5")),
    _make_response(
        "ratings", "tt1", _make_rating_payload("tt1", imdbRating="1.0"), run=RUN_3
    ),
    _make_response(
        "ratings",
        "tt6",
        _make_rating_payload(
            "tt6", ("Late Outlet", "1/2"), BoxOffice="$0", totalSeasons=2
        ),
        run=RUN_2,
    ),
    _make_response(
        "details",
        "18",
        {
            "id": 18,
            "release": {"certificate": {"code": 12}},
            "extra": {"now": "nested"},
        },
        run=RUN_2,
    ),
    _make_response(
        "details",
        "-4",
        {"id": -4, "release": {"certificate": {"code": "R"}}, "genres": "none"},
        run=RUN_2,
    ),
    _make_response("details", "7", {"id": 7, "title": "Too late"}, run=RUN_3),
    _make_response("search", "tt3", None, None, RUN_2),
    _make_response("search", "tt1", None, 500, RUN_2),
    _make_response("boxoffice", "tt6", TOTALS_HTML + TABLES_HTML, run=RUN_2),
]


def _to_column_json(*records):
    columns = dict.fromkeys(column for record in records for column in record)
    return json.dumps(
        {
            column: {
                str(i): row[column] for i, row in enumerate(records) if column in row
            }
            for column in columns
        }
    )


SAVED_STORES = [
    (
        "ratings",
        _to_column_json(
            _make_rating_payload(
                "tt4",
                (_RIPE, "1%"),
                (_RIPE, "2%"),
                BoxOffice=7.0,
                Rating_RipeFrames="stale",
                Rating_Old="gone",
            ),
            _make_rating_payload("tt11", BoxOffice="-$1,000", Poster="see http"),
            {"imdbID": "tt10", "Title": None, "BoxOffice": 7.5},
        ),
    ),
    ("ratings", _to_column_json(_make_rating_payload("tt11", BoxOffice=100.0))),
    ("ratings", _to_column_json(_make_rating_payload("tt1"))[:-3]),
    ("ratings", '{"imdbID": {"0": "tt1"}, "Title": null}'),
    ("ratings", '{"imdbID": {"0": "tt1"}, "Title": ["x"]}'),
    ("ratings", '{"imdbID": {"0": "tt1"}} {}'),
    ("details", "{}"),
    ("details", '{"empty": {}}'),
    (
        "details",
        _to_column_json(
            {
                "id": 10.0,
                "title": "Pepper",
                "runtime": 95.0,
                "poster_path": "/p.jpg",
                "adult": True,
                "extra": "text",
            },
            {
                "id": None,
                "runtime": "95",
                "belongs_to_collection.name": "Spices",
                "release.certificate.code": 12,
            },
        ),
    ),
    (
        "details",
        _to_column_json(
            {"id": 10, "Title": "Clash", "popularity": 1},
            {"popularity": 1.5, "nothing": None},
        ),
    ),
    (
        "search",
        _to_column_json(
            {
                "tconst": "tt8",
                "name": "X",
                "trackName": "X",
                "trackPrice": 3,
                "captured": 1615689000000,
            },
            {
                "tconst": "tt11",
                "name": None,
                "trackName": "not found",
                "captured": "soon",
                "strongmatch": True,
            },
        ),
    ),
    (
        "boxoffice",
        _to_column_json(
            {
                "tconst": "tt11",
                "Release Group": "–",
                "Domestic": "$",
                "AllWorldwide": "$9",
                "captured": -1,
            },
            {
                "tconst": "tt99",
                "Rollout": "1–2",
                "Domestic": 5,
                "AllWorldwide": 1000.0,
                "Domestic Distributor": "",
            },
        ),
    ),
]

LOCAL_FILES = [
    "/data/old/title.basics.tsv.gz",
    "/data/Name.Basics.tsv.gz",
    "/data/movie_ids_03_13_2021.json.gz",
    "/data/movie_ids_03_15_2021.json.gz",
    "/data/movie_ids_02_30_2021.json.gz",
    "/data/old/movie_ids_03_14_2021.json.gz",
    "/media/a/movies/Ada's Day (2002)/Ada's Day.mp4",
    "/media/b/movies/Ada's Day (2005)/Adas Day.mp4",
    "/media/a/movies/salt (2002)/Salt.eng.SRT",
    "/media/a/movies/Salt (1) (2001)/.hidden",
    "/media/b/movies/... (2001)/'.hidden",
    "/media/b/movies/Salt (2001)/extras/It's new.mkv",
    "/media/a/movies/Salt (2001)/Its new.mkv",
    "/media/loose",
    "/mediathek/x.mp4",
]
REMOTE_ITEMS = [
    ("m0", "media", FOLDER_MIME_TYPE, True, None, 1),
    ("m2", "media", FOLDER_MIME_TYPE, False, None, 2),
    ("m1", "media", FOLDER_MIME_TYPE, False, "gone", 2),
    ("f1", "extras", FOLDER_MIME_TYPE, None, "m0", 3),
    ("v0", "Adas Day.mp4", "video/mp4", True, "f1", 4),
    ("v2", "Adas Day.mp4", "video/mp4", False, None, 5),
    ("v1", "Adas Day.mp4", "video/mp4", False, "m1", 6),
    ("v3", "Adas Day.mp4", "video/mp4", False, None, 7),
    ("v4", "Salt.eng.SRT", "video/srt", False, "v0", 8),
    ("c1", "loop", FOLDER_MIME_TYPE, False, "c2", 9),
    ("c2", "loop", FOLDER_MIME_TYPE, False, "c1", 10),
    ("c3", "", "video/", False, "c1", 11),
    ("c4", "self", FOLDER_MIME_TYPE, False, "c4", 12),
    *(
        (
            f"d{depth}",
            "",
            FOLDER_MIME_TYPE,
            False,
            f"d{depth - 1}" if depth else "m2",
            20 + depth,
        )
        for depth in range(9)
    ),
]
RECIPE_LINES = [
    "recipe_id|recipe_name|ingredients2",
    ' 1 | "Stew | [{"title": "Old"}]',
    '1|  100%0A Stew\t| [{"title": " Sea  SALT ", "quantity": "1"}, {"title": "sea salt"}, {"quantity": "2"}] ',
    '2||[{"title": "Sea salt", "quantity": "0"}, {"title": "ÉCLAIR"}, {"title": " "}, {}]',
    "3|Two\nlines|[]",
    '4|Object|{"title": "x"}',
    "5|Null element|[null]",
    "6|Number element|[1]",
    "7|Trailing|[] []",
    "8|Quotes|[{'title': 'x'}]",
    "9|Too|many|[]",
    "-1|Bad id|[]",
    "  ",
    None,
]


def _add_sequence_numbers(records):
    return [(10 * i + 5, *record) for i, record in enumerate(records)]


def write_edge_case_tables(data_dir):
    return write_tables(
        data_dir,
        name_basics=NAMES,
        title_basics=TITLES,
        title_akas=ALIASES,
        title_episode=EPISODES,
        title_principals=CREDITS,
        wanted=WANTED,
        export_lines=_add_sequence_numbers(EXPORT_LINES)[::-1],
        responses=_add_sequence_numbers(RESPONSES)[::-1],
        saved_stores=[
            (f"stores/{i}.json", *store) for i, store in enumerate(SAVED_STORES)
        ],
        local_files=[(path, None, RUN_1) for path in LOCAL_FILES],
        remote_items=REMOTE_ITEMS,
        recipe_lines=_add_sequence_numbers([(line,) for line in RECIPE_LINES]),
    )
