"""Table-driven tests for column expressions."""

from datetime import date, datetime
from urllib.parse import quote_plus

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelforge.functions import anchors, dates, numbers, paths, text, variants
from tests.support import frame


def apply(spark, function, values, dtype="string"):
    df = frame(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


TEXT_CASES = {
    numbers.dollars: {
        "$1,000": 1000,
        "$": None,
        "N/A": None,
        "$1.50": None,
        "-$5": 5,
        "5\n": None,
        "9" * 19: None,
    },
    numbers.four_digit_year: {
        "1999": 1999,
        "0001": 1,
        "1999.0": None,
        " 1999": None,
        "١٩٩٩": None,
    },
    numbers.mark_score: {
        "81%": 81,
        "2.5/5": 50,
        "11/10": 110,
        "1/0": None,
        "B+": None,
        ".5%": None,
        "1/2/3": None,
    },
    text.label_key: {
        "Domestic (40%)": "AllDomestic",
        "3D run": "All3D run",
        "Two\nlines": "AllTwo\nlines",
        "": "All",
    },
    text.clean_text: {"\xa0 May 1,\n   2001 ": "May 1, 2001", "a\t\tb": "a\t\tb"},
    text.squeeze_space: {"\xa0a \n\tb ": "a b"},
    text.match_form: {"Ada's DAY: É 2!": "adasdayÉ2", "...": ""},
    text.trigrams: {"ababa": ["aba", "bab"], "a🎬bc": ["a🎬b", "🎬bc"], "ab": []},
    paths.dataset_name: {
        "https://x.example/delta/title.akas.tsv.gz?p=gz": "title.akas",
        "/tools/reader.tgz": "reader",
    },
    paths.landed_stem: {
        "http://x/title/tt1/": "tt1",
        "/tt1.html#a": "tt1",
        "http://x": None,
        "http://x/a b/%41": "%41",
    },
    dates.export_date: {
        "movie_ids_02_29_2020.json.gz": date(2020, 2, 29),
        "movie_ids_02_29_2021.json.gz": None,
        "movie_ids_01_01_0000.json.gz": None,
        "movie_ids_02_28_2021.json.gz\n": None,
    },
    anchors.decode_entities: {
        "?a=1&amp;b=2&amp;amp;": "?a=1&b=2&amp;",
        "?a&copy=1&region=2&": "?a&copy=1&region=2&",
        "&#39;&#x1F3AC;&apos;&#0;&nothing;&#;": "'🎬'�&nothing;&#;",
    },
    anchors.raw_hrefs: {
        """<A data-href=no title='href=no >' HREF = "a" href=b>""": ["a"],
        "<a\nhref=/c/><a href><a hreflang=en>": ["/c/", ""],
        """<p title="<a href=no>"><abbr href=no><style><a href=no></STYLE><!-- <a href=no>""": [],
        '<a href="' + "x" * 100_000 + '">': ["x" * 100_000],
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = {**TEXT_CASES[function], None: None}
    assert apply(spark, function, cases) == list(cases.values())


JSON_DOCUMENTS = [
    "7",
    "7.0",
    "1e2",
    "7.5",
    '"7"',
    '"$7"',
    "true",
    "null",
    "[7]",
    str(2**63),
]
JSON_CASES = {
    variants.string_value: {'"7"': "7", '"$7"': "$7"},
    variants.boolean_value: {"true": True},
    variants.integer_value: {"7": 7},
    variants.whole_value: {"7": 7, "7.0": 7, "1e2": 100},
    variants.number_value: {
        "7": 7,
        "7.0": 7,
        "1e2": 100,
        "7.5": 7.5,
        str(2**63): 2.0**63,
    },
    variants.money_value: {"7": 7, "7.0": 7, "1e2": 100, '"7"': 7, '"$7"': 7},
}


@pytest.mark.parametrize("function", JSON_CASES, ids=lambda function: function.__name__)
def test_variant_accessors_return_null_on_type_mismatch(spark, function):
    result = apply(spark, lambda col: function(F.parse_json(col)), JSON_DOCUMENTS)
    assert result == [JSON_CASES[function].get(document) for document in JSON_DOCUMENTS]


@settings(max_examples=5, deadline=None, database=None, phases=[Phase.generate])
@given(st.lists(st.text(), min_size=30))
def test_form_encoding_matches_quote_plus(spark, terms):
    terms = [*terms, "a b*~+%7E"]
    assert apply(spark, paths.form_encode, terms) == [
        quote_plus(term) for term in terms
    ]


def test_timestamps_are_independent_of_session_time_zone(spark):
    dst_gap_timestamp = "2021-03-14 02:30:00"
    hours = apply(
        spark,
        lambda col: dates.truncate_to_hour(col.cast("timestamp_ntz")),
        [dst_gap_timestamp],
    )
    assert hours == [datetime(2021, 3, 14, 2)]
    assert apply(spark, dates.from_epoch_ms, [1615689000000, 2**62], "bigint") == [
        datetime(2021, 3, 14, 2, 30),
        None,
    ]


def test_latest_export_filename_uses_previous_day(spark):
    filenames = apply(
        spark,
        lambda col: dates.latest_export_filename(col.cast("date")),
        ["2020-03-01"],
    )
    assert filenames == ["movie_ids_02_29_2020.json.gz"]
