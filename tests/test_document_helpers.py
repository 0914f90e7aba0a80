"""Tests for the per-document helpers that run in Python workers. All test data is synthetic."""

import json

import pytest

from reelforge.functions import markup


def extract_tables(html):
    return markup.outline(html, True, None, None)[0]


@pytest.mark.parametrize(
    "html, grids",
    [
        ("<table><th>a<th>b<tr><td>1", [[["a", "b"], ["1", None]]]),
        ("<table></table>", [[]]),
        (
            "<table><caption>c<tr><th><b>a<th>b</tr><tr><td><p>1<td>2</div>3</table>",
            [[["a", "b"], ["1", "23"]]],
        ),
        (
            "<table><tr><th rowspan=9>a<th colspan='0'>b<tr><td colspan=x>1",
            [[["a", "b"], ["a", "1"]]],
        ),
        (
            "<table><tr><th>a<tr><td>x<table><tr><td>in</table>y</table>",
            [[["a"], ["xiny"]], [["in"]]],
        ),
        (
            '<table><tr><th title="a>b">1 < 2 &amp; 3<tr><td>cut<a href="',
            [[["1 < 2 & 3"], ["cut"]]],
        ),
    ],
)
def test_extracts_tables_from_malformed_html(html, grids):
    assert extract_tables(html) == grids


def test_missing_section_returns_none_and_empty_section_returns_empty_list():
    assert markup.outline(
        "<p>Date </p><!-- <h2>Totals</h2> -->", False, "Totals", "Date"
    ) == (None, None, None)
    assert markup.outline(
        "<h2>Totals</h2><i><b>Date</b></i>", False, "Totals", "Date"
    ) == (None, [], [])
    assert markup.outline("Date", False, None, "Date") == (None, None, None)


def test_each_nested_div_yields_a_key_value_pair():
    html = "<main><div><span>Date</span><span>1</span></div><div><div><span>a<span>b</span></span></div></div></main>"
    assert markup.outline(html, False, None, "Date")[2] == [
        ("Date", "1"),
        ("ab", "b"),
        ("ab", "b"),
    ]


def test_parses_deeply_nested_html():
    assert extract_tables("<b>" * 5000 + "<table><tr><td>deep") == [[["deep"]]]
