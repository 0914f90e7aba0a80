"""Approximate, sampling, fuzzy matching and ML jobs stay within their error bounds."""

import math
import re
import statistics
from collections import defaultdict

import pytest

from reelforge.definitions import build_sql_definition
from reelforge.jobs import JOBS
from tests.support import connect_duckdb, rows


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_query(data_dir, sql):
    """Run a DuckDB query and return its rows, resolving each ``{name}`` to the SQL definition of that name."""
    db = connect_duckdb(data_dir)
    placeholder = re.compile(r"\{([a-z_]+)\}")
    for name in placeholder.findall(sql):
        db.execute(f"CREATE TABLE {name} AS {build_sql_definition(name)}")
    return db.sql(placeholder.sub(r"\1", sql)).fetchall()


def get_accepted_fields(data_dir, source, *fields):
    select_list = ", ".join(f"doc ->> '{field}'" for field in fields)
    accepted_filter = f"source_name = '{source}' AND outcome = 'accepted'"
    sql = f"SELECT request_key, {select_list} FROM {{judged_responses}} WHERE {accepted_filter}"
    return {key: values for key, *values in run_query(data_dir, sql)}


def parse_dollars(text):
    cleaned = re.sub("[$,-]", "", text or "")
    return int(cleaned) if re.fullmatch("[0-9]{1,18}", cleaned) else None


def relative_rmse(pairs):
    """Return the RMSE of ``(actual, predicted)`` pairs relative to a baseline that always predicts the mean."""
    rmse = math.sqrt(
        statistics.fmean((actual - predicted) ** 2 for actual, predicted in pairs)
    )
    return rmse / statistics.pstdev(actual for actual, _ in pairs)


def test_cardinalities_are_within_five_percent(spark, data_dir):
    exact = run_query(
        data_dir,
        "SELECT table_name, column_name, count(*), count(*) - count(cell), count(DISTINCT cell) "
        "FROM {dump_cells} GROUP BY ALL ORDER BY ALL",
    )
    estimated = rows(JOBS["approx_column_cardinality"](spark, data_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert all(
        abs(actual[4] - expected[4]) <= max(2, 0.05 * expected[4])
        for actual, expected in zip(estimated, exact)
    )


def test_gross_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    grosses = defaultdict(list)
    for year, gross in get_accepted_fields(
        data_dir, "ratings", "Year", "BoxOffice"
    ).values():
        if re.match("[0-9]{4}", year or "") and parse_dollars(gross) is not None:
            grosses[int(year[:3]) * 10].append(parse_dollars(gross))
    result = rows(JOBS["approx_gross_quantiles"](spark, data_dir))
    assert [row[:2] for row in result] == [
        (decade, pct) for decade in sorted(grosses) for pct in (10, 25, 50, 75, 90, 99)
    ]
    for decade, pct, n_titles, gross in result:
        assert n_titles == len(grosses[decade]) and gross in grosses[decade]
        assert (
            100 * sum(other < gross for other in grosses[decade])
            <= (pct + 1) * n_titles
        )
        assert (
            100 * sum(other <= gross for other in grosses[decade])
            >= (pct - 1) * n_titles
        )


def test_hot_keys_have_no_false_negatives_and_bounded_count_error(spark, data_dir):
    result = rows(JOBS["approx_hot_keys"](spark, data_dir))
    for name in (
        "title_principals.nconst",
        "title_episode.parent_tconst",
        "title_akas.title_id",
        "responses.request_key",
    ):
        table, column = name.split(".")
        counts = dict(
            run_query(
                data_dir,
                f"SELECT {column}, count(*) FROM {table} WHERE {column} NOT IN ('\\N', '') GROUP BY 1",
            )
        )
        total = sum(counts.values())
        reported = {
            key: (n_values, estimate)
            for column_name, key, n_values, estimate in result
            if column_name == name
        }
        assert {key for key in counts if counts[key] >= total / 100} <= set(reported)
        for key, (n_values, estimate) in reported.items():
            assert (
                n_values == total
                and counts[key] >= total / 200
                and abs(estimate - counts[key]) <= total / 200
            )


def test_sample_ignores_row_order_and_is_evenly_distributed(spark, make_data):
    titles = [(f"tt{i:04d}", "movie") for i in range(2000)]
    sample = rows(JOBS["sample_catalogue"](spark, make_data(title_basics=titles)))
    assert sample == rows(
        JOBS["sample_catalogue"](spark, make_data(title_basics=titles[::-1]))
    )
    assert 0.4 < statistics.fmean(row[0] < "tt1000" for row in sample) < 0.6


def extract_trigrams(name):
    normalised = "".join(
        ch.lower() if ch.isascii() else ch
        for ch in name
        if ch.isalnum() or not ch.isascii()
    )
    return {normalised[i : i + 3] for i in range(len(normalised) - 2)}


def test_rating_predictions_cover_every_title_and_beat_mean_baseline(spark, data_dir):
    fetched = get_accepted_fields(data_dir, "ratings", "imdbRating")
    ratings = {
        key: float(text)
        for key, (text,) in fetched.items()
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text or "")
    }
    result = rows(JOBS["predict_title_rating"](spark, data_dir))
    titles = run_query(data_dir, "SELECT tconst FROM title_basics ORDER BY 1")
    assert [row[:2] for row in result] == [(key, ratings.get(key)) for (key,) in titles]
    assert all(1 <= row[2] <= 10 for row in result)
    rating_pairs = [row[1:] for row in result if row[1] is not None]
    assert len(rating_pairs) < 300 or relative_rmse(rating_pairs) <= 0.9


def test_gross_predictions_cover_every_fetched_film_and_beat_mean_baseline(
    spark, data_dir
):
    fetched = get_accepted_fields(data_dir, "ratings", "BoxOffice")
    films = run_query(
        data_dir,
        "SELECT tconst FROM title_basics WHERE title_type = 'movie' ORDER BY 1",
    )
    result = rows(JOBS["impute_domestic_gross"](spark, data_dir))
    assert [row[:2] for row in result] == [
        (key, parse_dollars(*fetched[key]) or None)
        for (key,) in films
        if key in fetched
    ]
    assert all(0 < row[2] < math.inf for row in result)
    log_pairs = [
        (math.log(gross), math.log(predicted))
        for _, gross, predicted in result
        if gross
    ]
    assert len(log_pairs) < 200 or relative_rmse(log_pairs) <= 0.9


def test_recommendations_are_ranked_catalogue_titles_not_in_wanted_list(
    spark, data_dir
):
    eligible = {
        key
        for (key,) in run_query(
            data_dir, "SELECT tconst FROM title_basics ANTI JOIN wanted USING (tconst)"
        )
    }
    positions, keys, scores = zip(
        *rows(
            JOBS["recommend_wanted_titles"](spark, data_dir),
            "position",
            "tconst",
            "score",
        )
    )
    assert positions == tuple(range(1, len(set(keys)) + 1)) and set(keys) <= eligible
    assert list(scores) == sorted(scores, reverse=True) and scores[-1] > 0
