"""Probabilistic record linkage of details payloads to titles, blocked by name (Fellegi and Sunter, 1969).

Each comparison field of a payload-title pair has an agreement level, weighted by the log ratio of
its frequency among matches and non-matches. A payload is linked to the title with the highest total
weight, provided the match probability is at least 0.5. Payloads are never joined to every title
with the same name: training counts pairs by value, and linking looks up the best title in an index.
"""

import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.numbers import parse_digits
from reelforge.functions.text import split_comma_list
from reelforge.functions.variants import get_variant_field, get_variant_text
from reelforge.operators.columns import evaluate_once
from reelforge.operators.joins import salted_join
from reelforge.operators.learning import FOLDS, with_fold
from reelforge.plans.responses.screening import get_first_valid_responses
from reelforge.session import run_concurrently
from reelforge.sources.scratch import materialise, materialise_if_large
from reelforge.sources.tables import FILM_TITLE_TYPE, read_table

DIFFERS, UNKNOWN, NEAR, EQUAL = LEVELS = range(4)

# Maximum absolute difference that counts as NEAR for each numeric field. Genres are compared by hash.
TOLERANCES = {"year": 1, "minutes": 2, "genres": 0}
COMPARISON_FIELDS = (*TOLERANCES, "is_film")


def _build_match_features(year: Column, minutes: Column, genres: Column) -> Column:
    def parse_leading_int(text: Column) -> Column:
        return parse_digits(F.regexp_extract(text, r"\A[0-9]{1,9}", 0))

    genre_hash = F.when(
        F.size(genres) > 0,
        F.hash(F.array_sort(F.array_distinct(genres))).cast("bigint"),
    )
    known_minutes = F.nullif(parse_leading_int(minutes), F.lit(0))
    return F.struct(
        parse_leading_int(year).alias("year"),
        known_minutes.alias("minutes"),
        genre_hash.alias("genres"),
    )


def _agreement_level(field: str) -> Column:
    diff = F.abs(F.col(f"claimed.{field}") - F.col(f"listed.{field}"))
    return (
        F.when(diff.isNull(), UNKNOWN)
        .when(diff == 0, EQUAL)
        .when(diff <= TOLERANCES[field], NEAR)
        .otherwise(DIFFERS)
    )


def _generate_candidate_pairs(payloads: DataFrame, titles: DataFrame) -> DataFrame:
    """Generate a small set of candidate titles per payload that is guaranteed to include its best match.

    Titles are indexed by every combination of their values and wildcards. A payload probes every
    compatible key and takes one title from each. Its best match has a key with wildcards exactly
    where the two differ, and any title under that key scores at least as well, since weights are
    non-decreasing in agreement level. A title with a unique name is looked up by the all-wildcard
    key only.
    """
    index_entries, probes = titles, payloads
    for field, tolerance in TOLERANCES.items():
        near_values = f"transform(sequence(-{tolerance}, {tolerance}), gap -> string(claimed.{field} + gap))"
        index_entries = index_entries.selectExpr(
            "*",
            f"explode(array('any', coalesce(string(listed.{field}), 'none'))) AS {field}",
        )
        probe_values = f"IF(n_candidates = 1, array('any'), array('any', 'none') || array_compact({near_values}))"
        probes = probes.selectExpr("*", f"explode({probe_values}) AS {field}")
    join_keys = ["name", *TOLERANCES]
    title_index = index_entries.groupBy(*join_keys).agg(
        F.expr("min(struct(-is_film, tconst, is_film, listed)) AS first")
    )
    candidates = salted_join(probes, materialise(title_index), join_keys, exploded=True)
    return candidates.select(
        *payloads.columns, "first.tconst", "first.is_film", "first.listed"
    ).distinct()


def _agreement_levels() -> list[Column]:
    return [
        *(_agreement_level(field).alias(field) for field in TOLERANCES),
        F.col("is_film"),
    ]


def _count_agreements(payloads: DataFrame, titles: DataFrame) -> DataFrame:
    """Count same-name payload-title pairs at each level except ``DIFFERS``, as ``(fold, field, level, n)``."""
    index_exprs = ["'is_film', string(is_film)"]
    probe_exprs = ["'is_film', '1', 1"]
    for field, tolerance in TOLERANCES.items():
        index_exprs += [
            f"'{field}', 'any'",
            f"'{field}', coalesce(string(listed.{field}), 'none')",
        ]
        probe_exprs.append(
            f"'{field}', IF(claimed.{field} IS NULL, 'any', 'none'), {UNKNOWN}"
        )
        offsets = range(-tolerance, tolerance + 1)
        probe_exprs += [
            f"'{field}', string(claimed.{field} + {offset}), {NEAR if offset else EQUAL}"
            for offset in offsets
        ]
    index_entries = titles.selectExpr(
        "name", f"stack({len(index_exprs)}, {', '.join(index_exprs)}) AS (field, value)"
    )
    probes = payloads.selectExpr(
        "fold",
        "name",
        f"stack({len(probe_exprs)}, {', '.join(probe_exprs)}) AS (field, value, level)",
    )
    joined = salted_join(
        probes,
        index_entries.groupBy(*index_entries.columns).count(),
        index_entries.columns,
        exploded=True,
    )
    return joined.groupBy("fold", "field", "level").agg(F.sum("count").alias("n"))


def _estimate_match_weights(
    n_pairs: int, agreements: list[Row], matches: list[Row]
) -> tuple[float, dict[str, list[float]]]:
    """Estimate the prior log odds of a match and each level's weight from counts of all pairs and true matches."""
    pair_counts = Counter({(field, DIFFERS): n_pairs for field in COMPARISON_FIELDS})
    match_counts = Counter()
    for _, field, level, n in agreements:
        pair_counts[field, level] += n
        pair_counts[field, DIFFERS] -= n
    for pattern in matches:
        match_counts.update(
            {(field, pattern[field]): pattern["count"] for field in COMPARISON_FIELDS}
        )
    n_matches = sum(pattern["count"] for pattern in matches)

    def compute_weight(*key: object) -> float:
        m_prob = (match_counts[key] + 0.5) / (n_matches + 2)
        u_prob = (pair_counts[key] - match_counts[key] + 0.5) / (
            n_pairs - n_matches + 2
        )
        return math.log(m_prob / u_prob)

    monotonic_weights = {
        field: list(accumulate((compute_weight(field, level) for level in LEVELS), max))
        for field in COMPARISON_FIELDS
    }
    return math.log((n_matches + 1) / (n_pairs - n_matches + 1)), monotonic_weights


def _match_log_odds(labelled: DataFrame, titles: DataFrame) -> Column:
    """Return a pair's match log odds using out-of-fold weights. Only aggregate counts are collected to the driver."""
    true_pairs = salted_join(
        labelled, titles.withColumnRenamed("tconst", "label"), ["label", "name"]
    )
    counts = run_concurrently(
        titles.sparkSession,
        labelled.groupBy("fold").sum("n_candidates").collect,
        _count_agreements(labelled, titles).collect,
        true_pairs.groupBy("fold", *_agreement_levels()).count().collect,
    )
    when_clauses = []
    for fold in range(FOLDS):
        fold_sizes, agreements, matches = (
            [row for row in rows if row["fold"] != fold] for rows in counts
        )
        prior, weights = _estimate_match_weights(
            sum(n for _, n in fold_sizes), agreements, matches
        )
        terms = (
            f"array({', '.join(f'{weight!r}D' for weight in weights[field])})[{field}]"
            for field in COMPARISON_FIELDS
        )
        when_clauses.append(f"WHEN {fold} THEN {prior!r}D + {' + '.join(terms)}")
    return F.expr(f"CASE fold {' '.join(when_clauses)} END")


def link_payloads(payloads: DataFrame, titles: DataFrame) -> DataFrame:
    """Link payloads ``(details_key, name, label, claimed)`` to titles ``(tconst, name, is_film, listed)``."""
    payloads = materialise_if_large(payloads)
    titles = materialise(
        salted_join(titles, payloads.select("name").distinct(), "name", "left_semi")
    )
    candidate_counts = titles.groupBy("name").agg(F.count("*").alias("n_candidates"))
    payloads = materialise(
        with_fold(salted_join(payloads, candidate_counts, "name"), "details_key")
    )
    pairs = _generate_candidate_pairs(payloads, titles).select(
        "details_key", "fold", "tconst", *_agreement_levels()
    )
    log_odds = _match_log_odds(payloads.filter("label IS NOT NULL"), titles)
    likely_matches = evaluate_once(pairs, "log_odds", log_odds).filter("log_odds >= 0")
    best_matches = likely_matches.groupBy("details_key").agg(
        F.expr("min(struct(-log_odds, tconst)).tconst AS predicted_tconst")
    )
    ground_truth = titles.selectExpr("tconst AS label", "name", "tconst AS true_tconst")
    joined = salted_join(payloads, ground_truth, ["label", "name"], "left").join(
        best_matches, "details_key", "left"
    )
    return joined.selectExpr(
        "details_key",
        "n_candidates",
        "label IS NOT NULL AS labelled",
        "true_tconst",
        "predicted_tconst",
    )


def learn_title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each details payload's matching title, if any, so payloads without a title key can be linked."""
    genres = get_variant_field(
        "payload", "genres", as_type="array<struct<name: string>>"
    )["name"]
    payloads = get_first_valid_responses(
        read_table(spark, data_dir, "responses"),
        "details",
        "details_key",
        name=get_variant_text("payload", "original_title"),
        label=F.nullif(get_variant_text("payload", "imdb_id"), F.lit("")),
        claimed=_build_match_features(
            get_variant_text("payload", "release_date"),
            get_variant_text("payload", "runtime"),
            genres,
        ),
    )
    titles = read_table(spark, data_dir, "title_basics").select(
        "tconst",
        F.col("primary_title").alias("name"),
        F.col("title_type").eqNullSafe(FILM_TITLE_TYPE).cast("int").alias("is_film"),
        _build_match_features(
            F.col("start_year"), F.col("runtime_minutes"), split_comma_list("genres")
        ).alias("listed"),
    )
    return link_payloads(payloads, titles)
