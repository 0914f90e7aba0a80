"""Quality rules in built-in expressions only: counts of repetition, and a hashed n-gram likelihood ratio.

Tokens and token pairs are hashed into a fixed number of buckets (as in Xie et al., 2023). Trusted
text and the raw corpus each give a multinomial over the buckets, and a document's *log ratio* is
the mean, over its n-grams, of how much likelier they are in trusted text. No text is shuffled.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.pairs import bind_once

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_POSITION_BITS = 31

# Tokens keep their case, and punctuation is a token too, since both give junk away.
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"

# Weights are whole millionths of a nat, so that their sums are exact on any machine.
_UNITS_PER_NAT = 10**6


def _array_sum(numbers: Column, term: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        numbers, F.lit(0).cast("long"), lambda total, number: total + term(number)
    )


def _hash_ngrams(text: Column, n_buckets: int) -> Column:
    """The bucket of each token, and of each token with the one before it."""

    def with_pairs(hashes: Column) -> Column:
        singles = F.transform(hashes, lambda one: F.pmod(one, n_buckets))
        pairs = F.transform(
            hashes,
            lambda one, at: F.pmod(F.hash(F.get(hashes, at - 1), one), n_buckets),
        )
        return F.concat(singles, pairs)

    return bind_once(
        F.transform(
            F.regexp_extract_all(text, F.lit(_TOKEN), 0), lambda token: F.hash(token)
        ),
        with_pairs,
    )


def _count_buckets(docs: DataFrame, n_buckets: int) -> list[int]:
    counts = dict(
        docs.select(F.explode(_hash_ngrams(F.col("text"), n_buckets)))
        .groupBy("col")
        .count()
        .collect()
    )
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def fit_log_ratio_weights(
    trusted: DataFrame, raw: DataFrame, n_buckets: int = 10_000, prior: float = 20.0
) -> list[int]:
    """Each bucket's log of trusted over raw probability, from the ``text`` of all rows of both tables.

    The trusted counts are smoothed with ``prior`` n-grams per bucket that are spread like the raw
    ones. So little trusted text gives small weights, and none gives zeros.
    """
    trusted_counts = _count_buckets(trusted, n_buckets)
    raw_counts = _count_buckets(raw, n_buckets)
    n_trusted = sum(trusted_counts)
    n_raw = sum(raw_counts) + n_buckets
    n_prior = prior * n_buckets
    ratios = (
        (in_trusted * n_raw / (in_raw + 1) + n_prior) / (n_trusted + n_prior)
        for in_trusted, in_raw in zip(trusted_counts, raw_counts)
    )
    return [round(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]


def _mean_log_ratio(text: Column, weights: Sequence[int]) -> Column:
    # The optimiser folds this into one array literal, which is far quicker than a literal per weight.
    table = F.from_json(F.lit(json.dumps(list(weights))), "array<int>")

    def mean(buckets: Column) -> Column:
        return (
            _array_sum(buckets, lambda bucket: table[bucket])
            / F.greatest(F.size(buckets), F.lit(1))
            / _UNITS_PER_NAT
        )

    return bind_once(_hash_ngrams(text, len(weights)), mean)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return bind_once(
        lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _find_duplicate_items(
    items: Column, same: Callable[[Column, Column], Column]
) -> Column:
    """The items that are the ``same`` as a neighbour once all are sorted."""

    def among(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda one, at: same(one, F.get(ordered, at - 1))
            | same(one, F.get(ordered, at + 1)),
        )

    return bind_once(F.sort_array(items), among)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice.

    Sorting numbers is much quicker than sorting strings. So each window is first a short hash above
    its position, and only those that share their hash are compared by their words.
    """

    def tagged(hashes: Column) -> Column:
        def tag(start: Column) -> Column:
            return F.shiftleft(
                F.xxhash64(F.slice(hashes, start, WINDOW_WORDS)), _POSITION_BITS
            ).bitwiseOR(start)

        return F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW_WORDS + 1), tag)

    def spelled_out(tag: Column) -> Column:
        start = tag.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def covered(starts: Column) -> Column:
        fresh = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return _array_sum(fresh, lambda n: n)

    tags = bind_once(F.transform(words, lambda word: F.hash(word)), tagged)
    suspects = _find_duplicate_items(
        tags,
        lambda tag, other: F.shiftright(tag.bitwiseXOR(other), _POSITION_BITS) == 0,
    )
    repeated = _find_duplicate_items(
        F.transform(suspects, spelled_out),
        lambda window, other: window.words == other.words,
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, bind_once(F.sort_array(repeated.start), covered)
    ).otherwise(0)


def apply_quality_rules(
    docs: DataFrame, weights: Sequence[int], min_log_ratio: float = -0.05
) -> DataFrame:
    """Measure every row's whole text and decide whether it is ``kept``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier one), ``n_repeat_words``, ``base_failed`` (too short or too repetitive),
    ``kept`` (not failed, and a log ratio of at least ``min_log_ratio``, so a tie stays) and ``log_ratio``.

    A null text is empty, with counts and a log ratio of zero. Ids and rows may be null or repeated,
    texts may have any length, other columns are ignored, and an empty table gives no rows.
    """
    text, words = F.col("text"), F.col("words")
    texts = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": bind_once(words, _count_repeated_words),
    }
    measured = texts.withColumn(
        "words", F.regexp_extract_all(text, F.lit(_WORD), 0)
    ).select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        _mean_log_ratio(text, weights).alias("log_ratio"),
    )
    failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    kept = ~failed & (F.col("log_ratio") >= min_log_ratio)
    return measured.select(
        "doc_id", *counts, failed.alias("base_failed"), kept.alias("kept"), "log_ratio"
    )
