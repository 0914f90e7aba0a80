"""Join operators that handle skewed keys.

Broadcasts are never forced. Spark broadcasts a side only if its size is within
``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.text import quoted
from reelforge.sources.scratch import is_small, materialise

# Approximate row count at which a key is considered hot. At most MAX_HOT_KEYS are salted; any other
# key is still joined in full and accounts for less than 0.1% of the rows.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_TASK = 4

# Up to this many search strings are compiled into a filter; longer lists are joined.
MAX_INLINE_NEEDLES = 200

# Sequence numbers are grouped into at most this many min/max ranges for data skipping.
_SCAN_RANGES = 32


def _salt_counts(facts: DataFrame, keys: list[str], hot_rows: int) -> Column | None:
    """Return an expression for each key's salt count, proportional to its row count, or ``None`` if no key is hot."""
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    counts = (
        facts.selectExpr(f"{key_hash} AS hash")
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys = (
        counts.filter(F.col("count") >= hot_rows * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not hot_keys:
        return None
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = {
        f"{hashed}L": _SALTS_PER_TASK
        * min(n_partitions, math.ceil(n / fraction / hot_rows))
        for hashed, n in hot_keys
    }
    entries = ", ".join(f"{hashed}, {n}" for hashed, n in salts.items())
    return F.expr(
        f"IF({key_hash} IN ({', '.join(salts)}), map({entries})[{key_hash}], 1)"
    )


def _fits_broadcast(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_rows: int | None = None,
    keys_like: DataFrame | None = None,
    many_to_many: bool = False,
    exploded: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting hot keys (including null) in ``facts``.

    Hot keys are detected by sampling, which affects only performance. Their fact rows are distributed
    across several shuffle partitions and their lookup rows are replicated to each. The salt is derived
    from the input partition ID, so it also distributes duplicate rows and is stable across task retries.

    Pass ``keys_like`` to sample a cheaper DataFrame with roughly the same keys as ``facts``.
    With ``many_to_many`` (inner joins only), hot keys in ``lookup`` are salted as well.
    Pass ``exploded`` if either side produces many rows per input row. The planner ignores this fan-out
    and would underestimate that side's size, so neither side is broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    sides, salt_cols = [facts, lookup], []
    for i, sample_source in enumerate([keys_like or facts, lookup][: 1 + many_to_many]):
        side, other_side = (lookup, facts) if i else (facts, lookup)
        skip_salting = is_small(side) or (not exploded and _fits_broadcast(other_side))
        n_salts = (
            None
            if skip_salting
            else _salt_counts(sample_source, keys, hot_rows or HOT_KEY_ROWS)
        )
        if n_salts is not None:
            salt_cols.append(f"_salt{i}")
            sides[i] = sides[i].withColumn(
                salt_cols[-1], F.pmod(F.spark_partition_id(), n_salts)
            )
            sides[1 - i] = sides[1 - i].withColumn(
                salt_cols[-1], F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
    joined = sides[0].join(
        sides[1].hint("merge") if exploded else sides[1], [*keys, *salt_cols], how
    )
    return joined.drop(*salt_cols) if salt_cols else joined


def join_summary(
    facts: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply ``salted_join`` with a derived table that is usually small but has no reliable size estimate.

    Materialising it gives the planner its size, which avoids shuffling ``facts`` when it can be broadcast.
    """
    needs_stats = not (is_small(facts) or _fits_broadcast(summary))
    return salted_join(facts, materialise(summary) if needs_stats else summary, on, how)


def prefilter_by_keys(facts: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Drop rows with no match in ``keys`` ahead of a later join, if this requires no shuffle."""
    keys = keys.select(on)
    return (
        facts.join(keys, on, "left_semi")
        if not is_small(facts) and _fits_broadcast(keys)
        else facts
    )


def filter_by_sequence_numbers(log: DataFrame, seq_numbers: DataFrame) -> DataFrame:
    """Keep the rows of ``log`` whose unique sequence number is in the single-column ``seq_numbers``.

    Logs are stored roughly in sequence order, so range predicates let the scan skip files and pages
    that contain no matches.
    """
    seq_numbers, (column,) = materialise(seq_numbers), seq_numbers.columns
    min_seq, max_seq = seq_numbers.agg(F.min(column), F.max(column)).first()
    if min_seq is None:
        return log.limit(0)
    bucket = F.expr(f"{quoted(column)} DIV {(max_seq - min_seq) // _SCAN_RANGES + 1}")
    ranges = seq_numbers.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    pruned = log.filter(
        " OR ".join(
            f"{quoted(column)} BETWEEN {first} AND {last}" for _, first, last in ranges
        )
    )
    return pruned.join(seq_numbers, column, "left_semi").select(*log.columns)


def join_through_bridge(
    bridge: DataFrame, *dimensions: tuple[DataFrame, str]
) -> DataFrame:
    """Inner-join a bridge table to each ``(table, key)`` in turn, dropping rows with unmatched or null keys."""
    joined = bridge
    for table, key in dimensions:
        joined = salted_join(joined, table, key, keys_like=bridge, many_to_many=True)
    return joined


def restrict_to_keys(
    tables: Mapping[str, DataFrame], keys: DataFrame, key_by_table: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Filter each table in ``key_by_table`` to the rows whose key is in the single-column ``keys``."""
    for name, key in key_by_table.items():
        if key not in tables[name].columns:
            raise KeyError(f"table {name} has no key column {key}")
    keys = materialise(keys.distinct())
    return {
        name: salted_join(tables[name], keys.toDF(key), key, "left_semi").select(
            *tables[name].columns
        )
        for name, key in key_by_table.items()
    }


def pending_keys(candidates: DataFrame, completed: DataFrame, on: str) -> DataFrame:
    """Return the candidates whose key is not in ``completed``. Null keys are ignored on both sides."""
    return candidates.filter(F.col(on).isNotNull()).join(
        completed.select(on).distinct(), on, "left_anti"
    )


def flag_present(
    df: DataFrame, value: Column, lookup: DataFrame, flag_col: str
) -> DataFrame:
    """Add a non-null ``flag_col`` indicating whether ``value`` is in the single-column ``lookup``."""
    flags = lookup.toDF("_value").distinct().withColumn(flag_col, F.lit(True))
    joined = join_summary(df.withColumn("_value", value), flags, "_value", "left")
    return joined.drop("_value").fillna({flag_col: False})


def flag_contains_any(
    df: DataFrame, text: Column, search_terms: DataFrame, flag_col: str
) -> DataFrame:
    """Add a non-null ``flag_col`` indicating whether ``text`` contains any of ``search_terms`` literally.

    A short list is compiled into one regex. For a long list, each distinct text is split into character
    n-grams of the search terms' lengths, which turns the substring search into an equi-join.
    """
    search_terms = search_terms.toDF("needle").dropna().distinct()
    inline_terms = [
        row["needle"] for row in search_terms.limit(MAX_INLINE_NEEDLES + 1).collect()
    ]
    if len(inline_terms) <= MAX_INLINE_NEEDLES:
        pattern = (
            "|".join(map(re.escape, sorted(inline_terms))) if inline_terms else "(?!)"
        )
        return df.withColumn(flag_col, F.coalesce(text.rlike(pattern), F.lit(False)))
    term_lengths = search_terms.agg(F.collect_set(F.length("needle"))).first()[0]
    texts = (
        df.select(text.alias("text"))
        .distinct()
        .withColumn("width", F.explode(F.lit(term_lengths)))
    )
    offsets = texts.filter("length(text) >= width").selectExpr(
        "*", "explode(sequence(0, length(text) - width)) AS at"
    )
    ngrams = offsets.selectExpr("text", "substring(text, at + 1, width) AS needle")
    return flag_present(
        df,
        text,
        join_summary(ngrams, search_terms, "needle", "left_semi").select("text"),
        flag_col,
    )


def match_by_name(
    df: DataFrame, name: str, other_df: DataFrame, other_name: str, count_col: str
) -> DataFrame:
    """Return the rows of ``df`` whose name appears in ``other_df``, with the match count in ``count_col``.

    ``other_df`` is aggregated before the join, so common names cause no fan-out.
    """
    name_counts = other_df.groupBy(F.col(other_name).alias(name)).agg(
        F.count("*").alias(count_col)
    )
    return salted_join(df, name_counts, name).select(*df.columns, count_col)


def lookup_first_match(
    requests: DataFrame,
    catalogue: DataFrame,
    on: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``n_matches`` and ``found``, a struct of the first match's ``order_by`` columns (null if unmatched)."""
    first_matches = catalogue.groupBy(*on).agg(
        F.min(F.struct(*order_by)).alias("found"), F.count("*").alias("n_matches")
    )
    return salted_join(requests, first_matches, on, "left").fillna({"n_matches": 0})
