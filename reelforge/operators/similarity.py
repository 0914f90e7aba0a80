"""String similarity join based on trigram Jaccard similarity."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.text import trigrams
from reelforge.operators.columns import evaluate_once
from reelforge.operators.joins import salted_join
from reelforge.sources.scratch import materialise

# Six MinHash values per band keep strings that only share a word from becoming candidates. The band count is
# derived from the false-negative rate for a pair exactly at the threshold; more similar pairs are missed far less often.
HASHES_PER_BAND = 6
MISS_RATE = 0.003
HOT_BUCKET_ROWS = 2000


def _minhash_band_keys(gram_hashes: Column, n_bands: int) -> Column:
    """Compute MinHash band keys for non-empty sets (Broder, 1997), vectorised over each Arrow batch."""
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(n_bands, HASHES_PER_BAND), dtype=np.uint64
        )
        | 1
    )

    def compute_band_keys(hash_sets: pa.Array) -> pa.Array:
        hashes = hash_sets.flatten().to_numpy().view(np.uint64)
        start_offsets = hash_sets.offsets.to_numpy()[:-1] - hash_sets.offsets[0].as_py()
        keys = np.zeros((len(hash_sets), n_bands), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[:, band] += np.minimum.reduceat(hashes * multiplier, start_offsets)
        return pa.ListArray.from_arrays(
            np.arange(len(hash_sets) + 1) * n_bands, keys.view(np.int64).ravel()
        )

    return F.arrow_udf(compute_band_keys, "array<bigint>")(gram_hashes)


def _parity_bitmap_sql(gram_hashes: str, half_index: int) -> str:
    """Build SQL for half of a 128-bit bitmap in which each trigram flips one bit (Sandes, Teodoro and Melo, 2017)."""
    bit_mask = f"shiftleft(bigint(bit_get(gram, 6) = {half_index}), int(gram & 63))"
    return f"aggregate({gram_hashes}, 0L, (bits, gram) -> bits ^ {bit_mask})"


def _assign_lsh_buckets(strings_df: DataFrame, side: str, n_bands: int) -> DataFrame:
    gram_hashes = F.transform(trigrams("text"), lambda gram: F.xxhash64(gram))
    hashed_df = evaluate_once(
        strings_df.toDF("text").filter("length(text) >= 3").distinct(),
        "hashes",
        gram_hashes,
    )
    signatures_df = hashed_df.withColumn(
        "keys", _minhash_band_keys(F.col("hashes"), n_bands)
    ).selectExpr(
        f"text AS {side}",
        f"size(hashes) AS n_{side}",
        f"{_parity_bitmap_sql('hashes', 0)} AS low_{side}",
        f"{_parity_bitmap_sql('hashes', 1)} AS high_{side}",
        "keys",
    )
    return (
        materialise(signatures_df).withColumn("bucket", F.explode("keys")).drop("keys")
    )


def _highest_similarity() -> Column:
    """Return an upper bound on similarity: shared trigrams flip the same bits, so each differing bit implies an unshared one."""
    min_unshared = F.expr(
        "greatest(bit_count(low_a ^ low_b) + bit_count(high_a ^ high_b), abs(n_a - n_b))"
    )
    n_grams = F.col("n_a") + F.col("n_b")
    return (n_grams - min_unshared) / (n_grams + min_unshared)


def find_similar_strings(
    left_df: DataFrame, right_df: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct ``(a, b, similarity)`` matches at or above ``threshold`` between two single-column DataFrames.

    Only strings that share a MinHash band are compared. Returned similarities are exact, and strings
    with identical trigram sets are always candidates. Common words produce far more candidates than
    matches, so pairs are verified within the join task and only matches are shuffled.
    """
    n_bands = (
        math.ceil(math.log(MISS_RATE) / math.log1p(-(threshold**HASHES_PER_BAND)))
        if threshold < 1
        else 1
    )
    bucketed_dfs = _assign_lsh_buckets(right_df, "b", n_bands), _assign_lsh_buckets(
        left_df, "a", n_bands
    )
    candidates_df = salted_join(
        *bucketed_dfs, "bucket", hot_rows=HOT_BUCKET_ROWS, exploded=True
    )
    shared_grams = F.array_intersect(trigrams("a"), trigrams("b"))
    n_shared = F.when(F.col("a") == F.col("b"), F.col("n_a")).otherwise(
        F.size(shared_grams)
    )
    overlap_df = evaluate_once(
        candidates_df.filter(_highest_similarity() >= threshold), "n_shared", n_shared
    )
    scored_df = overlap_df.selectExpr(
        "a", "b", "n_shared / (n_a + n_b - n_shared) AS similarity"
    )
    return scored_df.filter(F.col("similarity") >= threshold).distinct()
