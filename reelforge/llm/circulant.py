"""Word shingles and their circulant MinHash signatures (Li and Li, 2021).

Classic MinHash needs one permutation per signature element. Circulant MinHash needs only two: the
first randomises the shingle positions, and the second is circularly shifted by one for each element.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from reelforge.llm.batches import (
    extend_hashes,
    lengths_to_offsets,
    find_run_starts,
    mix64,
    split_words,
)

_RING_BITS = 21
_SHINGLE_BATCH_SIZE = 512


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    word_hashes = shingles = words.vocabulary[words.indices]
    for shift in range(1, width):
        shingles = extend_hashes(shingles[:-1], word_hashes[shift:])
    for start, stop in pairwise(lengths_to_offsets(words.lengths).tolist()):
        if stop - start >= width:
            doc_shingles = np.sort(shingles[start : stop - width + 1])
            yield doc_shingles[find_run_starts(doc_shingles)]
        else:
            yield np.array(
                (
                    [xxhash.xxh3_64_intdigest(word_hashes[start:stop])]
                    if stop > start
                    else []
                ),
                np.uint64,
            )


class CirculantMinHash:
    """Computes MinHash signatures of length ``n_bands * band_rows`` from two permutations."""

    def __init__(self, n_bands: int, band_rows: int):
        self._n_bands = n_bands
        self._width = n_bands * band_rows
        permutation = (
            np.random.RandomState(0).permutation(2**_RING_BITS).astype(np.uint32)
        )
        # Row i holds the second permutation's value at position i after 0, 1, 2, ... circular shifts.
        self._turns = sliding_window_view(
            np.concatenate([permutation, permutation[: self._width - 1]]), self._width
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's MinHash signature: its minimum permuted value for each circular shift."""
        positions = (mix64(shingles) >> (64 - _RING_BITS)).view(np.int64)
        min_hashes = np.full(self._width, 2**_RING_BITS, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                self._turns[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key per set and band, hashed from the band's index and signature values."""
        bands = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        ).reshape(len(shingle_sets), self._n_bands, -1)
        keys = mix64(np.arange(self._n_bands, dtype=np.uint64))
        for row in range(bands.shape[2]):
            keys = extend_hashes(keys, bands[:, :, row])
        return keys.view(np.int64)
