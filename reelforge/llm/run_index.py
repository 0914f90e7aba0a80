"""A run-length Burrows-Wheeler index of one shard of strings (the r-index of Gagie, Navarro and Prezza, 2020).

The suffix array is discarded after construction. The index stores a few integers per run of the
Burrows-Wheeler transform (BWT), so duplicate strings add very little overhead.
"""

from collections.abc import Sequence

import numpy as np

from reelforge.llm.batches import lengths_to_offsets, find_run_starts

_WORD_BYTES = 8


def _sort_with_order(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Sorting values is faster than ``argsort``, so indices are packed into the low bits when they fit.
    """
    position_bits = len(keys).bit_length()
    if key_bits + position_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << position_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> position_bits, packed & ((1 << position_bits) - 1)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end in a unique symbol."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        bits = int(ranks.max()).bit_length()
        keys = ranks << bits
        keys[:-prefix_length] |= ranks[prefix_length:]
        keys, order = _sort_with_order(keys, 2 * bits)
        sorted_ranks = lengths_to_offsets(keys[1:] != keys[:-1])
        if sorted_ranks[-1] == len(symbols) - 1:
            return order
        ranks[order] = sorted_ranks
        prefix_length *= 2


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length in bytes for each pair of positions, capped at ``limits``."""
    words = np.ndarray(len(data), "<u8", data + bytes(_WORD_BYTES), strides=1).copy()
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(limits)
    offset = 0
    while len(active_pairs):
        difference = (
            words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~difference & (difference - 1)) // 8
        offset += _WORD_BYTES
        active_pairs = active_pairs[(difference == 0) & (limits[active_pairs] > offset)]
    return np.minimum(lengths, limits)


class RunLengthIndex:
    """The run-length encoded BWT of ``strings``, with text positions sampled at both ends of each run.

    Each string ends in a unique terminator that sorts before all bytes, so matches never cross
    string boundaries and BWT row ``i`` corresponds to the end of string ``i``.
    """

    def __init__(self, strings: Sequence[bytes]):
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.offsets = lengths_to_offsets(self.lengths + 1)
        self._data = b"\0".join(strings) + b"\0"
        symbols = np.frombuffer(self._data, np.uint8).astype(np.int32) + len(strings)
        symbols[self.offsets[1:] - 1] = np.arange(len(strings))
        text_positions = build_suffix_array(symbols) - 1
        bwt = symbols[text_positions]
        self.first_rows = find_run_starts(bwt)
        self.run_lengths = np.diff(self.first_rows, append=len(bwt))
        self.run_symbols = bwt[self.first_rows]
        self.first_samples = text_positions[self.first_rows] % len(symbols)
        self.last_samples = text_positions[
            self.first_rows + self.run_lengths - 1
        ] % len(symbols)

    def _steps(self) -> np.ndarray:
        """Return each run's first and last row, last-to-first (LF) mapping offset, and match length at either end.

        LF maps a run's first row to just below the image of the previous run of the same symbol,
        so the new match length is the LCP of the samples at those two run boundaries.
        """
        symbol_order = _sort_with_order(
            self.run_symbols.astype(np.int64), int(self.run_symbols.max()).bit_length()
        )[1]
        upper = self.last_samples[symbol_order[:-1]]
        lower = self.first_samples[symbol_order[1:]]
        remaining_bytes = np.repeat(self.offsets[1:] - 1, self.lengths + 1) - np.arange(
            len(self._data)
        )
        lcp = _common_prefix_lengths(
            self._data,
            upper,
            lower,
            np.minimum(remaining_bytes[upper], remaining_bytes[lower]),
        )
        steps = np.zeros((len(symbol_order), 5), np.int32)
        steps[:, 0], steps[:, 1] = (
            self.first_rows,
            self.first_rows + self.run_lengths - 1,
        )
        steps[symbol_order, 2] = (
            lengths_to_offsets(self.run_lengths[symbol_order])[:-1]
            - self.first_rows[symbol_order]
        )
        steps[symbol_order[1:], 3] = steps[symbol_order[:-1], 4] = lcp
        return steps

    def matching_statistics(self) -> np.ndarray:
        """Return the length of each position's longest match with any other position, laid out by ``offsets``.

        All strings are traversed backwards through the index in lockstep. The longest match is in
        the row above or below. Within a run, that row is preceded by the same byte and the match
        grows by one; at a run boundary, the length is reset from the samples.
        """
        steps = self._steps()
        row_to_run = np.repeat(np.arange(len(steps), dtype=np.int32), self.run_lengths)
        rows = np.argsort(-self.lengths)
        ends = self.offsets[1:][rows] - 1
        active_counts = np.searchsorted(
            -self.lengths[rows], -np.arange(self.lengths.max())
        )
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.zeros(len(self._data), np.int32)
        for n_steps, n_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:n_active]
            first_row, last_row, lf_offset, first_lcp, last_lcp = steps.take(
                row_to_run[rows], axis=0
            ).T
            lcp_above = np.where(rows == first_row, first_lcp, lcp_above[:n_active] + 1)
            lcp_below = np.where(rows == last_row, last_lcp, lcp_below[:n_active] + 1)
            match_lengths[ends[:n_active] - n_steps] = np.maximum(lcp_above, lcp_below)
            rows = rows + lf_offset
        return match_lengths
