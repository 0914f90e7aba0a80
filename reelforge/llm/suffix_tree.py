"""Score documents with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

Every context that occurs at least twice in the training text is a *candidate*, whatever the corpus size.
A candidate's next-word distribution is smoothed towards that of its suffix:

    p(w | s) = weight(s) * count(s, w) / count(s) + (1 - weight(s)) * p(w | suffix(s))

It is *retained* only if it diverges enough from the suffix's. The divergence is a leave-one-out
estimate, since the plug-in estimate is large for any sparse context.

The tree grows with the corpus, so it stays distributed. For each context length in turn, blocks send
each candidate's next-word counts to its hash bucket, which aggregates them, evaluates the candidate
and responds with the count and weight. A hot context is salted across several buckets by the next
word, and is evaluated once their partial gains are summed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import extend_hashes, lengths_to_offsets
from reelforge.llm.tables import StagingTable
from reelforge.llm.token_blocks import (
    TokenBlock,
    Exchange,
    BucketResponse,
    merge_partial_sums,
    build_token_blocks,
)

# Additive smoothing for the empty context: added to every count, with one extra reserved for unknown words.
PSEUDO_COUNT = 0.1
_CANDIDATE_WEIGHTS = (0.01, 0.03, 0.1, 0.2, 0.4, 0.6, 0.8, 0.95)

# Token stats are bit-packed: the n-gram count in the high bits, and the context's *choice*
# (an index into these weights) in the low bits.
_WEIGHTS = np.array([0, *_CANDIDATE_WEIGHTS])
_CHOICE_BITS = len(_CANDIDATE_WEIGHTS).bit_length()
_CHOICE_MASK = 2**_CHOICE_BITS - 1

# A context gets one bucket per this many occurrences. Performance tuning only; results are unaffected.
_SPLIT_COUNT = 2**18

_StatsReader = Callable[[TokenBlock, np.ndarray], np.ndarray]


def _get_ngram_counts(
    block: TokenBlock, length: int, positions: np.ndarray
) -> np.ndarray:
    """Return how often these tokens follow their contexts of ``length`` in training; zero for non-candidates."""
    return (
        block.figures[length][positions] >> _CHOICE_BITS
        if length
        else block.figures[0][block.indices[positions]]
    )


def _get_context_counts(
    block: TokenBlock, length: int, positions: np.ndarray
) -> np.ndarray:
    """Return how often these tokens' contexts occur, which is the count of the n-gram ending one token earlier."""
    return _get_ngram_counts(block, length - 1, positions - 1)


def _representative_indices(indices: np.ndarray, n_distinct: int) -> np.ndarray:
    """Return one position in ``indices`` for each value below ``n_distinct``."""
    positions = np.empty(n_distinct, np.int64)
    positions[indices] = np.arange(len(indices))
    return positions


def _factorise_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes, unsorted, and each hash's index among them."""
    encoded = pa.array(hashes).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class _TreeMetadata:
    """Tree-wide totals and thresholds shared by all tasks. Contexts and weights are stored with their blocks."""

    n_training: int
    n_distinct: int
    min_count: int
    min_divergence: float

    def without_context(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return the smoothed unigram probabilities of words with these counts."""
        total = max(self.n_training - left_out, 0) + PSEUDO_COUNT * (
            self.n_distinct + 1
        )
        return (counts - left_out + PSEUDO_COUNT) / total

    def probabilities(
        self, block: TokenBlock, positions: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Return each token's probability in its longest retained context, subtracting ``left_out`` from all counts."""
        probs = self.without_context(block.figures[0], left_out)[
            block.indices[positions]
        ]
        for length in range(1, len(block.figures)):
            choices = block.figures[length][positions] & _CHOICE_MASK
            retained = np.flatnonzero(choices > 0)
            pos = positions[retained]
            observed = (_get_ngram_counts(block, length, pos) - left_out) / (
                _get_context_counts(block, length, pos) - left_out
            )
            probs[retained] += _WEIGHTS[choices[retained]] * (
                observed - probs[retained]
            )
        return probs

    def choices(self, gains: np.ndarray) -> np.ndarray:
        """Return each context's best weight index, or zero if its gain is below ``min_divergence``.

        ``gains`` has one row per candidate weight and one column per context.
        """
        choices = np.zeros(gains.shape[1], np.int64)
        retained = np.flatnonzero(gains.max(axis=0) >= self.min_divergence)
        choices[retained] = gains[:, retained].argmax(axis=0) + 1
        return choices


@dataclass(frozen=True)
class _LevelEvaluator:
    """Builds the requests and responses that evaluate the candidate contexts of one length."""

    tree: _TreeMetadata
    exchange: Exchange
    length: int
    split_count: int

    def _candidates(
        self, block: TokenBlock, pass_id: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Find the tokens that follow a candidate context in this pass.

        Returns their positions, context hashes, context counts and (context, token) keys.
        """
        in_pass = block.vocabulary % self.exchange.n_passes == pass_id
        positions = np.flatnonzero(np.roll(in_pass[block.indices], 1))
        totals = _get_context_counts(block, self.length, positions)
        if self.length > 1:
            totals[block.begins_text(positions)] = 0
        frequent = np.flatnonzero(totals >= self.tree.min_count)
        positions = positions[frequent]
        totals = totals[frequent]
        contexts = np.zeros(len(positions), np.uint64)
        for lag in range(1, self.length + 1):
            contexts = extend_hashes(contexts, block.tokens[positions - lag])
        keys = extend_hashes(contexts, block.tokens[positions])
        routing_keys = contexts.copy()
        hot = np.flatnonzero(totals > self.split_count)
        routing_keys[hot] = extend_hashes(
            contexts[hot],
            keys[hot] % (totals[hot] // self.split_count + 1).astype(np.uint64),
        )
        return positions, contexts, totals, self.exchange.routed(keys, routing_keys)

    def ask(self, pass_id: int, block: TokenBlock) -> list[np.ndarray]:
        """Build one request per distinct key. Values the bucket won't need are zeroed so they compress well."""
        positions, contexts, totals, keys = self._candidates(block, pass_id)
        keys, indices = np.unique(keys, return_inverse=True)
        counts = np.bincount(indices, block.training[positions])
        representatives = _representative_indices(indices, len(keys))
        positions = positions[representatives]
        totals = totals[representatives]
        may_repeat = _get_ngram_counts(block, self.length - 1, positions) > 1
        in_suffix = np.where(
            may_repeat, self.tree.probabilities(block, positions, left_out=1), 0
        )
        buckets = self.exchange.buckets(keys, pass_id)
        split_totals = totals * (totals > self.split_count)
        return [
            buckets,
            contexts[representatives],
            block.tokens[positions],
            counts,
            split_totals,
            in_suffix,
        ]

    def answer(
        self,
        contexts: np.ndarray,
        tokens: np.ndarray,
        counts: np.ndarray,
        split_totals: np.ndarray,
        in_suffix: np.ndarray,
    ) -> BucketResponse:
        """Return packed stats per request. Hot contexts have no choice yet, so their partial gains are emitted."""
        keys, key_ids = _factorise_hashes(extend_hashes(contexts, tokens))
        counts = np.bincount(key_ids, counts)
        representatives = _representative_indices(key_ids, len(keys))
        contexts, context_ids = _factorise_hashes(contexts[representatives])
        split_totals = split_totals[
            representatives[_representative_indices(context_ids, len(contexts))]
        ]
        totals = np.maximum(np.bincount(context_ids, counts), split_totals)
        hot = np.flatnonzero(split_totals)

        # A word that follows just once is unseen under leave-one-out, so only the suffix term remains.
        gains = np.outer(np.log1p(-_WEIGHTS[1:]), np.bincount(context_ids, counts == 1))
        repeated = np.flatnonzero(counts > 1)
        n = counts[repeated]
        repeated_context_ids = context_ids[repeated]
        excess = (n - 1) / (totals[repeated_context_ids] - 1) / in_suffix[
            representatives[repeated]
        ] - 1
        for gain, weight in zip(gains, _CANDIDATE_WEIGHTS):
            np.add.at(gain, repeated_context_ids, n * np.log1p(weight * excess))

        choices = self.tree.choices(gains)
        choices[hot] = 0
        stats = counts.astype(np.int64) << _CHOICE_BITS | choices[context_ids]
        return BucketResponse(stats[key_ids], contexts[hot], gains[:, hot].T)

    def figures(
        self,
        block: TokenBlock,
        responses: np.ndarray,
        hot_hashes: np.ndarray,
        choices: np.ndarray,
    ) -> np.ndarray:
        """Map responses to token positions, filling in ``choices`` for the contexts in the sorted ``hot_hashes``."""
        stats = np.zeros(len(block.tokens), np.int64)
        for pass_id in range(self.exchange.n_passes):
            positions, contexts, totals, keys = self._candidates(block, pass_id)
            keys, indices = np.unique(keys, return_inverse=True)
            stats[positions], responses = responses[indices], responses[len(keys) :]
            hot = np.flatnonzero(totals > self.split_count)
            stats[positions[hot]] |= choices[np.searchsorted(hot_hashes, contexts[hot])]
        return stats


def _count_words(
    exchange: Exchange, blocks: DataFrame
) -> tuple[StagingTable, _StatsReader, int]:
    """Count training words. Return the response table, its per-block reader and the training vocabulary size."""

    def build_requests(block: TokenBlock) -> list[np.ndarray]:
        order = np.argsort(block.vocabulary)
        words = block.vocabulary[order]
        return [
            exchange.buckets(words),
            words,
            np.bincount(block.indices, block.training)[order],
        ]

    def handle_requests(words: np.ndarray, counts: np.ndarray) -> BucketResponse:
        indices = _factorise_hashes(words)[1]
        counts = np.bincount(indices, counts)
        return BucketResponse(
            counts[indices],
            np.zeros(1, np.uint64),
            np.array([[np.count_nonzero(counts)]], float),
        )

    def read_stats(block: TokenBlock, responses: np.ndarray) -> np.ndarray:
        return responses[
            _representative_indices(np.argsort(block.vocabulary), len(responses))
        ]

    response_table = StagingTable(
        [
            exchange.replies(
                blocks,
                build_requests,
                {"words": np.uint64, "counts": np.uint32},
                handle_requests,
            )
        ]
    )
    return (
        response_table,
        read_stats,
        sum(
            int(row.sums[0])
            for row in merge_partial_sums(response_table.rows, 1).collect()
        ),
    )


def _evaluate_contexts(
    level: _LevelEvaluator, blocks: DataFrame
) -> tuple[StagingTable, _StatsReader]:
    """Compute counts and weights for candidates of one length. Return the response table and its per-block reader."""
    fields = {
        "contexts": np.uint64,
        "tokens": np.uint64,
        "counts": np.uint32,
        "split_totals": np.min_scalar_type(level.tree.n_training).type,
        "in_suffix": np.float64,
    }
    request_builders = [
        partial(level.ask, pass_id) for pass_id in range(level.exchange.n_passes)
    ]
    response_table = StagingTable(
        [
            level.exchange.replies(blocks, builder, fields, level.answer)
            for builder in request_builders
        ]
    )
    hot_rows = sorted(
        merge_partial_sums(response_table.rows, len(_CANDIDATE_WEIGHTS)).collect(),
        key=lambda row: row.key % 2**64,
    )
    hot_hashes = np.array([row.key for row in hot_rows], np.int64).view(np.uint64)
    gains = (
        np.array([row.sums for row in hot_rows]).reshape(-1, len(_CANDIDATE_WEIGHTS)).T
    )
    hot_lookup = blocks.sparkSession.sparkContext.broadcast(
        (hot_hashes, level.tree.choices(gains))
    )
    return response_table, lambda block, responses: level.figures(
        block, responses, *hot_lookup.value
    )


def score_with_suffix_tree(
    docs: DataFrame,
    held_out: Column,
    max_depth: int = 3,
    min_count: int = 2,
    min_divergence: float = 4.0,
) -> DataFrame:
    """Train on the rows for which ``held_out`` isn't true, and score all rows.

    Tokens are the words, with A-Z lower-cased and identified by 64-bit hashes, plus one end token per text.
    Contexts have up to ``max_depth`` words and precede at least ``min_count`` training tokens. A
    ``min_count`` below two is treated as two, as leave-one-out needs more than one occurrence.
    ``min_divergence`` is the threshold on a context's count times its divergence, in nats.

    Returns, per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, the log10 probabilities ``base_score`` (unigram) and ``score``, and
    ``n_in_context`` (tokens scored in a retained context).

    A null text is treated as empty and has only its end token; duplicate rows count each time; ids may
    be null or duplicated; texts may have any length; other columns are ignored; an empty table returns
    no rows. Without training rows every token is unknown and all scores are zero.
    """
    blocks = build_token_blocks(
        docs.select(
            "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
        )
    )
    sizes = blocks.rows.selectExpr("inline(arrays_zip(held_out, n_tokens))")
    n_tokens, n_training = (
        n or 0
        for n in sizes.selectExpr(
            "sum(n_tokens)", "sum(IF(held_out, 0, n_tokens))"
        ).first()
    )
    exchange = Exchange(n_tokens, max_answer=n_training << _CHOICE_BITS | _CHOICE_MASK)
    response_table, read_stats, n_distinct = _count_words(exchange, blocks.rows)
    tree = _TreeMetadata(n_training, n_distinct, max(min_count, 2), min_divergence)
    for length in range(1, max_depth + 1):
        previous_blocks = blocks
        blocks = exchange.extended(blocks.rows, response_table.rows, read_stats)
        previous_blocks.discard()
        response_table.discard()
        response_table, read_stats = _evaluate_contexts(
            _LevelEvaluator(tree, exchange, length, _SPLIT_COUNT), blocks.rows
        )

    def score_block(block: TokenBlock, responses: np.ndarray) -> list:
        block.figures.append(read_stats(block, responses))
        row = block.row
        positions = np.arange(len(block.tokens))
        counts = _get_ngram_counts(block, 0, positions)
        in_context = np.zeros_like(positions)
        for stats in block.figures[1:]:
            in_context |= (stats & _CHOICE_MASK) > 0
        probs = tree.without_context(counts), tree.probabilities(block, positions)
        token_metrics = (np.sign(counts), *map(np.log10, probs), in_context)
        starts = lengths_to_offsets(row["n_tokens"])[:-1]
        n_known, *scores = (np.add.reduceat(values, starts) for values in token_metrics)
        return [
            row["doc_id"],
            row["held_out"],
            row["n_tokens"],
            n_known,
            [tree.n_training] * len(starts),
            *scores,
        ]

    schema = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
                 base_score double, score double, n_in_context long"""
    return exchange.map_answered(blocks.rows, response_table.rows, score_block, schema)
