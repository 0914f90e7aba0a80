"""Store a corpus as compressed blocks of token hashes, and look up corpus-wide statistics for each block.

Joining every token with its counts row by row would shuffle many times the corpus size. Instead a block
sends one request per distinct (context, token) key, which includes its local count. This avoids hot
keys: even the most frequent word is sent once per block. All keys sent from one block to one hash
bucket are packed into a single row, and processing stays vectorised however few they are.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    find_run_starts,
    split_batches,
    split_words,
)
from reelforge.llm.tables import StagingTable

# Performance tuning only; results are unaffected.
BLOCK_BYTES = 2**22
_TOKENS_PER_BUCKET = 2**20
_MIN_BUCKETS = 256
_MIN_TOKENS_PER_PASS = 2**24
_MAX_PASSES = 3

_TEXT_COLUMNS = {
    "doc_id": "array<long>",
    "held_out": "array<boolean>",
    "n_tokens": "array<long>",
    "vocabulary": "binary",
    "indices": "binary",
}
_TEXT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _TEXT_COLUMNS.items())

# Sentinel token that marks the end of a text and, within a context, its beginning.
_BOUNDARY = np.uint64(1)


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers, with their bytes grouped by significance."""
    values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return bytes([values.itemsize]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack_integers``."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(planes, axis=1).view(f"u{packed[0]}").ravel().astype(np.int64)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because they are large."""
    return (
        batch[i : i + 1].to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def build_token_blocks(docs: DataFrame) -> StagingTable:
    """Tokenise ``(doc_id, held_out, text)`` once and stage the result as blocks of whole documents."""
    block_bytes = BLOCK_BYTES

    def encode_blocks(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "text", block_bytes):
            words = split_words(batch["text"])
            indices = np.insert(
                words.indices, np.cumsum(words.lengths), len(words.vocabulary)
            )
            doc_columns = (
                batch["doc_id"].to_pylist(),
                batch["held_out"].to_pylist(),
                words.lengths + 1,
            )
            yield [
                [value]
                for value in (
                    *doc_columns,
                    np.append(words.vocabulary, _BOUNDARY).tobytes(),
                    pack_integers(indices),
                )
            ]

    return StagingTable(
        [
            map_batches(docs, encode_blocks, _TEXT_SCHEMA).withColumn(
                "block", F.monotonically_increasing_id()
            )
        ]
    )


class TokenBlock:
    """A block's tokens and their corpus-wide statistics.

    ``figures`` holds one array of statistics per context length processed so far, indexed by
    vocabulary entry for the empty context and by token position for longer ones.
    """

    def __init__(self, row: dict):
        self.row = row
        self.vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        self.indices = unpack_integers(row["indices"])
        self.tokens = self.vocabulary[self.indices]
        self.training = ~np.repeat(row["held_out"], row["n_tokens"])
        self.figures = [unpack_integers(packed) for packed in row.get("figures", [])]

    def begins_text(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each position starts a text. Index -1 wraps to the block's last token, also a boundary."""
        return self.tokens[positions - 1] == _BOUNDARY


class BucketResponse(NamedTuple):
    """A bucket's response to each request, and its partial sums for cross-bucket aggregates, by 64-bit key."""

    answers: np.ndarray
    keys: np.ndarray
    sums: np.ndarray


class Exchange:
    """Shuffles requests from blocks to hash buckets, and returns response values of at most ``max_answer``.

    The requests are larger than the corpus, so a large corpus is processed in ``n_passes`` passes,
    each with its own ``2 ** bits`` buckets.
    """

    def __init__(self, n_tokens: int, max_answer: int):
        self.n_passes = min(_MAX_PASSES, max(1, n_tokens // _MIN_TOKENS_PER_PASS))
        n_buckets = max(_MIN_BUCKETS, n_tokens // _TOKENS_PER_BUCKET)
        self.bits = (n_buckets // self.n_passes - 1).bit_length()
        self._answer_type = np.min_scalar_type(max_answer)

    def routed(self, keys: np.ndarray, routing_keys: np.ndarray) -> np.ndarray:
        """Replace the high bits of ``keys``, which select the bucket, with those of ``routing_keys``."""
        key_mask = np.uint64(2 ** (64 - self.bits) - 1)
        return keys & key_mask | routing_keys & ~key_mask

    def buckets(self, keys: np.ndarray, pass_id: int = 0) -> np.ndarray:
        """Return each key's bucket id. Ids are ordered by pass, then by key."""
        return (keys >> (64 - self.bits)).astype(np.int64) + (pass_id << self.bits)

    def replies(
        self,
        blocks: DataFrame,
        build_requests: Callable[[TokenBlock], Sequence[np.ndarray]],
        fields: Mapping[str, type],
        handle_requests: Callable[..., BucketResponse],
    ) -> DataFrame:
        """Shuffle each block's requests to their buckets and return the responses.

        ``build_requests`` returns a block's bucket ids in ascending order, followed by its ``fields``.
        ``handle_requests`` receives those fields for one bucket.
        """

        def to_binary_array(
            values: np.ndarray, dtype: type, offsets: np.ndarray
        ) -> pa.Array:
            values = values.astype(dtype, copy=False)
            return unflatten_bytes(
                values.view(np.uint8), offsets * values.itemsize
            ).cast(pa.binary())

        def emit_requests(batches: Batches) -> Iterator[list]:
            for row in iter_rows(batches):
                buckets, *columns = build_requests(TokenBlock(row))
                if len(buckets):
                    starts = find_run_starts(buckets)
                    offsets = np.append(starts, len(buckets))
                    requests = (
                        to_binary_array(*column, offsets)
                        for column in zip(columns, fields.values(), strict=True)
                    )
                    yield [
                        np.full(len(starts), row["block"]),
                        buckets[starts],
                        *requests,
                    ]

        def process_bucket(requests: pa.Table) -> pa.Table:
            buffers = [
                flatten_bytes(requests[name].combine_chunks()) for name in fields
            ]
            columns = [
                data.view(dtype) for (data, _), dtype in zip(buffers, fields.values())
            ]
            response = handle_requests(*columns)
            payloads = to_binary_array(
                response.answers,
                self._answer_type,
                buffers[0][1] // columns[0].itemsize,
            )
            block_responses = requests.select(["block", "bucket"]).append_column(
                "answers", payloads
            )
            partial_sums = {
                "key": response.keys.view(np.int64),
                "sums": pa.array(response.sums.tolist(), pa.list_(pa.float64())),
            }
            return pa.concat_tables(
                [block_responses, pa.table(partial_sums)], promote_options="default"
            ).combine_chunks()

        requests_df = map_batches(
            blocks,
            emit_requests,
            "block long, bucket long" + "".join(f", {name} binary" for name in fields),
        )
        schema = "block long, bucket long, answers binary, key long, sums array<double>"
        return requests_df.groupBy("bucket").applyInArrow(process_bucket, schema)

    def map_answered(
        self,
        blocks: DataFrame,
        responses_df: DataFrame,
        func: Callable[[TokenBlock, np.ndarray], list],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its responses, in request order, to produce the output columns."""

        def process_batches(batches: Batches) -> Iterator[list]:
            for row in iter_rows(batches):
                responses = np.frombuffer(
                    b"".join(row["answers"] or []), self._answer_type
                )
                yield func(TokenBlock(row), responses.astype(np.int64))

        sorted_responses = F.expr(
            "sort_array(collect_list(struct(bucket, answers))).answers AS answers"
        )
        # Repartition first to avoid a map-side partial aggregation that wouldn't reduce the data.
        by_block = (
            responses_df.filter("block IS NOT NULL")
            .repartition("block")
            .groupBy("block")
            .agg(sorted_responses)
        )
        return map_batches(
            blocks.join(by_block.hint("shuffle_hash"), "block", "left"),
            process_batches,
            schema,
        )

    def extended(
        self,
        blocks: DataFrame,
        responses_df: DataFrame,
        read_stats: Callable[[TokenBlock, np.ndarray], np.ndarray],
    ) -> StagingTable:
        """Return the blocks with one more array of statistics, built from their responses, appended to ``figures``."""

        def append_stats(block: TokenBlock, responses: np.ndarray) -> list:
            stats = [
                *block.row.get("figures", []),
                pack_integers(read_stats(block, responses)),
            ]
            return [*([block.row[name]] for name in (*_TEXT_COLUMNS, "block")), [stats]]

        schema = f"{_TEXT_SCHEMA}, block long, figures array<binary>"
        pass_filters = [
            F.pmod(F.xxhash64("block"), F.lit(self.n_passes)) == pass_id
            for pass_id in range(self.n_passes)
        ]
        return StagingTable(
            [
                self.map_answered(
                    blocks.filter(in_pass),
                    responses_df.filter(in_pass),
                    append_stats,
                    schema,
                )
                for in_pass in pass_filters
            ]
        )


def merge_partial_sums(responses_df: DataFrame, n_sums: int) -> DataFrame:
    """Add the buckets' partial sums element-wise by key, returning ``(key, sums)``."""
    sums = F.array(*(F.sum(F.col("sums")[i]) for i in range(n_sums)))
    return responses_df.filter("key IS NOT NULL").groupBy("key").agg(sums.alias("sums"))
