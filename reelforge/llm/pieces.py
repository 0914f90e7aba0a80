"""Shuffle-free SentencePiece encoding and decoding of documents."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from reelforge.llm.batches import (
    Batches,
    map_batches,
    apply_arrow_udf,
    cache_per_worker,
    split_row_ranges,
    split_batches,
)
from reelforge.llm.piece_codec import PieceCodec

DEFAULT_MODEL = "piece_bpe_32k.model"
_LIST_BATCH_SIZE = 256


class PieceTokenizer:
    """Column expressions that match the output of the ``sentencepiece`` library for the same model.

    ``model_path`` is read on the driver and sent to the executors. It defaults to
    ``DEFAULT_MODEL`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        path = (
            Path(model_path)
            if model_path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self._codec = cache_per_worker(spark, PieceCodec, path.read_bytes())

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to token ids wrapped in BOS and EOS. Null or empty text yields only those two ids."""
        codec = self._codec

        def encode_pieces(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    codec().encode(texts[row_range])
                    for row_range in split_row_ranges(texts)
                ]
            )

        return apply_arrow_udf(encode_pieces, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null arrays and null ids decode as empty; out-of-vocabulary ids raise an error."""
        codec = self._codec

        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            chunks = (
                id_lists[i : i + _LIST_BATCH_SIZE]
                for i in range(0, len(id_lists), _LIST_BATCH_SIZE)
            )
            return pa.concat_arrays([codec().decode(chunk) for chunk in chunks])

        return apply_arrow_udf(decode_pieces, "string", ids)

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` (as in ``encode``) and ``lossless`` (whether they decode to the input)."""
        codec = self._codec

        def encode_and_check_chunk(texts: pa.Array) -> pa.Array:
            ids = codec().encode(texts)
            lossless = pc.equal(codec().decode(ids), texts.fill_null(""))
            return pa.StructArray.from_arrays(
                [ids, lossless], ["token_ids", "lossless"]
            )

        def encode_and_check(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    encode_and_check_chunk(texts[row_range])
                    for row_range in split_row_ranges(texts)
                ]
            )

        return apply_arrow_udf(
            encode_and_check, "struct<token_ids array<int>, lossless boolean>", text
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning ``(doc_id, n_tokens, token_bytes, decoded)`` per input row.

        ``token_bytes`` holds the token ids as little-endian uint32, the layout training data loaders memory-map.
        Null text is treated as empty, text length is unrestricted, and ``doc_id`` may be null or duplicated.
        Other columns are ignored, and empty input returns no rows.
        """
        codec = self._codec

        def encode_and_decode(batches: Batches):
            for batch in split_batches(batches, "text"):
                ids = codec().encode(batch["text"])
                token_bytes = [
                    row.values.to_numpy().astype("<u4").tobytes() for row in ids
                ]
                yield [
                    batch["doc_id"],
                    ids.value_lengths(),
                    token_bytes,
                    codec().decode(ids),
                ]

        output_schema = "doc_id long, n_tokens long, token_bytes binary, decoded string"
        return map_batches(
            docs.select("doc_id", "text"), encode_and_decode, output_schema
        )
