import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from reelforge.llm.piece_codec import PieceCodec
from reelforge.llm.pieces import DEFAULT_MODEL, PieceTokenizer
from reelforge.llm.queries import piece_round_trip
from tests.llm.corpus import (
    make_documents,
    edge_case_records,
    sort_records,
    read_sample_records,
    with_conflicting_columns,
)

MODEL_BYTES = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_proto=MODEL_BYTES)
TOKEN_ID_STRATEGY = st.integers(0, len(REFERENCE_TOKENIZER) - 1)
FRAGMENT_STRATEGY = st.one_of(
    TOKEN_ID_STRATEGY.map(REFERENCE_TOKENIZER.id_to_piece),
    st.text(max_size=4),
    st.builds(str.__mul__, st.sampled_from(" ▁\n\r-=*.a0"), st.integers(1, 70)),
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(MODEL_BYTES)


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)


def reference_round_trips(records):
    for doc_id, text, *_ in records:
        ids = library_ids(text)
        yield doc_id, len(ids), struct.pack(
            f"<{len(ids)}I", *ids
        ), REFERENCE_TOKENIZER.decode(ids)


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.none() | st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_sentencepiece(codec, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.lists(
            TOKEN_ID_STRATEGY | st.integers(0, 262) | st.just(REFERENCE_TOKENIZER["▁"]),
            max_size=8,
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, id_lists):
    assert codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) for ids in id_lists
    ]


def test_encode_matches_sentencepiece_for_invalid_utf8(codec):
    # Deliberately corrupted for the test.
    texts = [b"caf\xc3", b"\xe2\x82 x \x80\x80y", b"\xed\xa0\x80\xff"]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_decode_rejects_out_of_range_id(codec):
    with pytest.raises(ValueError, match="ids must lie"):
        codec.decode(pa.array([[len(REFERENCE_TOKENIZER)]]))


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, edge_case_records()))
    tokenizer = PieceTokenizer(spark)
    assert sort_records(tokenizer.round_trip(docs).collect()) == sort_records(
        reference_round_trips(edge_case_records())
    )
    for row in docs.select(
        "text", tokenizer.encode("text"), tokenizer.decode(tokenizer.encode("text"))
    ).collect():
        assert tuple(row)[1:] == (
            library_ids(row.text),
            REFERENCE_TOKENIZER.decode(library_ids(row.text)),
        )


def test_null_lists_and_ids_decode_to_empty_strings(spark):
    df = spark.createDataFrame(
        [(None,), ([None, REFERENCE_TOKENIZER["▁the"]],)], "ids array<int>"
    )
    assert sort_records(df.select(PieceTokenizer(spark).decode("ids")).collect()) == [
        ("",),
        ("the",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert PieceTokenizer(spark).round_trip(make_documents(spark, [])).collect() == []


def test_sample_data_report_matches_sentencepiece(spark, sample_dir):
    expected = [
        (
            doc_id,
            n,
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, n, packed, decoded in reference_round_trips(
            read_sample_records(sample_dir)
        )
    ]
    assert sort_records(piece_round_trip(spark, sample_dir).collect()) == sort_records(
        expected
    )
