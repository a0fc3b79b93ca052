"""Tests for subword tokenization: parity with SentencePiece and encode/decode round trips."""

import os
import struct
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from noonhouse.llm.pieces.codec import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_documents,
    encode_documents,
    load_piece_model,
)
from noonhouse.llm.pieces.model import NORMAL, SPACE_MARK, UNKNOWN, parse_model
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_synthetic_unigram_model() -> bytes:
    """Build a model of most 1-3 character strings, with random scores that sum without rounding."""
    rng = Random(0)
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(f"abc{SPACE_MARK}", repeat=length)
    ]
    pieces = [("<unk>", UNKNOWN), ("xa", NORMAL)]
    pieces += [(text, NORMAL) for text in texts if len(text) == 1 or rng.random() < 0.6]
    scores = (struct.pack("<f", -rng.randint(2000, 20000) / 1024) for _ in pieces)
    return b"".join(
        field(
            1, field(1, text.encode()) + b"\x15" + score + bytes([3 << 3, piece_type])
        )
        for (text, piece_type), score in zip(pieces, scores)
    )


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def both(request) -> tuple[PieceCodec, SentencePieceProcessor]:
    model_proto = make_synthetic_unigram_model()
    if request.param == "bpe":
        model_proto = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    return PieceCodec(parse_model(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


SNIPPETS = st.sampled_from(
    [*"abcx \n-=é日🙂𒀀", "  ", "the", "ing", "tion", "----", "12", "<s>"]
)


@settings(max_examples=200)
@given(st.lists(st.lists(SNIPPETS, max_size=30).map("".join), min_size=1, max_size=4))
def test_encode_and_decode_match_sentencepiece(both, texts):
    codec, reference = both
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(piece_ids) for piece_ids in ids.to_pylist()
    ]


def test_encoding_matches_sentencepiece_for_full_vocabulary_and_long_runs(both):
    codec, reference = both
    texts = [
        reference.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        for piece_id in range(len(reference))
    ]
    texts += [" " * 70 + "a", "=" * 301, f"a{SPACE_MARK}b"]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


def test_edge_case_rows_round_trip(spark):
    model = load_piece_model()
    docs_df = documents(spark, EDGE_CASE_ROWS)
    encoded_df = encode_documents(docs_df, model)
    assert collect_sorted_rows(
        encoded_df.where("n_pieces = 0 OR NOT round_trip"), "doc_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        decode_documents(encoded_df, model)
    ) == collect_sorted_rows(docs_df.fillna(""), "doc_id", "text")
    assert decode_documents(
        encode_documents(documents(spark, []), model), model
    ).isEmpty()


def test_decodes_null_control_and_invalid_ids(spark):
    rows = [(1, None), (2, [1, 2]), (3, [None, 10**6]), (4, [1, 264, 258])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id int, ids array<int>"), load_piece_model()
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, ""),
        (2, ""),
        (3, " ⁇  ⁇ "),
        (4, "a\N{REPLACEMENT CHARACTER}"),
    ]


def test_rejects_model_with_normalisation_table():
    with pytest.raises(ValueError, match="normalisation table"):
        parse_model(make_synthetic_unigram_model() + field(3, field(2, b"table")))
