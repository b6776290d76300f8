"""Test tokenization against the sentencepiece library, using a BPE model and a small unigram model."""

import struct
from functools import cache
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldoverk.llm.corpus import tokenizer_file
from saldoverk.llm.piece_vocabulary import read_vocabulary
from saldoverk.llm.queries import PIECE_MODEL, piece_encoding
from saldoverk.llm.sentence_pieces import (
    MAX_BATCHED_LENGTH,
    SEGMENT_SIZE,
    PieceCodec,
    decode_documents,
    encode_documents,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    create_docs_df,
    sort_rows,
    load_shared_table,
)
from tests.support.comparing import data_folder, rows_of

NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4


def build_unigram_model(*extra_pieces: tuple[str, float, int]) -> bytes:
    """Manually serialise a synthetic unigram model without byte pieces. Scores are integers, so many paths tie."""
    rng = Random(1)
    ngrams = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("abc", repeat=length)
    ]
    pieces = [
        "▁",
        *ngrams[:3],
        *rng.sample(ngrams[3:], 20),
        *(f"▁{piece}" for piece in rng.sample(ngrams, 10)),
    ]
    scored_pieces = [
        ("<unk>", 0, UNKNOWN),
        *((piece, -rng.randint(2, 6), NORMAL) for piece in pieces),
        *extra_pieces,
    ]
    entries = [
        bytes([0x0A, len(piece.encode())])
        + piece.encode()
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, kind])
        for piece, score, kind in scored_pieces
    ]
    return b"".join(bytes([0x0A, len(entry)]) + entry for entry in entries)


@cache
def codec(kind: str) -> PieceCodec:
    model = (
        Path(tokenizer_file(PIECE_MODEL)).read_bytes()
        if kind == "bpe"
        else build_unigram_model()
    )
    return PieceCodec(read_vocabulary(model))


def assert_matches_library(kind: str, texts: list[str]) -> None:
    token_ids = codec(kind).encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == codec(kind).library.encode(texts)
    assert codec(kind).decode(token_ids).to_pylist() == [
        codec(kind).library.decode(ids) for ids in token_ids.to_pylist()
    ]


def test_bpe_matches_library_on_random_piece_sequences():
    rng, processor = Random(0), codec("bpe").library
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(processor.vocab_size())
    ] + [" "] * 3000
    assert_matches_library(
        "bpe", ["".join(rng.choices(pieces, k=rng.randrange(10))) for _ in range(5000)]
    )


def test_bpe_handles_tied_merges_and_words_near_max_batched_length():
    lengths = [*range(40), *range(MAX_BATCHED_LENGTH - 2, MAX_BATCHED_LENGTH + 2)]
    assert_matches_library(
        "bpe", [character * length for character in " =a-" for length in lengths]
    )


@pytest.mark.parametrize(
    ("kind", "letters"),
    [("bpe", "x"), ("bpe", " "), ("bpe", "aeinrst"), ("unigram", "abc")],
)
def test_words_spanning_multiple_segments_match_library(kind, letters):
    rng = Random(2)
    lengths = [*range(SEGMENT_SIZE - 2, SEGMENT_SIZE + 3), *[3 * SEGMENT_SIZE + 7] * 2]
    assert_matches_library(
        kind, ["".join(rng.choices(letters, k=length)) + " ab" for length in lengths]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_bpe_matches_library_on_arbitrary_text(texts):
    assert_matches_library("bpe", texts)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("aabbc  ?", max_size=30), min_size=1, max_size=4))
def test_unigram_best_path_matches_library(texts):
    assert_matches_library("unigram", texts)


def test_rejects_model_with_user_defined_symbols():
    with pytest.raises(ValueError, match="user-defined"):
        read_vocabulary(build_unigram_model(("abab", 0, USER_DEFINED)))


def test_encodes_and_decodes_edge_case_rows(spark):
    model_path = tokenizer_file(PIECE_MODEL)
    processor = codec("bpe").library
    encoded_df = encode_documents(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS)), model_path
    )
    expected = [
        (
            doc.doc_id,
            text.replace("▁", " "),
            "▁" not in text,
            processor.encode(text),
            len(processor.encode(text)),
        )
        for doc in EDGE_CASE_DOCS
        for text in [doc.text or ""]
    ]
    decoded_df = decode_documents(encoded_df, model_path)
    assert rows_of(
        decoded_df, "doc_id", "text", "round_trips", "token_ids", "n_tokens"
    ) == sort_rows(expected)
    assert_conflicting_columns_preserved(
        decoded_df, "token_ids", "n_tokens", "round_trips"
    )
    assert decode_documents(
        encode_documents(create_docs_df(spark, []), model_path), model_path
    ).isEmpty()


def test_decoding_skips_nulls_and_control_tokens_and_replaces_invalid_utf8(spark):
    the_id, lead_byte_id = codec("bpe").library.piece_to_id(["▁the", "<0xC3>"])
    token_sequences = [None, [], [1, the_id, None, the_id, 2], [lead_byte_id]]
    tokens_df = spark.createDataFrame(
        list(enumerate(token_sequences)), "doc_id long, token_ids array<int>"
    )
    decoded = rows_of(
        decode_documents(tokens_df, tokenizer_file(PIECE_MODEL)), "doc_id", "text"
    )
    assert [text for _, text in decoded] == ["", "", "the the", "\ufffd"]


def test_query_encodes_every_document(spark):
    encoded = [
        (doc["doc_id"], codec("bpe").library.encode(doc["text"]))
        for doc in load_shared_table("sf0.001")
    ]
    expected = sorted((doc_id, len(ids), ids, True) for doc_id, ids in encoded)
    assert rows_of(piece_encoding(spark, data_folder("sf0.001"))) == expected
