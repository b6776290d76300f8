"""Test token counts against the reference tokenizer libraries, which encode each text without splitting it."""

from collections.abc import Callable
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from saldoverk.llm.arrays import slice_by_bytes, flatten_bytes
from saldoverk.llm.corpus import tokenizer_file
from saldoverk.llm.queries import COUNTING_TOKENIZER, token_counts
from saldoverk.llm.token_counts import count_tokens, find_segment_boundaries
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    create_docs_df,
    sort_rows,
    make_docs,
    load_shared_table,
)
from tests.support.comparing import data_folder, rows_of

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000a'é7.汉à",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def library(name: str) -> Callable[[str], list[int]]:
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join))
def test_splitting_at_segment_boundaries_preserves_tokens(text):
    data, offsets = flatten_bytes(pa.array([text]))
    segments = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(find_segment_boundaries(data, offsets))
    ]
    encode = library(COUNTING_TOKENIZER)
    assert [token for segment in segments for token in encode(segment)] == encode(text)


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["a" * 9] * 4 + ["b" * 99] + [""] * 30)
    assert [len(batch) for batch in slice_by_bytes(texts, 20)] == [2, 2, 1, 20, 10]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_library(spark, name):
    counts_df = count_tokens(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS)),
        tokenizer_file(name),
        batch_bytes=1000,
    )
    expected = [
        (doc.doc_id, len(library(name)(doc.text or ""))) for doc in EDGE_CASE_DOCS
    ]
    assert rows_of(counts_df, "doc_id", "n_tokens") == sort_rows(expected)
    assert_conflicting_columns_preserved(counts_df, "n_tokens")


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_text_has_zero_tokens(spark, texts):
    counts_df = count_tokens(
        create_docs_df(spark, make_docs(texts)), tokenizer_file(COUNTING_TOKENIZER)
    )
    assert rows_of(counts_df, "n_tokens") == [(0,)] * len(texts)


def test_query_counts_tokens_for_every_document(spark):
    expected = []
    for doc in load_shared_table("sf0.001"):
        n_tokens = len(library(COUNTING_TOKENIZER)(doc["text"]))
        expected.append(
            (doc["doc_id"], len(doc["text"].encode()), n_tokens, n_tokens > 512)
        )
    assert rows_of(token_counts(spark, data_folder("sf0.001"))) == sorted(expected)
