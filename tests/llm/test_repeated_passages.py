"""Test the suffix array against naive sorting, and passage removal against brute-force sliding-window counts."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldoverk.llm.queries import repeated_passages
from saldoverk.llm.repeated_passages import remove_repeated_passages
from saldoverk.llm.suffix_array import sort_suffixes
from tests.llm.support import (
    EDGE_CASE_DOCS,
    Doc,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    create_docs_df,
    sort_rows,
    make_docs,
    load_shared_table,
)
from tests.support.comparing import data_folder, rows_of

RESULT = (
    "doc_id",
    "kept_bytes",
    "n_removed",
    "transform(removed_spans, span -> array(span.start, span.end))",
)


def reference_repeated_passages(docs: list[Doc], length: int) -> list[tuple]:
    texts = [(doc.text or "").encode() for doc in docs]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    rows = []
    for doc, text in zip(docs, texts):
        removed_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        rows.append(
            (
                doc.doc_id,
                kept_bytes,
                sum(removed_mask),
                [list(run.span()) for run in re.finditer(b"\1+", removed_mask)],
            )
        )
    return sort_rows(rows)


def letters(seed: int, count: int, alphabet: str = "abcdefghijklmnop") -> str:
    return "".join(Random(seed).choices(alphabet, k=count))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"ab" * 9, b"\0", b"\xff"]), max_size=30).map(
        b"".join
    ),
    st.integers(1, 45),
)
def test_suffixes_are_sorted_and_bucketed_to_given_depth(text, depth):
    suffix_array, bucket_pointers = sort_suffixes(np.frombuffer(text, np.uint8), depth)
    assert sorted(suffix_array) == list(range(len(text)))
    windows = [
        (text[i : i + depth], bucket_pointers[i])
        for i in suffix_array
        if i + depth <= len(text)
    ]
    assert windows == sorted(windows)
    assert len(set(windows)) == len(dict(windows)) == len(set(dict(windows).values()))


def test_removal_handles_boundaries_overlaps_and_edge_cases(spark):
    at_threshold = letters(1, 200)
    too_short = letters(2, 199)
    split_text = letters(3, 300)
    self_repeated = letters(4, 250)
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    texts += [
        f"{self_repeated}-{self_repeated}",
        "y" * 200,
        "z" * 201,
        "é" * 101,
        "abc" * 67,
        "abd" * 68,
        at_threshold + self_repeated,
    ]
    texts += [EDGE_CASE_DOCS[5].text[i : i + 230] for i in range(0, 300_000, 9000)]
    docs = EDGE_CASE_DOCS + make_docs(texts)
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_docs_df(spark, docs))
    )
    assert rows_of(result_df, *RESULT) == reference_repeated_passages(docs, 200)
    assert_conflicting_columns_preserved(
        result_df, "removed_spans", "n_removed", "kept_bytes"
    )


@pytest.mark.parametrize("length", [1, 12])
def test_removal_matches_reference_on_two_letter_alphabet(spark, length):
    docs = make_docs([letters(seed, seed % 70, "ab") for seed in range(120)] + ["q"])
    assert rows_of(
        remove_repeated_passages(create_docs_df(spark, docs), length), *RESULT
    ) == reference_repeated_passages(docs, length)


def test_passage_repeated_in_many_contexts_is_split_across_tasks(
    spark, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    passages = [letters(1, 260), letters(2, 190)]
    docs = make_docs(
        letters(seed, 40, "xyz") + passages[seed % 2] + letters(-seed, 40, "uv")
        for seed in range(1, 300)
    )
    assert rows_of(
        remove_repeated_passages(create_docs_df(spark, docs), anchor_bytes=2000),
        *RESULT,
    ) == reference_repeated_passages(docs, 200)


def test_spans_can_expand_to_utf8_character_boundaries(spark):
    passage = letters(1, 200)
    docs_df = create_docs_df(spark, make_docs([f"1é{passage}😀1", f"2ĩ{passage}😁2"]))
    assert rows_of(
        remove_repeated_passages(docs_df, whole_characters=True), "kept_bytes"
    ) == [(b"11",), (b"22",)]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(create_docs_df(spark, [])).isEmpty()


def test_query_matches_reference(spark):
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, n_removed, spans in reference_repeated_passages(
            [Doc(**doc) for doc in load_shared_table("sf0.001")], 200
        )
    ]
    assert rows_of(repeated_passages(spark, data_folder("sf0.001"))) == expected
