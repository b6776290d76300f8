"""Test chunking against a byte-by-byte reference implementation, and containment scores for edited texts."""

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from saldoverk.llm.fingerprints import (
    fingerprint_to_hex,
    compare_texts,
    containment,
    fingerprint,
    fingerprint_documents,
    gear_hashes,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    create_docs_df,
    sort_rows,
    make_docs,
    generate_prose,
)
from tests.support.comparing import rows_of

GEAR_TABLE = [int(gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)]


def reference_chunks(text: str | None, target_size: int = 64) -> set[bytes]:
    chunks = set()
    chunk = bytearray()
    rolling_hash = 0
    for byte in (text or "").encode():
        chunk.append(byte)
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**16
        divisor = 2 * target_size if len(chunk) <= target_size else target_size // 2
        if len(chunk) == 4 * target_size or (
            len(chunk) >= target_size // 4 and rolling_hash < 2**16 // divisor
        ):
            chunks.add(bytes(chunk))
            chunk, rolling_hash = bytearray(), 0
    return chunks | {bytes(chunk)} - {b""}


def encode_fingerprint(chunks: set[bytes]) -> str:
    return "".join(
        sorted(
            f"{xxh3_64_intdigest(chunk) >> 16:012X}{len(chunk):04X}" for chunk in chunks
        )
    )


@pytest.mark.parametrize("chunk_bytes", [64, 512])
def test_fingerprints_match_reference_chunker(spark, chunk_bytes):
    docs = EDGE_CASE_DOCS + make_docs(generate_prose(seed, seed) for seed in range(100))
    result_df = fingerprint_documents(
        with_conflicting_columns(create_docs_df(spark, docs)), chunk_bytes
    )
    expected = [
        (doc.doc_id, encode_fingerprint(reference_chunks(doc.text, chunk_bytes)))
        for doc in docs
    ]
    assert rows_of(
        result_df.select("doc_id", fingerprint_to_hex("fingerprint"))
    ) == sort_rows(expected)
    assert_conflicting_columns_preserved(result_df, "fingerprint")
    assert fingerprint_documents(create_docs_df(spark, [])).isEmpty()


def test_containment_is_length_weighted_and_shift_resistant(spark):
    text = generate_prose(1, 2000)
    other = generate_prose(2, 2000)
    pairs = [
        (text, text),
        (text, f"x{text}"),
        (text, other + text),
        (other + text, text),
        (text, other),
    ]
    pairs += [("", None), ("", text), (text, "")]
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)],
        "at int, part string, whole string",
    )
    fingerprints_df = pairs_df.withColumns(
        {name: fingerprint(name) for name in ("part", "whole")}
    )
    identical, shifted, subset, superset, unrelated, *empty = (
        score
        for _, score in rows_of(
            fingerprints_df.select("at", containment("part", "whole"))
        )
    )
    assert (identical, unrelated, empty) == (1, 0, [1, 0, 0])
    assert min(shifted, subset) > 0.97
    superset_chunks = reference_chunks(other + text)
    assert superset == pytest.approx(
        sum(map(len, superset_chunks & reference_chunks(text)))
        / sum(map(len, superset_chunks))
    )


def test_compare_texts_scores_each_revision(spark):
    text = generate_prose(1, 400)
    rows = [
        (0, text, text, generate_prose(2, 400)),
        (1, text, None, text),
        (2, None, "", text),
    ]
    result_df = compare_texts(
        spark.createDataFrame(rows, "doc_id long, text string, a string, b string"),
        "a",
        "b",
    )
    assert rows_of(result_df, "doc_id", "in_a", "in_b") == [
        (0, 1.0, 0.0),
        (1, 0.0, 1.0),
        (2, 1.0, 0.0),
    ]
