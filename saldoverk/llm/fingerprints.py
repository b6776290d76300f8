"""Document fingerprinting with content-defined chunking (Xia et al., "FastCDC", 2016).

A rolling gear hash determines chunk boundaries, so an edit only shifts nearby boundaries. A fingerprint
is the sorted set of a text's chunks, each packed into a long: a 48-bit digest in the high bits and a
16-bit length in the low bits. Comparing fingerprints requires neither the text nor a Python UDF.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    lit,
    lpad,
    size,
    transform,
    try_divide,
)
from xxhash import xxh3_64_intdigest

from saldoverk.functions.columns import ColumnOrName
from saldoverk.llm.arrays import (
    slice_by_bytes,
    flatten_bytes,
    list_array,
    random_uint64,
)
from saldoverk.llm.corpus import null_to_empty

_LENGTH_MASK = 0xFFFF
_GEAR_TABLE = random_uint64(256, seed=0).astype(np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + gear[byte]` at every byte. The 16-bit hash has a 16-byte window."""
    hashes = _GEAR_TABLE[data]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _chunk_spans(
    strict_cuts: bytes, loose_cuts: bytes, start: int, end: int, chunk_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield chunk spans, using strict (rare) cut points up to the target size and loose (frequent) ones after."""
    while start < end:
        target_end = min(start + chunk_bytes, end)
        max_end = min(start + 4 * chunk_bytes, end)
        stop = (
            strict_cuts.find(1, start + chunk_bytes // 4 - 1, target_end) + 1
            or loose_cuts.find(1, target_end, max_end) + 1
            or max_end
        )
        yield start, stop
        start = stop


def fingerprint_texts(texts: pa.Array, chunk_bytes: int) -> pa.Array:
    """Compute the fingerprint of each text."""
    data, offsets = flatten_bytes(texts)
    # Only a text's last chunk can be shorter than the hash window, so adjacent texts do not affect each other.
    hashes = gear_hashes(data)
    content = data.tobytes()
    strict_cuts = (hashes < (1 << 15) // chunk_bytes).tobytes()
    loose_cuts = (hashes < (1 << 17) // chunk_bytes).tobytes()
    chunks, chunk_offsets = [], [0]
    for text_span in pairwise(offsets.tolist()):
        spans = _chunk_spans(strict_cuts, loose_cuts, *text_span, chunk_bytes)
        chunks += sorted(
            {
                xxh3_64_intdigest(content[start:end]) & ~_LENGTH_MASK | (end - start)
                for start, end in spans
            }
        )
        chunk_offsets.append(len(chunks))
    return list_array(
        np.array(chunks, np.uint64).view(np.int64), np.array(chunk_offsets)
    )


def fingerprint(text: ColumnOrName, chunk_bytes: int = 64) -> Column:
    """Return a deterministic fingerprint of the full text, or an empty array for null or empty text.

    Chunks target `chunk_bytes` and range from 1/4 to 4 times that size. The last chunk may be shorter.
    """
    if not 64 <= chunk_bytes <= 8192:
        raise ValueError("chunk_bytes must be from 64 to 8192")

    @arrow_udf("array<long>")
    def fingerprint_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                fingerprint_texts(texts, chunk_bytes)
                for texts in slice_by_bytes(batch, 1 << 18)
            ]
        )

    return fingerprint_udf(null_to_empty(text))


def fingerprint_documents(docs: DataFrame, chunk_bytes: int = 64) -> DataFrame:
    """Add a `fingerprint` column computed from each text, with no length limit.

    Rows are processed independently, so duplicates get the same fingerprint and empty input gives empty
    output. Other columns pass through unchanged, including nulls.
    """
    return docs.withColumn("fingerprint", fingerprint("text", chunk_bytes))


def _total_chunk_bytes(chunks: ColumnOrName) -> Column:
    return aggregate(
        chunks,
        lit(0).cast("long"),
        lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
    )


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Return the fraction (0 to 1) of chunk bytes in the `query` fingerprint that also occur in `reference`.

    An empty `query` scores 1 if `reference` is also empty, and 0 otherwise.
    """
    ratio = try_divide(
        _total_chunk_bytes(array_intersect(query, reference)), _total_chunk_bytes(query)
    )
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def compare_texts(
    docs: DataFrame, *other_cols: str, chunk_bytes: int = 64
) -> DataFrame:
    """Measure how much of each row's `text` is found in its other text columns, such as later revisions.

    Adds `fingerprint`, plus `<name>_fingerprint` and the `containment` score `in_<name>` for each of
    `other_cols`. Nulls are treated as empty text. Rows and columns are handled as in `fingerprint_documents`.
    """
    fingerprint_cols = {
        f"{name}_fingerprint": fingerprint(name, chunk_bytes) for name in other_cols
    }
    containment_cols = {
        f"in_{name}": containment("fingerprint", f"{name}_fingerprint")
        for name in other_cols
    }
    return (
        fingerprint_documents(docs, chunk_bytes)
        .withColumns(fingerprint_cols)
        .withColumns(containment_cols)
    )


def fingerprint_to_hex(chunks: ColumnOrName) -> Column:
    """Format a fingerprint as a string of 16 hex digits per chunk."""
    return array_join(transform(chunks, lambda chunk: lpad(F.hex(chunk), 16, "0")), "")
