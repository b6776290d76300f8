"""Token counts by batch encoding inside an Arrow function. Only lengths leave the task.

Where the tokenizer is known to allow it, texts are cut at boundaries that no token can span. That bounds
the memory that a long text needs, and a segment that a batch holds many times is encoded once.
"""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from saldoverk.llm.arrays import (
    binary_array,
    slice_by_bytes,
    flatten_bytes,
    is_space,
    lengths_to_offsets,
)
from saldoverk.llm.corpus import null_to_empty, broadcast_model

TokenCounter = Callable[[list[str]], list[int]]

# Text that is cut into segments together. The more there is, the more segments are repeats.
_SEGMENTED_BYTES = 16 << 20


def _splits_at_whitespace(model: bytes) -> bool:
    """Whether a tokenizer is a plain byte-level one, whose pattern starts anew at the space after a word."""
    config = json.loads(model)
    splitter = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def _load_json_tokenizer(model: bytes) -> TokenCounter:
    # A task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: list(
        map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    )


def _load_sentencepiece(model: bytes) -> TokenCounter:
    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))


def find_segment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where segments begin and end: between texts, and before ASCII white space that follows none of any kind."""
    space = is_space(data)
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = space[1:] & ~space[:-1]
    # White space beyond ASCII is told by its last two bytes. Taking a letter for it only loses a cut.
    wide_spaces = [
        int.from_bytes(chr(code).encode()[-2:])
        for code in range(0x80, 0x3001)
        if chr(code).isspace()
    ]
    after_wide = np.flatnonzero(cuts[2:] & (data[1:] >= 0x80)) + 2
    cuts[after_wide] = ~np.isin(
        data[after_wide - 2] * np.uint16(256) + data[after_wide - 1], wide_spaces
    )
    cuts[offsets] = True
    return np.flatnonzero(cuts)


def _count_unsegmented(
    texts: pa.Array, lengths: TokenCounter, batch_bytes: int
) -> np.ndarray:
    counts = (
        count
        for batch in slice_by_bytes(texts, batch_bytes)
        for count in lengths(batch.to_pylist())
    )
    return np.fromiter(counts, np.int64, len(texts))


def _count_in_segments(
    texts: pa.Array, lengths: TokenCounter, batch_bytes: int
) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    cuts = find_segment_boundaries(data, offsets)
    segments = binary_array(data, cuts).dictionary_encode()
    counts = _count_unsegmented(
        segments.dictionary.cast(pa.string()), lengths, batch_bytes
    )
    return np.diff(
        lengths_to_offsets(counts[segments.indices.to_numpy()])[
            np.searchsorted(cuts, offsets)
        ]
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = 1 << 16
) -> DataFrame:
    """Add `n_tokens`, as the library of the file gives it: tokenizers for .json, sentencepiece for .model.

    No special tokens are added, and nothing is truncated or padded. The library gets `batch_bytes` of
    text per call, or one stretch that has no safe boundary. The file is read here and sent to executors.

    A null or empty text has no tokens, and a long one is counted whole. Each row is counted by itself,
    so repeated rows agree and an empty table stays empty. Other columns pass through, null or not.
    """
    model = Path(tokenizer_path).read_bytes()
    is_json = Path(tokenizer_path).suffix == ".json"
    load = _load_json_tokenizer if is_json else _load_sentencepiece
    count = (
        _count_in_segments
        if is_json and _splits_at_whitespace(model)
        else _count_unsegmented
    )
    shipped_model = broadcast_model(docs.sparkSession, model)

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = load(shipped_model())
        for batch in batches:
            for texts in slice_by_bytes(batch, _SEGMENTED_BYTES):
                yield pa.array(count(texts, lengths, batch_bytes))

    return docs.withColumn("n_tokens", token_count(null_to_empty()))
