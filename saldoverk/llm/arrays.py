"""Executor-side helpers for processing and hashing Arrow columns as flat NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15

# Process about this many bytes at a time so the working set fits in the CPU cache.
CACHE_BYTES = 1 << 16


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their zero-based offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the segments of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def split_ranges_by_size(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Group consecutive segments into ranges of at most `size` elements. An oversized segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield start, stop
        start = stop


def slice_by_bytes(texts: pa.Array, size: int, per_row: int = 1) -> Iterator[pa.Array]:
    """Yield slices of about `size` bytes, with `per_row` overhead per text. A row limit would not bound memory."""
    for start, stop in split_ranges_by_size(
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + per_row), size
    ):
        yield texts[start:stop]


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int, per_row: int = 1
) -> Iterator[pa.RecordBatch]:
    """Slice record batches by the byte size of `column`, as in `slice_by_bytes`."""
    for batch in batches:
        start = 0
        for texts in slice_by_bytes(batch[column], size, per_row):
            yield batch.slice(start, len(texts))
            start += len(texts)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `key` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(run_starts(batch[key].to_numpy()))[-1]
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit values that depend only on the seed, not on library versions."""
    return mix64(
        mix64(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(BASE))
        + np.uint64(seed)
    )


class PolynomialHash:
    """Hashes arbitrary substrings of a block of up to `size` bytes using a single prefix-sum pass."""

    def __init__(self, size: int):
        self.powers = np.cumprod(np.full(size + 1, BASE, np.uint64))
        self.inverses = np.cumprod(np.full(size + 1, pow(BASE, -1, 1 << 64), np.uint64))

    def _sums(self, block: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.multiply(
            block + np.uint64(1), self.powers[: len(block)], out=prefix_sums[1:]
        )
        return np.cumsum(prefix_sums, out=prefix_sums)

    def spans(
        self, block: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        prefix_sums = self._sums(block)
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * self.inverses[starts])

    def windows(self, block: np.ndarray, length: int) -> np.ndarray:
        prefix_sums = self._sums(block)
        return mix64(
            (prefix_sums[length:] - prefix_sums[:-length])
            * self.inverses[: len(prefix_sums) - length]
        )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of `data`. Spans must be sorted and non-overlapping."""
    ranges = list(split_ranges_by_size(np.append(starts, ends[-1:]), CACHE_BYTES))
    hasher = PolynomialHash(
        max((ends[stop - 1] - starts[start] for start, stop in ranges), default=0)
    )
    hashes = np.empty(len(starts), np.uint64)
    for start, stop in ranges:
        low, high = starts[start], ends[stop - 1]
        hashes[start:stop] = hasher.spans(
            data[low:high], starts[start:stop] - low, ends[start:stop] - low
        )
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def lower_ascii_bytes(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII A-Z, leaving other bytes unchanged."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)


def token_spans(
    byte_classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of same-class bytes within a text. Class 0 (delimiters) is skipped."""
    is_boundary = np.append(run_starts(byte_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    return boundaries[token_runs], boundaries[token_runs + 1]


def ngram_hashes(
    tokens: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each n-gram of `size` tokens, along with the per-text offsets.

    A text with fewer tokens produces one n-gram containing all of them; a text with no tokens produces none.
    """
    token_counts = np.diff(offsets)
    remaining = np.repeat(offsets[1:], token_counts) - np.arange(len(tokens))
    hashes = tokens.copy()
    for step in range(1, size):
        extended_hashes = hashes[:-step] * np.uint64(BASE) + tokens[step:]
        np.copyto(hashes[:-step], extended_hashes, where=remaining[:-step] > step)
    is_ngram_start = remaining >= size
    is_ngram_start[offsets[:-1][token_counts > 0]] = True
    return mix64(hashes[is_ngram_start]), lengths_to_offsets(
        np.maximum(token_counts - size + 1, token_counts > 0)
    )
