"""Suffix sorting by bucket-pointer refinement, and the anchors (minimizers) that partition it across tasks.

All of this runs on executors. A window is a fixed-length substring starting at a given byte offset.
"""

from typing import NamedTuple

import numpy as np

from saldoverk.llm.arrays import CACHE_BYTES, PolynomialHash, run_starts

# Two pointers and a suffix index pack into one 64-bit word, so each refinement is a single integer sort.
_BITS = 21
_MASK = (1 << _BITS) - 1
_FIRST_GRAM = 5
MOST_BYTES = _MASK


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array to `depth` bytes and each suffix's bucket pointer (Schürmann and Stoye, 2007).

    A pointer is the array index where the suffix's bucket starts, so two suffixes of at least `depth` bytes
    share a pointer if and only if they share a prefix of that length. Suffixes are first bucketed by short
    q-grams. A bucket with a common prefix of k bytes is refined by sorting on the pointers at offset k.
    Pointers are updated in place, and sub-buckets reuse them to double the sorted prefix length.
    """
    if len(data) > MOST_BYTES:
        raise ValueError(f"At most {MOST_BYTES} bytes can be sorted at once")
    suffix_array = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, np.int64)

    def refine_buckets(
        positions: np.ndarray,
        suffixes: np.ndarray,
        keys: np.ndarray,
        prefix_length: int,
    ) -> None:
        packed = np.sort(keys << _BITS | suffixes)
        suffixes = packed & _MASK
        is_bucket_start = run_starts(packed >> _BITS)
        suffix_array[positions] = suffixes
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start)
        tied_idx = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        )
        if prefix_length < depth and len(tied_idx):
            suffixes = suffixes[tied_idx]
            offset = min(prefix_length, depth - prefix_length)
            keys = pointers[suffixes] << _BITS | pointers[suffixes + offset]
            refine_buckets(positions[tied_idx], suffixes, keys, prefix_length + offset)

    gram = min(_FIRST_GRAM, depth)
    gram_keys = np.zeros(len(data), np.int64)
    for offset in range(gram):
        gram_keys <<= 8
        gram_keys[: len(data[offset:])] |= data[offset:]
    refine_buckets(suffix_array.copy(), suffix_array.copy(), gram_keys, gram)
    return suffix_array, pointers[: len(data)]


class Runs(NamedTuple):
    """Runs of consecutive windows in a text that share an anchor. `places` counts its occurrences per run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    places: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> Runs:
    """Group each text's windows into runs by anchor, the minimum hash of a window's `gram`-byte substrings.

    The anchor depends only on the window's content, so identical windows have the same anchor.
    """
    width = length - gram + 1
    hasher = PolynomialHash(CACHE_BYTES + length)
    indices = np.arange(CACHE_BYTES + length, dtype=np.uint64)
    text_bounds = np.sort(np.concatenate([offsets, offsets - length + 1]))
    starts, anchors = [np.arange(0)], [indices[:0]]
    for chunk_start in range(0, len(data) - length + 1, CACHE_BYTES):
        hashes = hasher.windows(
            data[chunk_start : chunk_start + CACHE_BYTES + length - 1], gram
        )
        minimizers = _sliding_minimum(
            hashes & ~np.uint64(_MASK) | indices[: len(hashes)], width
        )
        is_boundary = run_starts(minimizers)
        is_boundary[
            text_bounds[
                slice(
                    *text_bounds.searchsorted(
                        [chunk_start, chunk_start + len(minimizers)]
                    )
                )
            ]
            - chunk_start
        ] = True
        starts.append(np.flatnonzero(is_boundary) + chunk_start)
        anchors.append(hashes[minimizers[starts[-1] - chunk_start] & _MASK])

    start = np.concatenate(starts)
    anchor = np.concatenate(anchors).view(np.int64)
    n_windows = np.diff(start, append=len(data) - length + 1)
    text_idx = offsets.searchsorted(start, "right") - 1
    valid = start + length <= offsets[text_idx + 1]
    text_idx, start, n_windows, anchor = (
        text_idx[valid],
        (start - offsets[text_idx])[valid],
        n_windows[valid],
        anchor[valid],
    )
    # In periodic text the same anchor recurs every few bytes. Merge these runs, up to a bounded length.
    group_starts = np.flatnonzero(run_starts(text_idx, anchor, start // length))
    occurrences = np.diff(group_starts, append=len(text_idx))
    return Runs(
        text_idx[group_starts],
        start[group_starts],
        np.add.reduceat(n_windows, group_starts),
        anchor[group_starts],
        occurrences,
    )
