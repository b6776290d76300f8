"""Shingling, MinHash LSH banding and odd sketches. All of this runs on executors.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by two sets
cancel out when their sketches are XORed, so the remaining bits reflect only the differences. This makes
the sketch most accurate at high similarities.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, exp, log, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from saldoverk.llm.arrays import (
    flatten_bytes,
    ngram_hashes,
    hash_spans,
    is_space,
    lower_ascii_bytes,
    mix64,
    lengths_to_offsets,
    random_uint64,
    run_starts,
    token_spans,
)


@dataclass(frozen=True)
class MinHash:
    """Detects near-duplicates: texts whose `shingle_words`-word shingles have Jaccard similarity >= `percent`%.

    The LSH bands and the sketches are each sized for a false negative rate of about `miss_rate` at the
    threshold. The rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    band_rows: int = 6
    samples: int = 512
    sketch_bits: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent < 100
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "percent must be from 1 to 99, shingle_words positive and sketch_bits a multiple of 64"
            )
        if self.bands * self.band_rows > self.samples:
            raise ValueError(f"{self.bands} bands need more samples or fewer band_rows")

    @property
    def bands(self) -> int:
        return ceil(
            log(self.miss_rate) / log(1 - (self.percent / 100) ** self.band_rows)
        )

    @property
    def most_odd_bits(self) -> int:
        """The maximum plausible Hamming distance between the sketches of two near-duplicates.

        With k samples and z of n bits differing, the estimated similarity is 1 + n / (4k) * ln(1 - 2z / n).
        This is z at the similarity threshold, plus a margin for variance from sampling and bit collisions.
        """
        jaccard_distance = 1 - self.percent / 100
        load_factor = 2 * self.samples * jaccard_distance / self.sketch_bits
        mean = self.sketch_bits * (1 - exp(-2 * load_factor)) / 2
        sampling_variance = (
            4
            * self.samples
            * jaccard_distance
            * (1 - jaccard_distance)
            * exp(-4 * load_factor)
        )
        collision_variance = (
            self.sketch_bits * (1 - (1 + 4 * load_factor) * exp(-4 * load_factor)) / 4
        )
        return ceil(
            mean
            + NormalDist().inv_cdf(1 - self.miss_rate)
            * sqrt(sampling_variance + collision_variance)
        )

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one MinHash signature row per non-empty set, from its minimum hash under each permutation."""
        values = (shingles >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.samples, len(starts)), np.uint32)
        for sample, multiplier in zip(
            min_hashes, random_uint64(self.samples, self.seed).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=sample
            )
        return mix64(
            np.ascontiguousarray(min_hashes.T)
            + (np.arange(self.samples, dtype=np.uint64) << 32)
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        banded = signatures[:, : self.bands * self.band_rows].reshape(
            -1, self.bands, self.band_rows
        )
        return banded.sum(axis=2)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        bit_idx = (signatures % self.sketch_bits).view(
            np.int64
        ) + self.sketch_bits * np.arange(len(signatures))[:, None]
        flip_counts = np.bincount(
            bit_idx.ravel(), minlength=self.sketch_bits * len(signatures)
        )
        return (
            np.packbits(flip_counts.astype(np.uint8) & 1)
            .view(np.uint64)
            .reshape(-1, self.sketch_bits // 64)
        )

    def may_be_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a row-wise mask of the odd sketch pairs that are candidates for an exact comparison."""
        return np.bitwise_count(left ^ right).sum(axis=1) <= self.most_odd_bits

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sorted sets meets the threshold."""
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    data, offsets = flatten_bytes(texts)
    starts, ends = token_spans(~is_space(data), offsets)
    word_hashes = hash_spans(lower_ascii_bytes(data), starts, ends)
    shingles, shingle_offsets = ngram_hashes(
        word_hashes, np.searchsorted(starts, offsets), shingle_words
    )
    for start, stop in pairwise(shingle_offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = run_starts(shingles)
    is_first_occurrence[shingle_offsets[shingle_offsets < len(shingles)]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[shingle_offsets],
    )
