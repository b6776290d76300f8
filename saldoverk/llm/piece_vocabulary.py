"""A SentencePiece vocabulary stored as arrays for vectorised lookups during batched search."""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import copysign

import numpy as np
from sentencepiece import SentencePieceProcessor

from saldoverk.llm.arrays import BASE

SPACE = "▁"
NO_PIECE = -1

_DIRECTORY_BITS = 20


def piece_hash(piece: str) -> int:
    """Hash the code points with Horner's rule, so a substring's hash can be extended one character at a time."""
    value = 0
    for character in piece:
        value = (value + ord(character) + 1) * BASE % (1 << 64)
    return value


class SortedKeys:
    """A lookup table of sorted 64-bit keys. A directory on the high bits starts each probe near its key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], NO_PIECE).astype(np.int32)
        prefixes = np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << (
            64 - _DIRECTORY_BITS
        )
        self.directory = np.searchsorted(self.keys, prefixes).astype(
            np.min_scalar_type(len(keys))
        )

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or `NO_PIECE` if it is missing."""
        flat_hashes = hashes.ravel()
        positions = self.directory.take(
            (flat_hashes >> (64 - _DIRECTORY_BITS)).view(np.int64)
        ).astype(np.int64)
        pending = np.flatnonzero(self.keys.take(positions) < flat_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.keys[positions[pending]] < flat_hashes[pending]]
        return np.where(
            self.keys.take(positions) == flat_hashes,
            self.values.take(positions),
            NO_PIECE,
        ).reshape(hashes.shape)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.uint64) << 32 | right.astype(np.uint64)) * np.uint64(BASE)


class MergeCompatibility:
    """Checks which pieces can be adjacent in a BPE encoding.

    A piece sequence is a valid BPE encoding if and only if each adjacent pair, encoded on its own, yields the
    same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A pair is tested by
    replaying both pieces' merges in score order and checking for a higher-priority merge across the boundary.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        shape = (len(scores), max(map(len, ids)))
        self.scores = scores
        self.next_score = np.full(shape, -np.inf, np.float32)
        self.first = np.zeros(shape, np.int32)
        self.last = np.zeros(shape, np.int32)
        self.is_reachable = np.zeros(len(scores), bool)
        score_by_piece = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        for piece, piece_id in ids.items():
            parts = list(piece)
            for step in range(len(piece)):
                self.first[piece_id, step], self.last[piece_id, step] = (
                    ids[parts[0]],
                    ids[parts[-1]],
                )
                merge_scores = [
                    score_by_piece.get(a + b, -np.inf) for a, b in pairwise(parts)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                index = merge_scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
                self.next_score[piece_id, step] = best_score
            self.is_reachable[piece_id] = len(parts) == 1

        splits = [
            (piece[:index], piece[index:])
            for piece in ids
            for index in range(1, len(piece))
        ]
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in splits if a in ids and b in ids]
        ).reshape(-1, 3)
        self.joined = SortedKeys(_pair_keys(merges[:, 0], merges[:, 1]), merges[:, 2])

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        allowed = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        # Indices into the flattened tables: the piece's row offset plus the number of merges applied.
        left = left * self.first.shape[1]
        right = right * self.first.shape[1]
        while len(pairs):
            left_scores = self.next_score.take(left)
            right_scores = self.next_score.take(right)
            boundary_scores = self.scores[
                self.joined.probe(
                    _pair_keys(self.last.take(left), self.first.take(right))
                )
            ]
            # Score ties go to the leftmost merge.
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            allowed[pairs[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left_merges = left_scores >= right_scores
            pairs = pairs[active]
            left = (left + left_merges)[active]
            right = (right + ~left_merges)[active]
        return allowed


class CachedMergeCompatibility:
    """A fixed-size cache for `MergeCompatibility.can_follow`, since the same pairs recur in text."""

    def __init__(self, compatibility: MergeCompatibility):
        self.order = compatibility
        self.keys = np.ones(1 << _DIRECTORY_BITS, np.uint64)
        self.allowed = np.zeros(1 << _DIRECTORY_BITS, bool)

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        slots = (keys >> (64 - _DIRECTORY_BITS)).view(np.int64)
        allowed = self.allowed.take(slots)
        misses = np.flatnonzero(self.keys.take(slots) != keys)
        allowed[misses] = self.order.can_follow(left[misses], right[misses])
        self.keys[slots[misses]], self.allowed[slots[misses]] = (
            keys[misses],
            allowed[misses],
        )
        return allowed


@dataclass(frozen=True)
class Vocabulary:
    """A model's lookup tables. Arrays indexed by piece id end with a sentinel entry for `NO_PIECE`."""

    model: bytes
    pieces: SortedKeys
    scores: np.ndarray
    lengths: np.ndarray
    merge_order: MergeCompatibility | None
    # `neighbours[letters[a], letters[b]]` is true if code point b directly follows a in any piece.
    letters: np.ndarray
    neighbours: np.ndarray
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    adds_space: bool


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect BPE by trying unigram-only n-best encoding, since the library does not expose the model type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False


def _piece_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return piece.replace(SPACE, " ").encode()


@lru_cache(maxsize=2)
def read_vocabulary(model: bytes) -> Vocabulary:
    """From a serialised unigram or BPE model. One with user-defined symbols, which bypass the search, is refused."""
    processor = SentencePieceProcessor(model_proto=model)
    all_ids = range(processor.vocab_size())
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = {
        processor.id_to_piece(piece_id): piece_id
        for piece_id in all_ids
        if not any(check(piece_id) for check in special_checks)
    }
    normal_ids = list(ids.values())

    scores, lengths = np.full(len(all_ids) + 1, -np.inf, np.float32), np.ones(
        len(all_ids) + 1, np.int64
    )
    scores[normal_ids], lengths[normal_ids] = processor.get_score(normal_ids), list(
        map(len, ids)
    )
    # Trained pieces never score +0.0, and each of their characters is also in the vocabulary.
    if (
        any(score == 0 and copysign(1, score) > 0 for score in scores.tolist())
        or not set("".join(ids)) <= ids.keys()
    ):
        raise ValueError("Models with user-defined symbols are not supported")

    merge_order = MergeCompatibility(ids, scores) if _is_bpe(processor) else None
    if merge_order:
        scores = np.where(merge_order.is_reachable, 0, -np.inf).astype(np.float32)

    char_bigrams = np.array(
        sorted({pair for piece in ids for pair in pairwise(map(ord, piece))}), np.int64
    ).reshape(-1, 2)
    alphabet = np.unique(char_bigrams)
    letters = np.zeros(alphabet.max(initial=0) + 2, np.int32)
    letters[alphabet] = np.arange(1, len(alphabet) + 1)
    neighbours = np.zeros((len(alphabet) + 1,) * 2, bool)
    neighbours[letters[char_bigrams[:, 0]], letters[char_bigrams[:, 1]]] = True

    return Vocabulary(
        model=model,
        pieces=SortedKeys(
            np.array(list(map(piece_hash, ids)), np.uint64), np.array(normal_ids)
        ),
        scores=scores,
        lengths=lengths,
        merge_order=merge_order,
        letters=letters,
        neighbours=neighbours,
        surfaces=[_piece_bytes(processor, piece_id) for piece_id in all_ids],
        byte_ids=[piece_id for piece_id in all_ids if processor.is_byte(piece_id)],
        unknown_id=processor.unk_id(),
        adds_space=processor.normalize("a").startswith(SPACE),
    )
