"""SentencePiece encoding by a batched Viterbi search in numpy, and decoding.

Texts are cut into words wherever no piece can span the cut. The distinct words of one length then advance
together, a character at a time: the hashes of the substrings that end there probe the sorted piece keys,
and a vectorised maximum stores each word's best last piece as its backpointer.

A unigram model scores a path by its pieces. A BPE model's scores are merge ranks, which do not add up, so
there a path is scored by its transitions: impossible unless merging would leave the two pieces side by
side. Either way the ids are those of the sentencepiece library, but for unigram paths that tie within rounding.
"""

from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from saldoverk.llm.arrays import (
    BASE,
    CACHE_BYTES,
    binary_array,
    slice_by_bytes,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from saldoverk.llm.corpus import null_to_empty, broadcast_model, with_struct_fields
from saldoverk.llm.piece_vocabulary import (
    NO_PIECE,
    CachedMergeCompatibility,
    Vocabulary,
    read_vocabulary,
)

# A numpy step per character only pays with many words of that length. A longer word, such as a megabyte
# of one letter, is searched by itself, and the substrings of a stretch of it are probed together instead.
MAX_BATCHED_LENGTH = 256
SEGMENT_SIZE = 4096

_BATCH_BYTES = 8 << 20
_WORDS_PER_SEARCH = 8192


class PieceCodec:
    """Encodes and decodes Arrow arrays inside one task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.library = SentencePieceProcessor(model_proto=vocabulary.model)
        self.surfaces = pa.array(vocabulary.surfaces, pa.binary())
        self.merge_order = vocabulary.merge_order and CachedMergeCompatibility(
            vocabulary.merge_order
        )
        self.reach = int(vocabulary.lengths.max())

    def _backpointers(self, words: np.ndarray) -> np.ndarray:
        """The last piece of the best path through each prefix of each word. Words are columns of code points."""
        length, count = words.shape
        every_word = np.arange(count)
        best = np.zeros((length + 1, count), np.float32)
        back = np.full((length + 1, count), NO_PIECE, np.int32)
        hashes = np.zeros((length, count), np.uint64)
        for end in range(1, length + 1):
            starts = slice(max(end - self.reach, 0), end)
            hashes[starts] += words[end - 1] + np.uint64(1)
            hashes[starts] *= np.uint64(BASE)
            pieces = self.vocabulary.pieces.probe(hashes[starts])
            totals = best[starts] + self.vocabulary.scores.take(pieces)
            if self.merge_order:
                joints = np.flatnonzero((totals > -np.inf) & (back[starts] != NO_PIECE))
                allowed = self.merge_order.can_follow(
                    back[starts].take(joints), pieces.take(joints)
                )
                totals.put(joints[~allowed], -np.inf)
            choice = totals.argmax(axis=0)
            best[end], back[end] = (
                totals[choice, every_word],
                pieces[choice, every_word],
            )
        return back

    def _substring_pieces(self, letters: np.ndarray) -> np.ndarray:
        """The piece of each length, from 1, that starts at each place. The last row, past the end, has none."""
        pieces = np.full((len(letters) + 1, self.reach), NO_PIECE, np.int32)
        hashes = np.zeros(len(letters), np.uint64)
        for step in range(min(self.reach, len(letters))):
            hashes = (
                hashes[: len(letters) - step] + letters[step:] + np.uint64(1)
            ) * np.uint64(BASE)
            pieces[: len(hashes), step] = self.vocabulary.pieces.probe(hashes)
        return pieces

    def _barred_pairs(self, pieces: np.ndarray, followers: np.ndarray) -> set[int]:
        """Of each piece and its row of followers, the pairs that merging never leaves, as `left << 32 | right`."""
        if not self.merge_order:
            return set()
        pairs = np.unique(
            (pieces[:, None].astype(np.int64) << 32 | followers)[followers != NO_PIECE]
        )
        return set(
            pairs[
                ~self.merge_order.can_follow(pairs >> 32, pairs & 0xFFFFFFFF)
            ].tolist()
        )

    def _lone_backpointers(self, word: np.ndarray) -> np.ndarray:
        """One word's column of `_backpointers`, without a numpy step per character."""
        best = array("f", [0]) + array("f", [-np.inf]) * len(word)
        back = array("i", [NO_PIECE]) * (len(word) + 1)
        for first in range(0, len(word), SEGMENT_SIZE):
            # Looking back shows the pieces that this stretch's first ones may follow.
            low = max(first - self.reach, 0)
            table = self._substring_pieces(
                word[low : first + SEGMENT_SIZE + self.reach]
            )
            places, steps = np.nonzero(table != NO_PIECE)
            pieces = table[places, steps]
            starts = low + places
            barred = self._barred_pairs(pieces, table[places + steps + 1])
            own = (first <= starts) & (starts < first + SEGMENT_SIZE)
            matches = (
                starts,
                starts + steps + 1,
                pieces,
                self.vocabulary.scores.take(pieces),
            )
            for start, end, piece, score in zip(
                *(column[own].tolist() for column in matches)
            ):
                if (total := best[start] + score) > best[end] and (
                    back[start] << 32 | piece
                ) not in barred:
                    best[end], back[end] = total, piece
        return np.asarray(back)

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """In the shape of `words`: each piece of the best path at its last character, else `NO_PIECE`."""
        if len(words) <= MAX_BATCHED_LENGTH:
            back = self._backpointers(words)
        else:
            back = np.column_stack([self._lone_backpointers(word) for word in words.T])
        paths = np.full(words.shape, NO_PIECE, np.int32)
        ends = np.full(words.shape[1], len(words))
        going = np.arange(words.shape[1])
        while len(going):
            pieces = paths[ends - 1, going] = back[ends, going]
            ends = ends - self.vocabulary.lengths[pieces]
            ends, going = ends[ends > 0], going[ends > 0]
        return paths

    def _encode_words(self, codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The ids of each word."""
        lengths = np.diff(offsets)
        ids = np.full(len(codes), NO_PIECE, np.int32)
        for length in np.unique(lengths):
            starts = offsets[:-1][lengths == length]
            for first in range(0, len(starts), _WORDS_PER_SEARCH):
                places = (
                    starts[first : first + _WORDS_PER_SEARCH]
                    + np.arange(length)[:, None]
                )
                ids[places] = self._best_paths(codes[places])

        # A character that no piece holds is a word by itself, spelt in bytes if the model has them.
        unknown = offsets[:-1][(lengths == 1) & (ids[offsets[:-1]] == NO_PIECE)]
        spellings = [self._spelling(chr(code)) for code in codes[unknown].tolist()]
        repeats = (ids != NO_PIECE).astype(np.int64)
        repeats[unknown] = list(map(len, spellings))
        ids = np.repeat(ids, repeats)
        ids[ids == NO_PIECE] = [number for spelling in spellings for number in spelling]
        return list_array(ids, lengths_to_offsets(repeats)[offsets])

    def _spelling(self, character: str) -> list[int]:
        byte_ids = self.vocabulary.byte_ids
        return (
            [byte_ids[byte] for byte in character.encode()]
            if byte_ids
            else [self.vocabulary.unknown_id]
        )

    def _word_cuts(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        neighbours = self.vocabulary.neighbours
        cuts = np.ones(len(codes) + 1, bool)
        for start in range(0, len(codes), CACHE_BYTES):
            letters = self.vocabulary.letters.take(
                codes[start : start + CACHE_BYTES + 1], mode="clip"
            )
            cuts[start + 1 : start + len(letters)] = ~neighbours.take(
                letters[:-1] * len(neighbours) + letters[1:]
            )
        cuts[offsets] = True
        return np.flatnonzero(cuts)

    def encode(self, texts: pa.Array) -> pa.Array:
        normal = [self.library.normalize(text) for text in texts.to_pylist()]
        codes = np.frombuffer("".join(normal).encode("utf-32-le"), np.uint32)
        offsets = lengths_to_offsets(list(map(len, normal)))
        cuts = self._word_cuts(codes, offsets)
        words = binary_array(codes, cuts).dictionary_encode()
        distinct, bounds = flatten_bytes(words.dictionary)
        pieces = self._encode_words(distinct.view(np.uint32), bounds // 4).take(
            words.indices
        )
        ids = pieces.values.to_numpy()
        starts = pieces.offsets.to_numpy()[np.searchsorted(cuts, offsets)]

        # A run of unknown characters within a text is one unknown piece.
        unknown = np.flatnonzero(ids == self.vocabulary.unknown_id)
        surplus = np.setdiff1d(unknown[1:][np.diff(unknown) == 1], starts)
        return list_array(
            np.delete(ids, surplus), starts - np.searchsorted(surplus, starts)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        offsets = ids.offsets.to_numpy()
        joined = pc.binary_join(
            list_array(self.surfaces.take(ids.flatten()), offsets - offsets[0]), b""
        )
        added = b" " if self.vocabulary.adds_space else b""
        return pa.array(
            [
                text.removeprefix(added).decode(errors="replace")
                for text in joined.to_pylist()
            ],
            pa.string(),
        )


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `token_ids`, without begin or end marks, `n_tokens`, and `round_trips`: whether they decode to the text.

    They do unless the model's normaliser changed it, it has characters that the model cannot spell, or it
    holds U+2581, which stands for a space.

    A null text is encoded as the empty one, to no ids, and a long one is encoded whole. Equal scores are
    settled as in the library. Each row is encoded by itself, so repeated rows agree and an empty table
    stays empty. Other columns pass through, null or not, unless an output replaces them.
    """
    vocabulary = broadcast_model(
        docs.sparkSession, read_vocabulary(Path(model_path).read_bytes())
    )

    @arrow_udf("struct<token_ids: array<int>, n_tokens: long, round_trips: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(vocabulary())
        for batch in batches:
            for texts in slice_by_bytes(batch, _BATCH_BYTES):
                ids = codec.encode(texts)
                columns = [
                    ids,
                    ids.value_lengths().cast(pa.int64()),
                    pc.equal(codec.decode(ids), texts),
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["token_ids", "n_tokens", "round_trips"]
                )

    return with_struct_fields(docs, encode(null_to_empty()))


def decode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Set `text` from `token_ids`.

    Null ids are skipped, so a null or empty list gives the empty text. Begin and end marks give nothing,
    bytes that are not UTF-8 give U+FFFD, and an id that the model lacks is an error.
    """
    vocabulary = broadcast_model(
        docs.sparkSession, read_vocabulary(Path(model_path).read_bytes())
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(PieceCodec(vocabulary()).decode, batches)

    return docs.withColumn(
        "text", decode(coalesce(array_compact("token_ids"), F.array()))
    )
