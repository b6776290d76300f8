"""Exact substring deduplication with a distributed suffix array (based on Lee et al., 2022).

A global suffix sort would shuffle many times the size of the corpus. Identical windows share an anchor
(a minimizer: a q-gram selected by content), so the suffix array is built per anchor instead:

1. Count anchors. A window whose anchor occurs only once is unique. This resolves most windows.
2. Group the remaining windows into text fragments, one per run with the same anchor. Identical fragments
   are deduplicated and counted before the shuffle.
3. Sort the suffixes of each anchor's fragments by bucket-pointer refinement on the raw bytes.
   Skewed anchors are first split by re-anchoring on longer q-grams.

Each step emits the unique windows, which belong to exactly one row, so no result is joined back to the many
rows that share a passage. Hashes are only used for partitioning: collisions affect performance, not correctness.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, collect_list, flatten

from saldoverk.frames import union_all
from saldoverk.llm.arrays import (
    binary_array,
    split_ranges_by_size,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    owners,
    slice_batches_by_bytes,
    run_starts,
    token_spans,
    rebatch_by_key,
)
from saldoverk.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    null_to_empty,
    row_key,
    settled,
    unique_column_name,
    with_struct_fields,
)
from saldoverk.llm.suffix_array import MOST_BYTES, anchored_runs, sort_suffixes

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES = 1 << 20
_SORTED_BYTES = 1 << 16

# A window range is packed into a long: start offset in the high 32 bits, window count in the low 32 bits.
_RANGE_SCHEMA = "row_id long, row_hash long, range long"
_FRAGMENT_SCHEMA = (
    "row_id long, row_hash long, start long, copies long, anchor long, bytes binary"
)


def _build_keyed_batch(
    batch: pa.RecordBatch, indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(indices) for name in ROW_KEY} | columns
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _extract_anchors(
    batches: Batches, length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, "text", _BATCH_BYTES):
        runs = anchored_runs(*flatten_bytes(batch["text"]), length, gram)
        yield _build_keyed_batch(
            batch,
            runs.text,
            range=runs.start << 32 | runs.windows,
            anchor=runs.anchor,
            places=runs.places,
        )


def _uncovered_windows(
    offsets: np.ndarray, ranges: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and flat-buffer start and end of each run of windows not covered by `ranges`."""
    packed = ranges.flatten().to_numpy()
    starts = offsets[owners(ranges.offsets.to_numpy())] + (packed >> 32)
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    gap_starts = np.sort(
        np.concatenate([[0], starts + (packed & 0xFFFFFFFF), offsets[1:]])
    )[:-1]
    gap_ends = np.sort(np.concatenate([starts, start_limits]))
    nonempty = gap_starts < gap_ends
    return (
        offsets.searchsorted(gap_starts[nonempty], "right") - 1,
        gap_starts[nonempty],
        gap_ends[nonempty] + length - 1,
    )


def _split_into_fragments(
    batches: Batches, length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Split text spans or coarser fragments into one fragment per run of windows with the same anchor."""
    for batch in slice_batches_by_bytes(batches, "bytes", _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["bytes"])
        runs = anchored_runs(data, offsets, length, gram)
        starts = offsets[runs.text] + runs.start
        yield _build_keyed_batch(
            batch,
            runs.text,
            start=batch["start"].to_numpy()[runs.text] + runs.start,
            copies=batch["copies"].take(runs.text),
            anchor=runs.anchor,
            bytes=_slice_bytes(data, starts, starts + runs.windows + length - 1),
        )


def _candidate_fragments(
    batches: Batches, length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, "text", _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        text_idx, starts, ends = _uncovered_windows(offsets, batch["ranges"], length)
        candidate_spans = _build_keyed_batch(
            batch,
            text_idx,
            start=starts - offsets[text_idx],
            copies=np.ones_like(text_idx),
            bytes=_slice_bytes(data, starts, ends),
        )
        yield from _split_into_fragments([candidate_spans], length, gram)


def _unique_windows(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows in singleton suffix array buckets. Fragments must be sorted by anchor."""
    for batch in rebatch_by_key(batches, "anchor"):
        group_bounds = np.flatnonzero(
            np.append(run_starts(batch["anchor"].to_numpy()), True)
        )
        for first, last in split_ranges_by_size(
            flatten_bytes(batch["bytes"])[1][group_bounds], _SORTED_BYTES
        ):
            chunk = batch[group_bounds[first] : group_bounds[last]]
            data, offsets = flatten_bytes(chunk["bytes"])
            fragment_idx = owners(offsets)
            copies = chunk["copies"].to_numpy()[fragment_idx] * (
                np.arange(len(data)) + length <= offsets[1:][fragment_idx]
            )
            _, pointers = sort_suffixes(data, length)
            starts, ends = token_spans(
                (copies == 1) & (np.bincount(pointers, copies)[pointers] == 1), offsets
            )
            starts_in_text = (chunk["start"].to_numpy() - offsets[:-1])[
                fragment_idx[starts]
            ] + starts
            yield _build_keyed_batch(
                chunk,
                fragment_idx[starts],
                range=starts_in_text << 32 | (ends - starts),
            )


def _gram_lengths(length: int) -> list[int]:
    """Return q-gram lengths from a quarter window to a full one. Each step divides the remaining gap by four."""
    gram_lengths = [max(length // 4, 1)]
    while gram_lengths[-1] < length:
        gram_lengths.append(length - (length - gram_lengths[-1]) // 4)
    return gram_lengths


def _split_skewed_anchors(
    fragments: DataFrame, length: int, anchor_bytes: int
) -> Iterator[DataFrame]:
    """Yield deduplicated fragments, splitting anchors until none exceeds `anchor_bytes`.

    Once the q-gram spans the whole window, each anchor has a single fragment.
    """
    for gram in [*_gram_lengths(length)[1:], None]:
        # The location is only used for fragments that occur once, so a per-column min is safe.
        location_aggs = (F.min(name).alias(name) for name in [*ROW_KEY, "start"])
        deduplicated = settled(
            fragments.groupBy("anchor", "bytes").agg(
                F.sum("copies").alias("copies"), *location_aggs
            )
        )
        anchor_sizes = deduplicated.groupBy("anchor").agg(
            F.sum(F.length("bytes")).alias("size")
        )
        if (
            gram is None
            or (
                skewed_anchors := settled(
                    anchor_sizes.filter(col("size") > anchor_bytes)
                )
            ).isEmpty()
        ):
            yield deduplicated
            return
        yield deduplicated.join(skewed_anchors, "anchor", "left_anti")
        split_fn = partial(_split_into_fragments, length=length, gram=gram)
        fragments = deduplicated.join(skewed_anchors, "anchor", "left_semi").mapInArrow(
            split_fn, _FRAGMENT_SCHEMA
        )


def _unique_ranges(docs: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return `ROW_KEY` and the `ranges` of windows that occur exactly once. Texts with none are omitted."""
    texts = docs.select(*row_key(), null_to_empty().alias("text"))
    window_kwargs = {"length": length, "gram": _gram_lengths(length)[0]}
    singleton_ranges = settled(
        texts.mapInArrow(
            partial(_extract_anchors, **window_kwargs),
            f"{_RANGE_SCHEMA}, anchor long, places long",
        )
        .groupBy("anchor")
        .agg(
            F.sum("places").alias("places"),
            *(F.min(name).alias(name) for name in [*ROW_KEY, "range"]),
        )
        .filter("places = 1")
        # A text's ranges are spread across partitions, so map-side aggregation would not shrink the shuffle.
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(collect_list("range").alias("ranges"))
    )
    fragments = (
        texts.join(singleton_ranges, ROW_KEY, "left")
        .withColumn("ranges", coalesce("ranges", array()))
        .mapInArrow(partial(_candidate_fragments, **window_kwargs), _FRAGMENT_SCHEMA)
    )
    suffix_array_ranges = (
        union_all(_split_skewed_anchors(fragments, length, anchor_bytes))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_unique_windows, length=length), _RANGE_SCHEMA)
        .select(*ROW_KEY, array("range").alias("ranges"))
    )
    ranges_by_text = singleton_ranges.unionByName(suffix_array_ranges).groupBy(*ROW_KEY)
    return settled(ranges_by_text.agg(flatten(collect_list("ranges")).alias("ranges")))


def _align_to_char_boundaries(
    data: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    padded = np.append(data, np.uint8(0))
    for _ in range(3):
        positions = positions + step * (padded[positions] & 0xC0 == 0x80)
    return positions


def _remove_repeated_spans(
    texts: pa.Array, unique_ranges: pa.Array, length: int, whole_characters: bool
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    text_idx, starts, ends = _uncovered_windows(offsets, unique_ranges, length)
    if whole_characters:
        starts = _align_to_char_boundaries(data, starts, -1)
        ends = _align_to_char_boundaries(data, ends, 1)
    is_span_start = run_starts(text_idx)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    text_idx = text_idx[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
    )
    span_offsets = text_idx.searchsorted(np.arange(len(offsets)))
    removed_offsets = lengths_to_offsets(ends - starts)[span_offsets]
    kept_bytes, _ = flatten_bytes(
        _slice_bytes(data, np.append(0, ends), np.append(starts, len(data)))
    )
    columns = [
        list_array(spans, span_offsets),
        np.diff(removed_offsets),
        binary_array(kept_bytes, offsets - removed_offsets),
    ]
    return pa.StructArray.from_arrays(
        columns, ["removed_spans", "n_removed", "kept_bytes"]
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    anchor_bytes: int = 1 << 20,
) -> DataFrame:
    """Add `removed_spans` (UTF-8 byte start and end offsets), `n_removed` and the remaining `kept_bytes`.

    A byte is removed if it lies in a substring of `min_bytes` that occurs anywhere else in the input,
    including overlapping occurrences in the same text. Matches never cross text boundaries, and every
    occurrence is removed. With `whole_characters`, spans expand to character boundaries so that the output
    is valid UTF-8. Each task sorts at most `anchor_bytes` at a time.

    Null text is treated as empty, texts shorter than `min_bytes` are unchanged, and long texts are searched
    in full. Duplicate rows match each other and have their text removed; null or duplicate IDs have no
    effect. Empty input gives empty output. Other columns are preserved unless an output overwrites them.
    """
    if not 1 <= min_bytes <= anchor_bytes // 3 <= MOST_BYTES // 3:
        raise ValueError(
            f"anchor_bytes must be from three times min_bytes to {MOST_BYTES}"
        )

    @arrow_udf(
        "struct<removed_spans: array<struct<start: long, end: long>>, n_removed: long, kept_bytes: binary>"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        record_batches = (
            pa.record_batch(list(columns), ["text", "ranges"]) for columns in batches
        )
        for batch in slice_batches_by_bytes(record_batches, "text", _BATCH_BYTES):
            yield _remove_repeated_spans(
                batch["text"], batch["ranges"], min_bytes, whole_characters
            )

    ranges_col = unique_column_name(docs, "ranges")
    with_ranges = join_on_row_key(
        docs,
        _unique_ranges(docs, min_bytes, anchor_bytes).withColumnRenamed(
            "ranges", ranges_col
        ),
    )
    return with_struct_fields(
        with_ranges, remove_spans_udf(null_to_empty(), coalesce(ranges_col, array()))
    ).drop(ranges_col)
