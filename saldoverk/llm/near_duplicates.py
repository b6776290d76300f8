"""MinHash near-duplicate detection, with an odd sketch filter between LSH banding and exact verification.

1. Collapse texts with identical shingle sets into one node, regardless of the number of copies.
2. Compare the odd sketches of nodes that share an LSH bucket to build candidate clusters.
3. Shuffle each cluster's full shingle sets together once, and verify the pairs that pass the sketch filter.

No step materialises a list of pairs, and `group_links` splits any bucket or cluster too large for one task.
Cost is linear for groups of exact and near duplicates. It is quadratic, though distributed across tasks,
only for dissimilar texts that share a bucket.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from saldoverk.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    mix64,
    lengths_to_offsets,
    slice_batches_by_bytes,
)
from saldoverk.llm.corpus import ROW_KEY, null_to_empty, row_key, settled, resample_rows
from saldoverk.llm.group_links import PairPredicate, find_group_components
from saldoverk.llm.sketches import MinHash, shingle_sets

_BATCH_BYTES = 1 << 19
_BLOCK_BYTES = 16 << 20

_SIGNATURE_SCHEMA = "doc_id long, row_id long, row_hash long, n_shingles long, digest binary, buckets array<long>, sketch binary"


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for rows in slice_batches_by_bytes(
        batches, "text", _BATCH_BYTES, per_row=minhash.samples
    ):
        shingles, offsets = shingle_sets(rows["text"], minhash.shingle_words)
        sizes = np.diff(offsets)
        starts, nonempty_offsets = offsets[:-1][sizes > 0], lengths_to_offsets(
            sizes > 0
        )
        signatures = minhash.signatures(shingles, starts)
        digests = np.column_stack(
            [np.add.reduceat(hashes, starts) for hashes in (shingles, mix64(shingles))]
        )
        columns = {
            "n_shingles": sizes,
            "digest": binary_array(digests.ravel(), 2 * nonempty_offsets),
            "buckets": list_array(
                minhash.buckets(signatures).ravel().view(np.int64),
                minhash.bands * nonempty_offsets,
            ),
            "sketch": binary_array(
                minhash.odd_sketches(signatures).ravel(),
                minhash.sketch_bits // 64 * nonempty_offsets,
            ),
        }
        yield pa.record_batch(
            {name: rows[name] for name in ["doc_id", *ROW_KEY]} | columns
        )


def _with_shingle_sets(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for rows in slice_batches_by_bytes(batches, "text", _BATCH_BYTES):
        shingles = binary_array(*shingle_sets(rows["text"], minhash.shingle_words))
        yield rows.drop_columns(["text"]).append_column("shingles", shingles)


def _sketch_predicate(rows: pa.RecordBatch, minhash: MinHash) -> PairPredicate:
    sketches = np.require(
        flatten_bytes(rows["sketch"])[0].view(np.uint64), requirements="A"
    ).reshape(len(rows), -1)
    return lambda left, right: minhash.may_be_alike(sketches[left], sketches[right])


def _exact_jaccard_predicate(rows: pa.RecordBatch, minhash: MinHash) -> PairPredicate:
    data, offsets = flatten_bytes(rows["shingles"])
    shingles = np.split(data.view(np.uint64), offsets[1:-1] // 8)
    sketch_filter = _sketch_predicate(rows, minhash)

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = sketch_filter(left, right)
        pairs = zip(left[matches].tolist(), right[matches].tolist())
        matches[np.flatnonzero(matches)] = [
            minhash.are_alike(shingles[a], shingles[b]) for a, b in pairs
        ]
        return matches

    return are_similar


def _find_candidates(nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return nodes with an LSH collision, with their shared buckets and shingle sets. Most nodes are filtered out."""
    bands = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = settled(bands.groupBy("bucket").count().filter("count > 1"))
    # An original shares the most buckets with its copies, so it gets the highest centrality.
    colliding_nodes = (
        bands.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )
    candidates = settled(
        colliding_nodes.join(nodes.select("node", "sketch", *ROW_KEY), "node")
    )
    with_texts = candidates.join(texts, ROW_KEY).select(
        "node", "buckets", "centrality", "sketch", "text"
    )
    schema = "node long, buckets array<long>, centrality long, sketch binary, shingles binary"
    return settled(
        with_texts.dropDuplicates(["node"]).mapInArrow(
            partial(_with_shingle_sets, minhash=minhash), schema
        )
    )


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = 512
) -> DataFrame:
    """Return one row per document: doc_id, `ROW_KEY`, `n_shingles`, `component_id` and `is_first`.

    Text is split into words on ASCII whitespace, with A-Z lowercased; a text shorter than the shingle size
    forms one shingle. `component_id` is the smallest doc_id in a connected component of similar texts.
    Every edge is verified on the full sets of 64-bit shingle hashes. A task compares two blocks at a time,
    of about `block_rows` texts or 16 MB each.

    Null, empty and blank texts have no shingles and match nothing; long texts are not truncated. The
    similarity threshold is inclusive. `is_first` flags the row with the smallest id, nulls last; ties are
    broken by text hash, so only exact duplicate rows can share the flag. Empty input gives empty output.
    Other columns are not read.
    """
    texts = docs.select(
        col("doc_id").cast("long"), *row_key(), null_to_empty().alias("text")
    )
    signatures = settled(
        texts.mapInArrow(
            partial(_compute_signatures, minhash=minhash), _SIGNATURE_SCHEMA
        )
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_hash")
    nodes = settled(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(sort_key).alias("first"),
            any_value(struct(*ROW_KEY, "buckets", "sketch")).alias("text"),
        )
        .select(
            monotonically_increasing_id().alias("node"), "digest", "first", "text.*"
        )
    )

    candidates = _find_candidates(nodes, texts, minhash).withColumn(
        "load", lit(1 / block_rows)
    )
    bucket_members = candidates.select(
        explode("buckets").alias("group"), "node", "centrality", "load", "sketch"
    )
    clusters = find_group_components(
        bucket_members, partial(_sketch_predicate, minhash=minhash)
    ).withColumnRenamed("component", "group")
    load = greatest("load", length("shingles") / _BLOCK_BYTES)
    cluster_members = (
        candidates.drop("buckets").withColumn("load", load).join(clusters, "node")
    )
    verified_components = find_group_components(
        cluster_members, partial(_exact_jaccard_predicate, minhash=minhash)
    )

    component = coalesce("component", "node").alias("component")
    labelled_nodes = settled(
        nodes.join(verified_components, "node", "left").select(
            "digest", "first", component
        )
    )
    representatives = settled(
        labelled_nodes.groupBy("component").agg(F.min("first").alias("first"))
    )
    first_key = coalesce("first", sort_key)
    return signatures.join(
        labelled_nodes.drop("first").join(representatives, "component"),
        "digest",
        "left",
    ).select(
        "doc_id",
        *ROW_KEY,
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one copy of the first row in each `near_duplicate_groups` group, with the columns unchanged."""
    representatives = (
        near_duplicate_groups(docs, minhash).filter("is_first").groupBy(*ROW_KEY)
    )
    return resample_rows(
        docs, representatives.agg(count("*").alias("rows"), lit(1).alias("copies"))
    )
