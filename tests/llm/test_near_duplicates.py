"""Test near-duplicate groups against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from saldoverk.llm.arrays import random_uint64
from saldoverk.llm.group_links import flood_fill
from saldoverk.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from saldoverk.llm.queries import near_duplicates
from saldoverk.llm.sketches import MinHash
from tests.llm.support import (
    EDGE_CASE_DOCS,
    Doc,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    create_docs_df,
    sort_rows,
    make_docs,
    generate_prose,
    load_shared_table,
    split_words,
)
from tests.support.comparing import data_folder, rows_of


def reference_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = [word.lower() for word in split_words(text)]
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_groups(docs: list[Doc], shingle_size: int) -> list[tuple]:
    shingle_sets = [reference_shingles(doc.text, shingle_size) for doc in docs]
    groups = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    component_ids = [
        min((docs[i].doc_id for i in group if docs[i].doc_id is not None), default=None)
        for group in groups
    ]
    return sort_rows(
        (doc.doc_id, len(shingles), component_id)
        for doc, shingles, component_id in zip(docs, shingle_sets, component_ids)
    )


def edited(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for i in Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_number_sequence(first: int, last: int) -> str:
    return " ".join(map(str, range(first, last + 1)))


def test_lsh_and_sketch_filters_keep_threshold_pairs_and_reject_dissimilar_pairs():
    minhash, n_pairs = MinHash(), 5000
    shingles = random_uint64(n_pairs * 120, seed=7).reshape(n_pairs, 120)
    offsets = 90 * np.arange(n_pairs)
    base, similar, dissimilar = (
        minhash.signatures(shingles[:, shift : shift + 90].ravel(), offsets)
        for shift in (0, 10, 30)
    )
    assert (minhash.buckets(base) == minhash.buckets(similar)).any(axis=1).all()
    assert minhash.may_be_alike(
        minhash.odd_sketches(base), minhash.odd_sketches(similar)
    ).all()
    assert not minhash.may_be_alike(
        minhash.odd_sketches(base), minhash.odd_sketches(dissimilar)
    ).any()

    hamming_distances = np.bitwise_count(
        minhash.odd_sketches(base) ^ minhash.odd_sketches(similar)
    ).sum(axis=1)
    jaccard_estimates = 1 + minhash.sketch_bits / (4 * minhash.samples) * np.log(
        1 - 2 * hamming_distances / minhash.sketch_bits
    )
    assert (
        jaccard_estimates.mean() == pytest.approx(0.8, abs=0.002)
        and jaccard_estimates.std() < 0.02
    )


def test_flood_fill_makes_one_comparison_per_duplicate():
    comparisons = []
    roots = flood_fill(
        np.repeat([0, 1], 500),
        lambda left, right: comparisons.extend(left) or np.ones(len(left), bool),
    )
    assert set(roots) == {0, 500} and len(comparisons) == 998


def test_grouping_handles_thresholds_transitive_matches_and_edge_cases(spark):
    texts = [
        make_number_sequence(1, 10),
        make_number_sequence(2, 11),
        make_number_sequence(101, 180),
        make_number_sequence(101, 201),
    ]
    texts += [
        make_number_sequence(1000 + 5 * step, 1060 + 5 * step)
        for step in Random(0).sample(range(30), 30)
    ]
    texts += [
        "One",
        "ONE ",
        "one one",
        "one one one",
        "É a",
        "é a",
        generate_prose(12, 80),
    ]
    docs = EDGE_CASE_DOCS + make_docs(texts)
    actual = rows_of(
        near_duplicate_groups(create_docs_df(spark, docs), MinHash(2)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == brute_force_groups(docs, 2)
    assert {(1, 9, 0), (3, 100, 3), (33, 60, 4)} <= set(actual)


def test_groups_much_larger_than_block_size_stay_connected(spark, as_if_large):
    original = generate_prose(1, 150)
    variant = edited(generate_prose(1, 150), 5, seed=999)
    texts = [edited(original, 1 + seed % 5, seed) for seed in range(150)] + [original]
    texts += [edited(variant, 1, seed) for seed in range(200, 240)] + [
        generate_prose(2, 50)
    ] * 100
    docs = make_docs(texts)
    groups_df = near_duplicate_groups(create_docs_df(spark, docs), block_rows=8)
    assert rows_of(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_groups(docs, 5)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = [
        *EDGE_CASE_DOCS,
        Doc(7, generate_prose(12, 80)),
        Doc(8, generate_prose(12, 80) + " more"),
        Doc(-9, generate_prose(9, 80) + " more"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_docs_df(spark, docs))
    )
    expected = [
        (doc.doc_id,)
        for doc in set(EDGE_CASE_DOCS) - {Doc(None, generate_prose(12, 80))}
    ] + [(7,)]
    assert rows_of(deduplicated_df, "doc_id") == sort_rows(expected)
    assert_conflicting_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("texts", [[], [None, "", ""]])
def test_input_without_words_keeps_all_rows(spark, texts):
    assert drop_near_duplicates(create_docs_df(spark, make_docs(texts))).count() == len(
        texts
    )


def test_query_matches_brute_force(spark):
    groups = brute_force_groups([Doc(**doc) for doc in load_shared_table("sf0.001")], 2)
    assert rows_of(near_duplicates(spark, data_folder("sf0.001"))) == [
        (*row, row[0] == row[2]) for row in groups
    ]
