"""Test the knapsack solver against brute force, and mixing targets against iterative water-filling."""

from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from saldoverk.llm.mixing import (
    apply_mix,
    bounded_knapsack,
    fit_budget,
    fixed_weights,
    plan_mix,
)
from saldoverk.llm.queries import source_mix, training_mix
from tests.llm.support import (
    EDGE_CASE_DOCS,
    Doc,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    create_docs_df,
    generate_prose,
    load_shared_table,
    split_words,
)
from tests.support.comparing import data_folder, rows_of


def reference_mixing_targets(docs: list[Doc]) -> dict[str | None, float]:
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        level = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source: 2 * size
            for source, size in sizes.items()
            if source not in capped and level * weights[source] > 2 * size
        }
        if not over_cap:
            return {
                source: capped.get(source, level * weight)
                for source, weight in weights.items()
            }
        capped |= over_cap


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 300),
)
def test_knapsack_finds_closest_sum(histogram, budget):
    lengths = np.array(list(histogram), np.int64)
    counts = np.array(list(histogram.values()), np.int64)
    selected_counts = bounded_knapsack(lengths, counts, budget, seed=0)
    subset_sums = {
        sum(lengths * choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
    assert lengths @ selected_counts == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_fit_budget_is_exact_and_proportional_for_trillions_of_words():
    lengths = np.arange(50, 20_000)
    counts = 10**12 // lengths**2 * 100
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert (
        lengths @ selected_counts == budget
        and selected_counts / counts == pytest.approx(1 / 3, abs=0.001)
    )


def test_edge_case_rows_are_replicated_according_to_plan(spark, as_if_large):
    docs = EDGE_CASE_DOCS + [
        Doc(i, generate_prose(i, 80), source="B") for i in range(20)
    ]
    docs += [Doc(50, "a b " * 100, source="é")] * 900
    docs_df = with_conflicting_columns(create_docs_df(spark, docs))
    plan_df = training_mix(docs_df)
    assert dict(
        rows_of(plan_df.select("source", "target").distinct())
    ) == pytest.approx(reference_mixing_targets(docs))
    plan_rows = rows_of(plan_df, "doc_id", "size", "copies")
    assert len(plan_rows) == len(docs) and all(
        0 <= copies <= (2 if size else 0) for _, size, copies in plan_rows
    )
    assert len({copies for doc_id, _, copies in plan_rows if doc_id == 50}) == 2

    mixed_df = apply_mix(docs_df, plan_df)
    assert rows_of(mixed_df, "doc_id") == [
        (doc_id,) for doc_id, _, copies in plan_rows for _ in range(copies)
    ]
    assert mixed_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(mixed_df)


def test_targets_match_reference_when_sources_span_many_tasks(spark, as_if_large):
    sources = [None, "", "\uffff", "😀", *(f"host-{i}" for i in range(200))]
    docs = [
        Doc(i, "word " * (1 + i * i % 97), source=source)
        for i, source in enumerate(sources)
    ]
    targets = rows_of(training_mix(create_docs_df(spark, docs)), "source", "target")
    assert dict(targets) == pytest.approx(reference_mixing_targets(docs))


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark):
    docs = [Doc(i, None, source="abc"[i % 3], n_chars=10) for i in range(300)]

    def sample_docs(input_docs: list[Doc], seed: int) -> list[tuple]:
        plan_df = plan_mix(
            create_docs_df(spark, input_docs),
            fixed_weights({"a": 2, "b": 1}),
            0.3,
            size=col("n_chars"),
            seed=seed,
        )
        return rows_of(plan_df.filter("copies > 0"), "source", "doc_id")

    sampled = sample_docs(docs, 1)
    assert Counter(source for source, _ in sampled) == {"a": 60, "b": 30}
    assert sample_docs(docs[::-1], 1) == sampled != sample_docs(docs, 2)


def test_empty_input_returns_empty_mix(spark):
    empty_df = create_docs_df(spark, [])
    assert apply_mix(empty_df, training_mix(empty_df)).isEmpty()


def test_query_minimizes_deviation_from_each_target(spark):
    docs = [Doc(**doc) for doc in load_shared_table("sf0.01")]
    selected_words = Counter()
    rows = rows_of(
        source_mix(spark, data_folder("sf0.01")),
        "doc_id",
        "size",
        "source",
        "target",
        "taken",
    )
    assert [row[:2] for row in rows] == sorted(
        (doc.doc_id, len(split_words(doc.text))) for doc in docs
    )
    for _, size, source, _, n_words in rows:
        assert n_words in (0, size, 2 * size)
        selected_words[source] += n_words
    assert {source: target for _, _, source, target, _ in rows} == pytest.approx(
        reference_mixing_targets(docs)
    )
    for source, target in reference_mixing_targets(docs).items():
        subset_sums = {0}
        for size in [
            size for _, size, row_source, _, _ in rows if row_source == source
        ]:
            subset_sums |= {total + size for total in subset_sums}
        min_deviation = min(
            abs(base_size + total - round(target))
            for base_size in (0, max(subset_sums))
            for total in subset_sums
        )
        assert abs(selected_words[source] - round(target)) == min_deviation
