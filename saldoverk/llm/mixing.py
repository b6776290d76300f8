"""Mix data sources to target weights with word-level precision.

Each source is repeated for as many full epochs as its target allows. The remainder is a subset-sum problem:
documents are counted by exact length, a bounded knapsack sets a quota per length, and seeded sampling
selects the documents. The knapsack operates on the length histogram, never on individual documents.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
    xxhash64,
)

from saldoverk.llm.arrays import random_uint64
from saldoverk.llm.corpus import ROW_KEY, row_key, settled, resample_rows, words
from saldoverk.operators.running import (
    accumulate_partitions,
    group_sum,
    partition_by_range,
    row_number,
    with_running_aggregates,
    running_sum,
)


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, nulls last."""
    return lit([float(weight) for weight in weights])[
        ((col("source_rank") - 1) % len(weights)).cast("int")
    ]


def _source_stats(doc_sizes: DataFrame) -> DataFrame:
    """Compute each source's size and rank. Cardinality can be high (e.g. web hosts), so ranking is distributed."""
    totals = doc_sizes.groupBy("group", "source").agg(
        F.sum("size").alias("source_size")
    )
    return with_running_aggregates(
        totals.withColumn("unnamed", isnull("source")),
        [],
        ["unnamed", "group"],
        source_rank=row_number(),
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing whatever exceeds a source's capacity (water-filling).

    Sources saturate in order of size per unit weight. For each source, assuming all earlier ones are saturated
    gives a candidate level (words per unit weight) for the rest. The highest candidate is the actual level.
    """
    capacity = when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
    order_cols = ["size_per_weight", "group"]
    partitioned_df = partition_by_range(
        sources.withColumn("size_per_weight", try_divide("source_size", "weight")),
        order_cols,
    )
    running_aggs = {"limits": running_sum(capacity), "weights": running_sum("weight")}
    totals = accumulate_partitions(
        partitioned_df,
        [],
        order_cols,
        **running_aggs,
        all_sizes=group_sum("source_size"),
        all_weights=group_sum("weight"),
    )
    remaining_budget = budget_share * col("all_sizes") - (col("limits") - capacity)
    level = (
        totals.agg(
            F.max(try_divide(remaining_budget, expr("all_weights - weights + weight")))
        ).first()[0]
        or 0.0
    )
    return partitioned_df.withColumn(
        "target", least(capacity.cast("double"), level * col("weight"))
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the same fraction of each length within the budget. Rounding remainders carry to shorter lengths."""
    quotas = np.zeros_like(counts)
    total_size = int(lengths @ counts)
    cumulative_size = 0
    allocated_size = 0
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_size += length * count
        quotas[index] = min(
            count, (budget * cumulative_size // total_size - allocated_size) // length
        )
        allocated_size += length * int(quotas[index])
    return quotas


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return per-length quotas, capped by `counts`, with total size closest to `budget` (the lower on a tie)."""
    # Binary splitting: bundles of 1, 2, 4, ... documents plus a remainder can represent any quota for a length.
    bundles = [
        (index, min(1 << bit, count + 1 - (1 << bit)))
        for index, count in enumerate(
            np.minimum(counts, 2 * budget // lengths).tolist()
        )
        for bit in range(count.bit_length())
    ]
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    for bundle in np.argsort(random_uint64(len(bundles), seed)):
        if reachable[budget]:
            break
        index, count = bundles[bundle]
        bundle_size = count * lengths[index]
        new_sums = (
            np.flatnonzero(reachable[:-bundle_size] & ~reachable[bundle_size:])
            + bundle_size
        )
        reachable[new_sums], last_bundle[new_sums] = True, bundle

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    quotas = np.zeros_like(counts)
    while total:
        index, count = bundles[last_bundle[total]]
        quotas[index] += count
        total -= count * lengths[index]
    return quotas


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int,
    reserve: int = 1 << 16,
) -> np.ndarray:
    """Return the number of documents to select per length to meet the budget. Lengths must be positive.

    All but `reserve` words are allocated proportionally. This preserves the source's length distribution and
    bounds the knapsack table by the reserve and the longest document, regardless of the budget.
    """
    quotas = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
    return quotas + bounded_knapsack(
        lengths, counts - quotas, budget - int(lengths @ quotas), seed
    )


def _with_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    histogram = histogram.sort_by("size")
    lengths = histogram["size"].to_numpy()
    counts = histogram["count"].to_numpy()
    quotas = np.zeros_like(counts)
    is_nonempty = lengths > 0
    quotas[is_nonempty] = fit_budget(
        lengths[is_nonempty], counts[is_nonempty], histogram["rest"][0].as_py(), seed
    )
    return histogram.append_column("quota", pa.array(quotas))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build a per-document sampling plan: doc_id, `ROW_KEY`, source, size, source_size, target and `copies`.

    The budget is `budget_share` times the total size, split across sources by `weight`, an expression over
    `source`, `source_size` and `source_rank` (1-based, in code point order, nulls last). Each document is sampled
    at most `max_epochs` times. `size` defaults to the word count; pass the `count_tokens` column to mix by tokens.
    The plan is deterministic for a given seed and input, regardless of row order or partitioning.

    Null is treated as a regular source. Null or empty texts have size 0 and are never selected; long texts
    are never truncated. Rows with null or duplicate IDs are counted individually, and length ties are
    broken by a seeded hash. Empty input gives an empty plan. Other columns are not read.
    """
    size = greatest(F.size(words()) if size is None else size, lit(0)).cast("long")
    group_key = coalesce(concat(lit("="), "source"), lit(""))
    doc_sizes = docs.select(
        "doc_id",
        *row_key("source"),
        "source",
        group_key.alias("group"),
        size.alias("size"),
    )
    # `serial` is only a tiebreaker that lets the ranking split a large run of duplicate rows.
    indexed_df = settled(doc_sizes.withColumn("serial", monotonically_increasing_id()))

    histogram = indexed_df.groupBy("group", "size").count()
    # Round twice to absorb floating-point error from the weights' summation order, so .5 always rounds up.
    rounded_target = "bigint(round(round(target, 4)))"
    targets = _with_targets(
        _source_stats(indexed_df).withColumn("weight", weight), budget_share, max_epochs
    ).selectExpr(
        "group",
        "source_size",
        "target",
        f"{rounded_target} DIV greatest(source_size, 1) AS epochs",
        f"{rounded_target} % greatest(source_size, 1) AS rest",
    )
    # Groups stay small: a source of n words has fewer than sqrt(2n) + 1 distinct lengths.
    budgets = histogram.join(targets, "group")
    quota_schema = f"{budgets.schema.toNullable().toDDL()}, quota long"
    quotas = budgets.groupBy("group").applyInArrow(
        lambda table: _with_quotas(table, seed), quota_schema
    )

    hashed_df = indexed_df.withColumn("draw", xxhash64(lit(seed), *ROW_KEY))
    ranked_df = with_running_aggregates(
        hashed_df, ["group", "size"], ["draw", *ROW_KEY, "serial"], rank=row_number()
    )
    copies = when(
        col("size") > 0, col("epochs") + (col("rank") <= col("quota")).cast("long")
    ).otherwise(0)
    return ranked_df.join(settled(quotas), ["group", "size"]).select(
        "doc_id",
        *ROW_KEY,
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample `docs` to the copy counts in `plan`, leaving the columns unchanged."""
    copy_counts = plan.groupBy(*ROW_KEY).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows")
    )
    return resample_rows(docs, copy_counts, "source")
