"""Aggregate statistics across all companies."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sort_array,
    xxhash64,
)

from saldoverk.functions.dates import month_from_number, month_number
from saldoverk.functions.money import to_cents
from saldoverk.functions.text import label
from saldoverk.operators.postings import TRANSACTION_KEY
from saldoverk.operators.running import group_sum, with_running_aggregates, running_sum
from saldoverk.operators.statements import filter_posted_figures
from saldoverk.scratch import materialize

# HyperLogLog sketches with 2**14 registers have a standard error below one percent.
_HLL_LG_CONFIG_K = 14


def combine_statements(figures: DataFrame) -> DataFrame:
    """Compute the total, minimum, median and maximum figure across all books, per year code and account.

    The median is exact (the lower of two middle values) and does not collect an account's figures in one task.
    """
    group_keys = ["year_code", "code"]
    value_counts = (
        filter_posted_figures(figures)
        .groupBy(*group_keys, to_cents("value").alias("value_cents"))
        .count()
    )
    cumulative_counts = with_running_aggregates(
        value_counts,
        group_keys,
        ["value_cents"],
        so_far=running_sum("count"),
        book_count=group_sum("count"),
    )
    return cumulative_counts.groupBy(*group_keys, "book_count").agg(
        expr("sum(value_cents * count) AS total_cents"),
        F.min("value_cents").alias("min_cents"),
        expr(
            "min(value_cents) FILTER (WHERE 2 * so_far >= book_count) AS median_cents"
        ),
        F.max("value_cents").alias("max_cents"),
    )


def compute_amount_quantiles(postings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 of absolute posting amounts per code, with relative rank error 1 / `accuracy`."""
    percentiles = (50, 90, 99)
    abs_cents = F.abs(to_cents("value"))
    summary = postings.groupBy("code").agg(
        count("*").alias("posting_count"),
        percentile_approx(
            abs_cents, [percentile / 100 for percentile in percentiles], accuracy
        ).alias("quantiles"),
        F.max(abs_cents).alias("max_cents"),
    )
    quantile_exprs = [
        f"quantiles[{index}] AS p{percentile}_cents"
        for index, percentile in enumerate(percentiles)
    ]
    return summary.selectExpr("code", "posting_count", *quantile_exprs, "max_cents")


def estimate_monthly_activity(postings: DataFrame) -> DataFrame:
    """Estimate distinct active books, vouchers and accounts per month, and accounts over the trailing 12 months.

    Only fixed-size HyperLogLog sketches are shuffled. The trailing count is a union of monthly sketches.
    """
    distinct_keys = {"books": [], "vouchers": ["tx_guid"], "accounts": ["account_guid"]}
    monthly_sketches = postings.groupBy(
        month_number("post_date").alias("month_no")
    ).agg(
        count("*").alias("posting_count"),
        *(
            hll_sketch_agg(xxhash64("book_id", *key), _HLL_LG_CONFIG_K).alias(name)
            for name, key in distinct_keys.items()
        ),
    )
    return (
        monthly_sketches.selectExpr("*", "explode(sequence(0, 11)) AS age")
        .groupBy(month_from_number(expr("month_no + age")).alias("month"))
        .agg(
            expr("max(posting_count) FILTER (WHERE age = 0) AS posting_count"),
            *(
                expr(
                    f"max(hll_sketch_estimate({name})) FILTER (WHERE age = 0) AS active_{name}"
                )
                for name in distinct_keys
            ),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("accounts_12_months"),
        )
        .filter("posting_count IS NOT NULL")
    )


def find_frequent_descriptions(
    transactions: DataFrame, min_share: Decimal = Decimal("0.002")
) -> DataFrame:
    """Find descriptions used by at least `min_share` of the transactions that have one, with exact counts."""
    counts = materialize(
        transactions.select("guid", "book_id", "description")
        .distinct()
        .groupBy(label("description").alias("label"))
        .count()
    ).filter("label <> ''")
    total = counts.agg(F.sum("count")).scalar()
    return counts.withColumn("total_count", total).filter(
        col("count") >= col("total_count") * lit(min_share)
    )


def mine_account_pair_rules(
    postings: DataFrame, min_count: int = 5, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules `if_code` -> `then_code` between account codes used in the same voucher.

    Most vouchers share their code set with many others, so identical sets are aggregated first and each is
    exploded only once. Set size is bounded by the chart of accounts, regardless of the voucher's line count.
    """
    vouchers = postings.select(*TRANSACTION_KEY, "code").groupBy(*TRANSACTION_KEY)
    code_set_counts = (
        vouchers.agg(sort_array(collect_set("code")).alias("codes"))
        .groupBy("codes")
        .count()
    )
    code_sets = materialize(
        code_set_counts.withColumn("set_no", monotonically_increasing_id())
    )
    set_members = code_sets.selectExpr("set_no", "explode(codes) AS if_code", "count")
    code_counts = set_members.groupBy("if_code").agg(F.sum("count").alias("if_count"))
    frequent_codes = materialize(code_counts.filter(col("if_count") >= min_count))
    # Prune infrequent codes before pairing. A self-join lets Spark distribute a large set's pairs across tasks.
    frequent_members = materialize(set_members.join(frequent_codes, "if_code"))
    rules = (
        frequent_members.join(
            frequent_members.selectExpr("set_no", "if_code AS then_code"), "set_no"
        )
        .filter("if_code <> then_code")
        .groupBy("if_code", "then_code", "if_count")
        .agg(F.sum("count").alias("pair_count"))
        .withColumn("confidence", expr("pair_count / if_count"))
        .filter(
            (col("pair_count") >= min_count) & (col("confidence") >= min_confidence)
        )
    )
    consequent_support = col("then_count") / code_sets.agg(F.sum("count")).scalar()
    return rules.join(
        frequent_codes.toDF("then_code", "then_count"), "then_code"
    ).select(
        "if_code",
        "then_code",
        "pair_count",
        "confidence",
        (col("confidence") / consequent_support).alias("lift"),
    )
