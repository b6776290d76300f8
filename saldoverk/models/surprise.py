"""Ranks vouchers by how anomalous they are relative to the book's other transactions.

The anomaly score is the sum of three components, each a negative log-likelihood up to a constant:

- account: how rarely the book debits and credits this exact combination of accounts;
- amount: how far the voucher's amount deviates from others with the same combination;
- timing: how far the delay between posting date and entry date deviates from the book's typical delay.

Deviations use leave-one-out statistics, so an outlier cannot mask itself by inflating the variance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    log1p,
    negative,
    try_divide,
)

from saldoverk.functions.money import to_cents, sum_if
from saldoverk.operators.postings import TRANSACTION_KEY
from saldoverk.operators.running import row_number, with_running_aggregates
from saldoverk.scratch import materialize

# Prior variance of log amounts and log delays, weighted as two observations.
_PRIOR_VARIANCE, _PRIOR_WEIGHT = 1.0, 2
# Degrees of freedom of the Student's t-distribution used to score deviations, since the data is heavy-tailed.
_TAIL = 8

_ANOMALY_COMPONENTS = ("account", "amount", "timing")


def _transaction_features(postings: DataFrame) -> DataFrame:
    """Return each transaction's `pattern` (hash of accounts and debit/credit sides), log `size` and signed log `delay`."""
    transaction_cols = [
        *TRANSACTION_KEY,
        "post_date",
        "entered_on",
        "description",
        "current_year",
    ]
    totals = postings.groupBy(
        *transaction_cols, "code", expr("value > 0 AS is_debit")
    ).agg(F.sum("value").alias("value"))
    return (
        totals.groupBy(*transaction_cols)
        .agg(
            expr("bit_xor(xxhash64(code, is_debit)) AS pattern"),
            to_cents(sum_if("is_debit")).alias("debit_cents"),
            expr("log1p(sum(abs(value)) / 2) AS size"),
        )
        .withColumn("delay", expr("asinh(datediff(entered_on, post_date))"))
    )


def _moments(feature: str) -> Column:
    # Decimal sums are order-independent, which keeps ties, and therefore ranks, deterministic.
    sum_sql, sum_sq_sql = (
        f"double(sum(cast({term} AS decimal(18,9))))"
        for term in (feature, f"{feature} * {feature}")
    )
    return expr(
        f"struct(count({feature}) AS n, {sum_sql} AS total, {sum_sq_sql} AS squares) AS {feature}_moments"
    )


def _surprise(feature: str) -> Column:
    """Return a feature's leave-one-out anomaly score, or 0 if the value is null or the only observation."""
    value = col(feature)
    moments = col(f"{feature}_moments")
    num_others = moments.n - 1
    mean = try_divide(moments.total - value, num_others)
    sum_sq_deviations = moments.squares - value * value - num_others * mean * mean
    variance = (sum_sq_deviations + _PRIOR_WEIGHT * _PRIOR_VARIANCE) / (
        num_others + _PRIOR_WEIGHT
    )
    return coalesce(
        (_TAIL + 1) / 2 * log1p(F.pow(value - mean, 2) / variance / _TAIL), lit(0.0)
    )


def rank_by_anomaly_score(postings: DataFrame) -> DataFrame:
    """Return each year 0 voucher with its component scores, `score`, `main_reason` and per-book `review_rank`.

    Statistics use all postings up to the year end, which need the `description` and `entered_on` detail columns.
    """
    features = materialize(_transaction_features(postings))
    pattern_stats = materialize(
        features.groupBy("pattern", "book_id").agg(_moments("size"))
    )
    book_stats = materialize(
        features.groupBy("book_id").agg(count("*").alias("entries"), _moments("delay"))
    )
    reasons_sql = ", ".join(
        f"struct({name}_surprise AS surprise, '{name}' AS reason)"
        for name in _ANOMALY_COMPONENTS
    )
    scored = (
        features.filter("current_year")
        .join(pattern_stats, ["pattern", "book_id"])
        .join(book_stats, "book_id")
        .select(
            "book_id",
            "tx_guid",
            "post_date",
            "description",
            "debit_cents",
            expr("ln(entries / size_moments.n) AS account_surprise"),
            _surprise("size").alias("amount_surprise"),
            _surprise("delay").alias("timing_surprise"),
        )
        .selectExpr(
            "*",
            f"{' + '.join(f'{name}_surprise' for name in _ANOMALY_COMPONENTS)} AS score",
            f"greatest({reasons_sql}).reason AS main_reason",
        )
    )
    with_sort_key = scored.withColumn("negated_score", negative("score"))
    return with_running_aggregates(
        with_sort_key,
        ["book_id"],
        ["negated_score", "tx_guid"],
        review_rank=row_number(),
    ).drop("negated_score")
