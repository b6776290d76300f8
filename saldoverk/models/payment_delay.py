"""Predicts how many days a customer will take to settle an invoice.

Payment behaviour is stable apart from occasional outliers, so the estimate is the customer's median
delay. For small samples it shrinks towards the book's median, which in turn shrinks towards the
global median. Shrinkage is applied on a log scale, where delays are roughly symmetric.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    expm1,
    expr,
    lit,
    log1p,
    median,
)

from saldoverk.scratch import materialize

# Invoices settled later than this are assumed written off or forgotten, and are excluded from training.
MAX_DAYS = 365

# Invoice count at which a book's or customer's own median has the same weight as its prior.
_BOOK_PRIOR, _CUSTOMER_PRIOR = 20.0, 0.5

_CUSTOMER_KEY = ["owner_guid", "book_id"]


def labelled_invoices(settlement: DataFrame) -> DataFrame:
    """Return the customer rows of `receivables.invoice_settlement`, labelled with `actual_days` where known."""
    actual_days = expr(
        f"if(days_to_settle <= {MAX_DAYS}, days_to_settle, NULL) AS actual_days"
    )
    return settlement.filter("side = 'customer'").select(
        *_CUSTOMER_KEY, "invoice_guid", "invoice_date", actual_days
    )


def _shrinkage_estimate(prior: Column, level: str, prior_weight: float) -> Column:
    weight = col(f"{level}_invoices") / (col(f"{level}_invoices") + prior_weight)
    return coalesce(prior + weight * (log1p(f"{level}_median") - prior), prior)


@dataclass(frozen=True)
class PaymentDelayModel:
    overall_median: float | None
    books: DataFrame
    customers: DataFrame

    @classmethod
    def train(cls, invoices: DataFrame, before: date) -> PaymentDelayModel:
        """Train on the `labelled_invoices` rows settled before the given date."""
        training = invoices.filter(
            date_add("invoice_date", "actual_days") < lit(before)
        )

        # Spark's exact median keeps a count per distinct value, and there are at most `MAX_DAYS` + 1 of those.
        def compute_medians(level: str, *keys: str) -> DataFrame:
            return training.groupBy(*keys).agg(
                median("actual_days").alias(f"{level}_median"),
                count("*").alias(f"{level}_invoices"),
            )

        overall = compute_medians("overall").first().overall_median
        return cls(
            overall,
            materialize(compute_medians("book", "book_id")),
            materialize(compute_medians("customer", *_CUSTOMER_KEY)),
        )

    def predict(self, invoices: DataFrame) -> DataFrame:
        """Add `predicted_days`, which is null only if the training set was empty."""
        prior = log1p(lit(self.overall_median).cast("double"))
        estimate = _shrinkage_estimate(
            _shrinkage_estimate(prior, "book", _BOOK_PRIOR), "customer", _CUSTOMER_PRIOR
        )
        return (
            invoices.join(self.books, "book_id", "left")
            .join(self.customers, _CUSTOMER_KEY, "left")
            .select(*invoices.columns, expm1(estimate).alias("predicted_days"))
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return a single row with the mean absolute error of the model and of a global-median baseline."""
        return predictions.filter("actual_days IS NOT NULL").agg(
            count("*").alias("test_rows"),
            expr("avg(abs(predicted_days - actual_days)) AS model_error"),
            avg(F.abs(col("actual_days") - lit(self.overall_median))).alias(
                "baseline_error"
            ),
        )
