"""Vouchers and the journal.

A voucher is a transaction with at least one posting. Each book's current-year vouchers are numbered
consecutively from 1, regardless of any user-assigned numbers. Unless stated otherwise, these operators take
current-year postings with the detail column `description`.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from saldoverk.functions.money import (
    TOLERANCE,
    to_cents,
    debit_and_credit,
    is_imbalanced,
)
from saldoverk.operators.periods import filter_current_year
from saldoverk.operators.postings import TRANSACTION_KEY
from saldoverk.operators.running import (
    RANGE_PARTITION_COLUMN,
    accumulate_partitions,
    group_sum,
    partition_by_range,
    row_number,
    with_running_aggregates,
    running_sum,
)
from saldoverk.operators.statements import filter_balance_postings
from saldoverk.scratch import materialize

# Strings sort by code point, not by Swedish collation, and the time of day is ignored.
VOUCHER_ORDER = ["post_date", "description", "tx_guid"]
LINE_ORDER = ["code", "split_guid", "invoice_guid"]


def vouchers(postings: DataFrame) -> DataFrame:
    """Aggregate postings into one row per voucher with its `line_count`, `debit` and `credit`."""
    return postings.groupBy("book_id", *VOUCHER_ORDER).agg(
        count("*").alias("line_count"), *debit_and_credit()
    )


def number_vouchers(vouchers_df: DataFrame) -> DataFrame:
    """Add `voucher_no` to the output of `vouchers`."""
    return with_running_aggregates(
        vouchers_df, ["book_id"], VOUCHER_ORDER, voucher_no=row_number()
    )


def voucher_numbers(postings: DataFrame) -> DataFrame:
    """Return numbered vouchers without their totals."""
    return number_vouchers(vouchers(postings).select("book_id", *VOUCHER_ORDER))


def imbalanced(vouchers_df: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Return the rows of `vouchers` whose exact `balance` differs from zero by more than `tolerance`."""
    return vouchers_df.withColumn("balance", expr("debit + credit")).filter(
        is_imbalanced("balance", tolerance)
    )


def journal_order(postings: DataFrame) -> DataFrame:
    """Return each posting's journal sort keys and its position, `journal_no`."""
    order_by = [*VOUCHER_ORDER, "code", "split_guid"]
    return with_running_aggregates(
        postings.select("book_id", *order_by),
        ["book_id"],
        order_by,
        journal_no=row_number(),
    )


def voucher_lines(ledger: DataFrame) -> DataFrame:
    """Add `voucher_no`, the voucher's `line_count`, `line_no` within it and `journal_no` to ledger rows."""
    order_by = [*VOUCHER_ORDER, *LINE_ORDER]
    lines = accumulate_partitions(
        partition_by_range(ledger, ["book_id", *order_by]),
        TRANSACTION_KEY,
        LINE_ORDER,
        line_no=row_number(),
        line_count=group_sum(lit(1)),
    )
    running_voucher_count = running_sum(expr("if(line_no = 1, 1, 0)"))
    numbered = accumulate_partitions(
        lines,
        ["book_id"],
        order_by,
        in_place=True,
        journal_no=row_number(),
        voucher_no=running_voucher_count,
    )
    return numbered.drop(RANGE_PARTITION_COLUMN)


def general_ledger(postings: DataFrame) -> DataFrame:
    """Return each account's year 0 postings, with `entry_no` and the running `balance` in voucher order.

    Requires all postings through the year end, since balance accounts carry forward an opening balance.
    """
    postings = materialize(
        postings.select(
            "book_id", *VOUCHER_ORDER, "split_guid", "code", "value", "current_year"
        )
    )
    current_postings = filter_current_year(postings)
    entries = current_postings.join(
        voucher_numbers(current_postings).select(*TRANSACTION_KEY, "voucher_no"),
        TRANSACTION_KEY,
    )
    # Prepend the opening balance as an extra entry to avoid a skewed join on high-volume accounts.
    opening_balances = (
        filter_balance_postings(postings.filter("NOT current_year"))
        .groupBy("book_id", "code")
        .agg(F.sum("value").alias("value"), lit(0).alias("voucher_no"))
    )
    ledger_entries = entries.select(
        "book_id", "code", "voucher_no", "split_guid", "post_date", "value"
    )
    return with_running_aggregates(
        ledger_entries.unionByName(opening_balances, allowMissingColumns=True),
        ["book_id", "code"],
        ["voucher_no", "split_guid"],
        entry_no=running_sum(expr("if(voucher_no > 0, 1, 0)")),
        balance=running_sum("value"),
    ).filter("voucher_no > 0")


def voucher_renumbering(postings: DataFrame) -> DataFrame:
    """Report how entries made after the year end change voucher numbers relative to a year-end export.

    Postings also need the detail column `entered_on`. Vouchers with unchanged numbers are excluded.
    """
    is_late = expr("coalesce(entered_on > year_end, false) AS late")
    numbered = with_running_aggregates(
        postings.select("book_id", *VOUCHER_ORDER, is_late).distinct(),
        ["book_id"],
        VOUCHER_ORDER,
        new_no=row_number(),
        old_no=running_sum(expr("if(late, 0, 1)")),
    )
    return numbered.filter("old_no <> new_no").selectExpr(
        "book_id",
        "tx_guid",
        "if(late, 'added', 'moved') AS status",
        "if(late, NULL, old_no) AS old_no",
        "new_no",
    )


def audit_sample(postings: DataFrame, points: int = 25) -> DataFrame:
    """Draw a deterministic monetary-unit sample of each book's vouchers.

    The cumulative debit amount, in voucher order, is divided into `points` equal intervals.
    Each interval's midpoint selects the voucher containing it; `hits` counts the selections per voucher.
    """
    cumulative_debits = with_running_aggregates(
        vouchers(postings).select(
            "book_id", *VOUCHER_ORDER, to_cents("debit").alias("debit_cents")
        ),
        ["book_id"],
        VOUCHER_ORDER,
        voucher_no=row_number(),
        cumulative_cents=running_sum("debit_cents"),
        total_cents=group_sum("debit_cents"),
    )

    def count_points_up_to(cents_expr: str) -> str:
        return f"({2 * points} * cast({cents_expr} AS decimal(19,0)) + total_cents) div total_cents div 2"

    hits_expr = f"{count_points_up_to('cumulative_cents')} - {count_points_up_to('cumulative_cents - debit_cents')}"
    return (
        cumulative_debits.withColumn(
            "hits", expr(f"if(total_cents > 0, int({hits_expr}), 0)")
        )
        .filter("hits > 0")
        .select(
            "book_id",
            "tx_guid",
            "voucher_no",
            "debit_cents",
            "cumulative_cents",
            "hits",
        )
    )
