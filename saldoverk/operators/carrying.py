"""Compacts the postings of closed years into carry-forward rows.

A book's cutoff (`cut`) is the earliest date in any of its periods. No statement distinguishes between earlier
dates, so one row per account code gives the same balances and results as the original postings. Open lots
keep separate rows so that later payments can still be matched to them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_sub,
    isnull,
    least,
    lit,
    when,
)

from saldoverk.functions.money import sum_if

_LOT_KEY = ["lot_guid", "book_id"]


def book_cutoffs(periods: DataFrame) -> DataFrame:
    """Return (book_id, cut) for every book with a period, even one that ends before it starts."""
    return periods.groupBy("book_id").agg(
        F.min(least("start_date", "end_date")).alias("cut")
    )


def is_closed() -> Column:
    """Check whether a row is dated before its book's cutoff. False if `cut` is null."""
    return coalesce(col("post_date") < col("cut"), lit(False))


def is_carried_forward() -> Column:
    return isnull("split_guid")


def carry_forward_date() -> Column:
    return date_sub("cut", 1)


def open_lots(postings: DataFrame) -> DataFrame:
    """Return lots with a non-zero balance before the cutoff, or with any posting on or after it."""
    is_open = (sum_if(is_closed()) != 0) | bool_or(~is_closed())
    by_lot = postings.filter("lot_guid IS NOT NULL AND cut IS NOT NULL").groupBy(
        *_LOT_KEY
    )
    return by_lot.agg(is_open.alias("is_open")).filter("is_open")


def carry_forward_rows(postings: DataFrame) -> DataFrame:
    """Sum closed postings by book, code and open lot, dated the day before the cutoff. Zero totals are kept.

    Input rows need their book's `cut` and a `source_count`, the number of postings they represent. They may
    be carry-forward rows from an earlier cutoff. Rows outside open lots merge into one row per code with a null lot.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("value", "source_count")]
    lot_totals = (
        postings.filter(is_closed()).groupBy(*_LOT_KEY, "code", "cut").agg(*sum_exprs)
    )
    open_lot_guid = when(col("is_open"), col("lot_guid"))
    return (
        lot_totals.join(open_lots(postings), _LOT_KEY, "left")
        .groupBy(
            "book_id",
            "code",
            open_lot_guid.alias("lot_guid"),
            carry_forward_date().alias("post_date"),
        )
        .agg(*sum_exprs)
    )
