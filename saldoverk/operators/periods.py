"""Fiscal year operators. Periods are stored per book and need not follow the calendar year."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    expr,
    last_day,
    lit,
    make_date,
    sequence,
)

from saldoverk.functions.accounts import is_balance_code
from saldoverk.functions.dates import fiscal_year_label

PeriodBound = Literal["opening", "closing", "activity", "statement"]


def fiscal_years(
    book_ids: DataFrame, end_year: int, end_month: int = 12, count: int = 2
) -> DataFrame:
    """Generate `count` twelve-month periods per book, with the current one ending in the given year and month."""
    year_code = explode(sequence(lit(0), lit(1 - count), lit(-1)))
    last_month = make_date(col("year_code") + end_year, lit(end_month), lit(1))
    return (
        book_ids.select("book_id")
        .distinct()
        .withColumn("year_code", year_code)
        .withColumns(
            {
                "start_date": add_months(last_month, -11),
                "end_date": last_day(last_month),
            }
        )
    )


def get_current_years(periods: DataFrame) -> DataFrame:
    """Return (book_id, year_start, year_end) for each book's year 0."""
    return periods.filter("year_code = 0").selectExpr(
        "book_id", "start_date AS year_start", "end_date AS year_end"
    )


def get_reported_periods(periods: DataFrame) -> DataFrame:
    """Return the periods of books that have a year 0, adding the `fiscal_year` label."""
    reported_periods = periods.join(get_current_years(periods), "book_id", "left_semi")
    return reported_periods.withColumn("fiscal_year", fiscal_year_label("end_date"))


def filter_through_year_end(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Keep all rows dated on or before the end of their book's year 0.

    Adds `year_start`, `year_end` and the `current_year` flag. Books without a year 0 are dropped.
    """
    return (
        df.join(get_current_years(periods), "book_id")
        .filter("post_date <= year_end")
        .withColumn("current_year", expr("post_date >= year_start"))
    )


def filter_current_year(df: DataFrame) -> DataFrame:
    """Filter the output of `filter_through_year_end` to rows dated within year 0."""
    return df.filter("current_year")


def filter_current_figure_postings(postings: DataFrame) -> DataFrame:
    """Filter the output of `filter_through_year_end` to postings included in year 0's closing balances and results."""
    return postings.filter(is_balance_code() | col("current_year"))


def is_in_period(bound: PeriodBound) -> Column:
    """Return a predicate for whether `post_date` counts toward the period from `start_date` to `end_date`.

    'opening' matches dates before the period, 'closing' dates through its end and 'activity' dates within it.
    'statement' is 'closing' for balance accounts and 'activity' for profit and loss accounts.
    """
    match bound:
        case "opening":
            return expr("post_date < start_date")
        case "closing":
            return expr("post_date <= end_date")
        case "activity":
            return expr("post_date >= start_date AND post_date <= end_date")
        case "statement":
            return is_in_period("closing") & (
                is_balance_code() | ~is_in_period("opening")
            )
    raise ValueError(f"Unknown period bound {bound!r}")


def assign_periods(df: DataFrame, periods: DataFrame, bound: PeriodBound) -> DataFrame:
    """Join each row to every period of its book that it counts toward. Periods may overlap or have gaps."""
    return df.join(periods, "book_id").filter(is_in_period(bound))
