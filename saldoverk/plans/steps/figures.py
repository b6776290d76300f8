"""Pipeline stages that aggregate postings into financial statements and VAT totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldoverk.functions.money import to_cents, cents_columns
from saldoverk.operators import filling, periods, statements, vat
from saldoverk.operators.postings import compute_account_totals, reported_postings
from saldoverk.operators.statements import PERIOD_KEY
from saldoverk.plans.statements.queries import build_figures
from saldoverk.plans.steps.ledger import select_posting_columns
from saldoverk.sources.books import read_books

_FIGURE_KEY = [*PERIOD_KEY, "code"]


def balance_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings included in the balance sheets."""
    return select_posting_columns(
        statements.filter_balance_postings(reported_postings(read_books(spark, folder)))
    )


def result_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings included in the profit and loss statements."""
    return select_posting_columns(
        statements.filter_result_postings(reported_postings(read_books(spark, folder)))
    )


def vat_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings included in the VAT reports."""
    return select_posting_columns(vat.reported_vat_postings(read_books(spark, folder)))


def assign_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Join each posting to every period whose statement includes it."""
    books = read_books(spark, folder)
    return periods.assign_periods(
        reported_postings(books), books.periods, "statement"
    ).select(*_FIGURE_KEY, "split_guid")


def account_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account codes listed under each of the two statements in a book's document."""
    return statements.get_posted_account_codes(
        compute_account_totals(read_books(spark, folder))
    )


def zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the movement per account code and period, filling missing combinations with zero."""
    books = read_books(spark, folder)
    postings_df = reported_postings(books)
    period_postings_df = periods.assign_periods(postings_df, books.periods, "activity")
    totals_df = period_postings_df.groupBy(_FIGURE_KEY).agg(
        F.sum("value").alias("value")
    )
    grid_df = (
        statements.get_posted_account_codes(postings_df)
        .join(books.periods, "book_id")
        .select(_FIGURE_KEY)
    )
    return filling.zero_fill(totals_df, grid_df, _FIGURE_KEY).select(
        *_FIGURE_KEY, *cents_columns("value")
    )


def opening_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opening balance per balance sheet account and period."""
    return statements.get_opening_balances(
        build_figures(read_books(spark, folder))
    ).select(*_FIGURE_KEY, *cents_columns("value"))


def closing_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closing balance per balance sheet account and period."""
    return statements.get_closing_balances(
        build_figures(read_books(spark, folder))
    ).select(*_FIGURE_KEY, *cents_columns("value"))


def balance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return total assets, total equity and liabilities, and the implied result for each balance sheet."""
    books = read_books(spark, folder)
    totals_df = statements.summarize_statements(
        statements.get_closing_balances(build_figures(books)), books.periods
    )
    return totals_df.select(
        *PERIOD_KEY, *cents_columns("assets", "equity_liabilities", "computed_result")
    )


def net_result(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total of each profit and loss statement. A negative value is a profit."""
    books = read_books(spark, folder)
    totals_df = statements.summarize_statements(
        statements.get_period_results(build_figures(books)), books.periods
    )
    return totals_df.select(*PERIOD_KEY, to_cents("net_result").alias("value_cents"))


def vat_debit_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly debit and credit totals per VAT account without writing a file."""
    monthly_df = vat.vat_debit_credit(
        vat.reported_vat_postings(read_books(spark, folder))
    )
    return monthly_df.select(
        "book_id", "code", "month", *cents_columns("debit", "credit")
    )


def vat_net(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly net amount per VAT account without writing a file."""
    monthly_df = vat.vat_net(
        vat.vat_debit_credit(vat.reported_vat_postings(read_books(spark, folder)))
    )
    return monthly_df.select("book_id", "code", "month", *cents_columns("value"))
