"""Financial statement queries per company. Figures include postings through the end of the book's year 0."""

from pyspark.sql import DataFrame, SparkSession

from saldoverk.functions.accounts import CASH_CODES, is_code_in_range
from saldoverk.functions.money import to_cents, format_amount, cents_columns
from saldoverk.operators import account_tree, cash, statements
from saldoverk.operators.periods import filter_current_year
from saldoverk.operators.postings import (
    compute_account_totals,
    filter_splits_by_account,
    reported_postings,
)
from saldoverk.operators.statements import PERIOD_KEY
from saldoverk.scratch import materialize
from saldoverk.sources.books import Books, read_books


def build_figures(books: Books) -> DataFrame:
    return statements.compute_account_figures(
        compute_account_totals(books, "post_date"), books.periods
    )


def build_chart_and_figures(books: Books) -> tuple[DataFrame, DataFrame]:
    daily_totals_df = materialize(compute_account_totals(books, "post_date"))
    return statements.build_chart_of_accounts(
        daily_totals_df
    ), statements.compute_account_figures(daily_totals_df, books.periods)


def chart_of_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's posted account codes, with a single name and the statement type for each."""
    return statements.build_chart_of_accounts(
        compute_account_totals(read_books(spark, folder))
    )


def opening_closing_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return opening and closing balances per balance sheet account and period, including zeros."""
    balances_df = statements.filter_balance_postings(
        build_figures(read_books(spark, folder))
    )
    return balances_df.select(
        *PERIOD_KEY,
        "code",
        *cents_columns("opening"),
        to_cents("value").alias("closing_cents"),
    )


def period_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result per profit and loss account and period, including zeros. Income is negative."""
    results_df = statements.get_period_results(build_figures(read_books(spark, folder)))
    return results_df.select(
        *PERIOD_KEY, "code", *cents_columns("value"), "posting_count"
    )


def statement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize assets, equity and liabilities, and the result from each of the two statements, per period."""
    books = read_books(spark, folder)
    return statements.summarize_statements(build_figures(books), books.periods).select(
        *PERIOD_KEY,
        "fiscal_year",
        *cents_columns("assets", "equity_liabilities", "computed_result", "net_result"),
        format_amount("net_result", grouped=True).alias("net_result_text"),
    )


def report_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 accounts of each chart and statement for review before export."""
    previews_df = statements.report_previews(
        *build_chart_and_figures(read_books(spark, folder))
    )
    return previews_df.select(
        "book_id", "report", "year_code", "seq", "code", "name", *cents_columns("value")
    )


def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Opening, debit, credit and closing of every account in the current year."""
    return statements.trial_balance(
        reported_postings(read_books(spark, folder))
    ).select(
        "book_id",
        "code",
        "name",
        *cents_columns("opening", "debit", "credit", "closing"),
        "posting_count",
    )


def monthly_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's monthly movement and balance for the current year, including months with no activity."""
    monthly_df = statements.compute_monthly_balances(
        reported_postings(read_books(spark, folder))
    )
    return monthly_df.select(
        "book_id", "code", "month", *cents_columns("movement", "balance")
    )


def statement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the current and prior year, with subtotals by account group, class and statement."""
    return statements.roll_up_statements(build_figures(read_books(spark, folder)))


def result_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute differences between the balance sheet and P&L results to unclosed years or unbalanced entries."""
    books = read_books(spark, folder)
    return statements.reconcile_results(reported_postings(books), books.periods).select(
        *PERIOD_KEY,
        *cents_columns("gap", "unclosed", "imbalance"),
        "unbalanced_transactions",
        "reconciled",
    )


def late_entry_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the original and restated values of figures changed by entries made after period end."""
    books = read_books(spark, folder)
    return statements.compute_late_entry_restatement(
        reported_postings(books, "entered_on"), books.periods
    ).select(
        *PERIOD_KEY,
        "code",
        "late_postings",
        "last_entered",
        *cents_columns("known", "final"),
    )


def account_tree_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up current-year figures through each book's account hierarchy, to any depth."""
    books = read_books(spark, folder)
    totals_df = account_tree.account_tree_totals(
        reported_postings(books), books.accounts, books.periods
    )
    return totals_df.select(
        "book_id",
        "account_guid",
        "depth",
        "descendant_count",
        *cents_columns("own", "total"),
    )


def daily_cash_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return cash inflow, outflow, balance and 30-day rolling minimum balance for each day of the current year."""
    books = filter_splits_by_account(
        read_books(spark, folder), is_code_in_range(CASH_CODES)
    )
    daily_df = cash.daily_cash_position(reported_postings(books), low_days=30)
    return daily_df.select(
        "book_id",
        "day",
        *cents_columns("inflow", "outflow", "balance"),
        to_cents("low").alias("low_30_cents"),
    )


def account_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return current-year flows by source and destination account, in currency units."""
    return cash.account_flows(
        filter_current_year(reported_postings(read_books(spark, folder)))
    )
