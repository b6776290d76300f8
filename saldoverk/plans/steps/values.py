"""Parsing and formatting stages that show each derived value alongside its source."""

from pyspark.sql import DataFrame, SparkSession

from saldoverk.functions import accounts, dates, money, sie, text
from saldoverk.operators.postings import parse_splits, parse_transactions
from saldoverk.plans.journal.queries import build_current_ledger
from saldoverk.sources.books import read_books


def strip_newlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's raw description and its single-line form."""
    transactions_df = read_books(spark, folder).transactions.selectExpr(
        "book_id", "guid AS tx_guid", "description"
    )
    return transactions_df.distinct().withColumn(
        "one_line", text.strip_newlines("description")
    )


def account_code(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's raw code and the parsed code used in reports."""
    raw_codes_df = read_books(spark, folder).accounts.selectExpr(
        "book_id", "guid AS account_guid", "code AS raw_code"
    )
    return raw_codes_df.withColumn("code", accounts.parse_account_code("raw_code"))


def posting_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's raw posting timestamp and parsed date."""
    transactions_df = parse_transactions(
        read_books(spark, folder).transactions, ["raw_post_date"]
    )
    return transactions_df.select("book_id", "tx_guid", "raw_post_date", "post_date")


def month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's reporting month as a month-end date."""
    return posting_date(spark, folder).select(
        "book_id", "tx_guid", "post_date", dates.month_end("post_date").alias("month")
    )


def amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return each split's exact value in millionths."""
    splits_df = parse_splits(read_books(spark, folder).splits)
    return splits_df.select(
        "book_id", "split_guid", money.to_millionths("value").alias("value_millionths")
    )


def format_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Format each split's value for documents (plain) and summaries (with digit grouping)."""
    return parse_splits(read_books(spark, folder).splits).select(
        "book_id",
        "split_guid",
        money.format_amount("value").alias("plain"),
        money.format_amount("value", grouped=True).alias("grouped"),
    )


def fiscal_year_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fiscal year label used in each period's file names."""
    periods_df = read_books(spark, folder).periods
    return periods_df.select(
        "book_id", "year_code", dates.fiscal_year_label("end_date").alias("fiscal_year")
    )


def object_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SIE dimension object list for each current-year posting."""
    return build_current_ledger(read_books(spark, folder)).select(
        "book_id", "split_guid", sie.object_list().alias("objects")
    )
