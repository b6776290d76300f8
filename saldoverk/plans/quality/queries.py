"""Queries that detect data quality issues in the books and measure their impact."""

from pyspark.sql import DataFrame, SparkSession

from saldoverk.operators import account_tree, integrity, screening
from saldoverk.operators.postings import all_postings, reported_postings
from saldoverk.sources.books import read_books


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find broken foreign keys between a book's tables, including orphan splits that appear in no report."""
    return integrity.find_broken_references(read_books(spark, folder))


def account_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts in use whose code is missing, altered by parsing, duplicated or inconsistent with their type."""
    return integrity.audit_account_codes(
        integrity.accounts_in_use(read_books(spark, folder))
    )


def inherited_account_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a code for each uncoded account in use from its nearest ancestor that has one."""
    books = read_books(spark, folder)
    return account_tree.inherited_account_codes(
        integrity.accounts_in_use(books), books.accounts
    )


def double_count_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each account is misstated by counting a split once per matching invoice."""
    return integrity.double_count_impact(read_books(spark, folder))


def denominator_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the change per account from dividing amounts by the value denominator instead of the quantity's."""
    return integrity.denominator_impact(
        reported_postings(read_books(spark, folder), "value_denom")
    )


def duplicate_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate transactions with the same date, description and postings."""
    return screening.find_duplicate_vouchers(
        all_postings(read_books(spark, folder), "description")
    )


def reversed_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Match each reversing entry to the transaction it cancels within the preceding 60 days."""
    return screening.reversed_vouchers(
        all_postings(read_books(spark, folder)), max_days=60
    )


def recurring_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Find expenses and income, such as rent, with the same description and amount for 3+ consecutive months."""
    return screening.recurring_entries(
        all_postings(read_books(spark, folder), "description"), min_months=3
    )


def first_digit_test(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far the leading digits of each book's amounts deviate from Benford's law."""
    return screening.run_benford_test(all_postings(read_books(spark, folder)))
