"""Pipeline stages that convert the ledger to SIE records, one record type at a time."""

from pyspark.sql import DataFrame, SparkSession

from saldoverk.functions.money import cents_columns
from saldoverk.operators import journal, objects, sie_records, statements
from saldoverk.operators.periods import get_current_years
from saldoverk.operators.postings import reported_postings
from saldoverk.operators.sie_records import Section
from saldoverk.plans.journal.queries import build_current_ledger, get_journal_postings
from saldoverk.plans.statements.queries import build_figures
from saldoverk.sources.books import Books, read_books


def used_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers referenced by current-year postings."""
    return objects.used_parties(
        build_current_ledger(read_books(spark, folder)), "customer"
    )


def used_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vendors referenced by current-year postings."""
    return objects.used_parties(
        build_current_ledger(read_books(spark, folder)), "vendor"
    )


def invoices_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Return current-year customer invoices and vendor bills with their owner IDs."""
    return objects.invoices_by_side(
        objects.used_invoices(build_current_ledger(read_books(spark, folder)))
    )


def vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Group current-year postings into unnumbered vouchers."""
    vouchers_df = journal.vouchers(get_journal_postings(read_books(spark, folder)))
    return vouchers_df.select(
        "book_id",
        *journal.VOUCHER_ORDER,
        "line_count",
        *cents_columns("debit", "credit"),
    )


def journal_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current-year posting's sequence number in its book's journal."""
    ordered_df = journal.journal_order(get_journal_postings(read_books(spark, folder)))
    return ordered_df.select("book_id", "split_guid", "journal_no")


def sie_konto(spark: SparkSession, folder: str) -> DataFrame:
    """Return the #KONTO line for each account."""
    chart_df = statements.build_chart_of_accounts(
        reported_postings(read_books(spark, folder))
    )
    return sie_records.build_chart_records(chart_df).select("book_id", "code", "line")


def _build_figure_lines(books: Books, section: Section) -> DataFrame:
    lines_df = sie_records.build_figure_records(build_figures(books)).filter(
        f"section = {section.value}"
    )
    return lines_df.selectExpr("book_id", "int(-part) AS year_code", "code", "line")


def sie_ib(spark: SparkSession, folder: str) -> DataFrame:
    """Return the #IB line for each opening balance."""
    return _build_figure_lines(read_books(spark, folder), Section.OPENING_BALANCES)


def sie_ub(spark: SparkSession, folder: str) -> DataFrame:
    """Return the #UB line for each closing balance."""
    return _build_figure_lines(read_books(spark, folder), Section.CLOSING_BALANCES)


def sie_res(spark: SparkSession, folder: str) -> DataFrame:
    """Return the #RES line for each account's result."""
    return _build_figure_lines(read_books(spark, folder), Section.RESULTS)


def sie_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return the #DIM lines for each book that has a year 0."""
    lines_df = sie_records.build_dimension_records(
        get_current_years(read_books(spark, folder).periods)
    )
    return lines_df.selectExpr("book_id", "part AS dim", "line")


def sie_objekt(spark: SparkSession, folder: str) -> DataFrame:
    """Return the #OBJEKT line for each referenced customer, vendor and invoice."""
    objects_df = objects.dimension_objects(
        build_current_ledger(read_books(spark, folder))
    )
    return sie_records.build_object_records(objects_df).select(
        "book_id", "object_id", "line"
    )


def sie_ver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the #VER line and the opening and closing braces for each voucher."""
    numbered_vouchers_df = journal.voucher_numbers(
        get_journal_postings(read_books(spark, folder))
    )
    return sie_records.build_voucher_header_records(numbered_vouchers_df).select(
        "book_id", "tx_guid", "line"
    )


def sie_trans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the #TRANS line for each current-year posting."""
    ledger_df = build_current_ledger(read_books(spark, folder), "description", "memo")
    return sie_records.build_posting_records(ledger_df).select(
        "book_id", "split_guid", "line"
    )
