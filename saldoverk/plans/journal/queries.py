"""Queries for the current year's vouchers, numbered as in the export, and their dimension objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from saldoverk.functions.money import cents_columns, to_millionths
from saldoverk.functions.sie import object_list
from saldoverk.operators import journal, objects
from saldoverk.operators.ledger import matched_postings
from saldoverk.operators.periods import filter_current_year
from saldoverk.operators.postings import reported_postings
from saldoverk.operators.sie_records import POSTING_COLUMNS, object_line
from saldoverk.sources.books import Books, read_books


def build_current_ledger(books: Books, *detail_cols: str) -> DataFrame:
    return filter_current_year(matched_postings(books, *detail_cols))


def get_journal_postings(books: Books, *detail_cols: str) -> DataFrame:
    return filter_current_year(reported_postings(books, "description", *detail_cols))


def build_voucher_register(books: Books) -> DataFrame:
    return journal.number_vouchers(journal.vouchers(get_journal_postings(books)))


def voucher_register(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per voucher, numbered consecutively from 1 by date, description and GUID."""
    return build_voucher_register(read_books(spark, folder)).select(
        "book_id",
        "tx_guid",
        "voucher_no",
        "post_date",
        "description",
        "line_count",
        *cents_columns("debit", "credit"),
    )


def voucher_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every voucher's journal lines in order, each tagged with its customer, vendor and invoice."""
    ledger = build_current_ledger(read_books(spark, folder), "description", "memo")
    return journal.voucher_lines(ledger.select(POSTING_COLUMNS)).select(
        "book_id",
        "split_guid",
        "journal_no",
        "voucher_no",
        col("line_no").cast("int"),
        "code",
        object_list().alias("objects"),
        *cents_columns("value"),
        "memo",
    )


def imbalanced_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vouchers whose postings do not sum to zero, numbered as in the export."""
    return journal.imbalanced(build_voucher_register(read_books(spark, folder))).select(
        "book_id",
        "tx_guid",
        "voucher_no",
        "post_date",
        to_millionths("balance").alias("balance_millionths"),
    )


def general_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's postings in voucher order, with a running balance starting from its opening balance."""
    return journal.general_ledger(
        reported_postings(read_books(spark, folder), "description")
    ).select(
        "book_id",
        "split_guid",
        "code",
        "entry_no",
        "voucher_no",
        "post_date",
        *cents_columns("value", "balance"),
    )


def voucher_renumbering(spark: SparkSession, folder: str) -> DataFrame:
    """Map the voucher numbers of an export made on the last day of the year to the current numbers."""
    return journal.voucher_renumbering(
        get_journal_postings(read_books(spark, folder), "entered_on")
    )


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic 25-point sample of each book's vouchers, weighted by amount."""
    return journal.audit_sample(
        get_journal_postings(read_books(spark, folder)), points=25
    )


def used_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoices matched to the current year's postings, classified as customer invoices or vendor bills."""
    return objects.used_invoices(build_current_ledger(read_books(spark, folder)))


def dimension_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers, vendors and invoices in use, in document order and with their #OBJEKT lines."""
    ordered_objects = objects.with_listing_order(
        objects.dimension_objects(build_current_ledger(read_books(spark, folder)))
    )
    return ordered_objects.select(
        "book_id", "seq", "dim", "object_id", "label", object_line()
    )
