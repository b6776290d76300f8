"""Queries for SIE headers, records and validation. See the exports for writing complete documents."""

from pyspark.sql import DataFrame, SparkSession

from saldoverk.jobs.closing import Closing
from saldoverk.jobs.year_end import export_documents
from saldoverk.operators import (
    headers,
    objects,
    sie_conformance,
    sie_reading,
    sie_records,
)
from saldoverk.plans.journal.queries import build_current_ledger
from saldoverk.plans.statements.queries import build_chart_and_figures
from saldoverk.scratch import create_temp_folder
from saldoverk.sources.books import read_books


def header_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the manually edited headers into one row per field."""
    return headers.header_records(read_books(spark, folder).headers)


def header_period_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the fiscal years declared in each header match the book's reporting periods."""
    books = read_books(spark, folder)
    return headers.check_header_periods(books.headers, books.periods)


def corrected_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each header with its declared fiscal years replaced by the book's reporting periods."""
    books = read_books(spark, folder)
    return headers.corrected_headers(books.headers, books.periods)


def sie_account_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's #KONTO, #IB, #UB and #RES lines in order."""
    return sie_records.build_account_records(
        *build_chart_and_figures(read_books(spark, folder))
    )


def sie_voucher_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's #VER and #TRANS lines in order, including the enclosing braces."""
    return sie_records.build_voucher_records(
        build_current_ledger(read_books(spark, folder), "description", "memo")
    )


def cp437_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find document lines that cannot be encoded in code page 437 so their text can be corrected."""
    return sie_records.cp437_audit(
        Closing.of(read_books(spark, folder)).document_lines()
    )


def sie_object_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find undeclared objects and duplicate object declarations, which importers may reject."""
    return objects.audit_objects(build_current_ledger(read_books(spark, folder)))


def sie_read_back(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export and re-parse the documents, then reconcile opening balances plus postings to the reported figures."""
    books = read_books(spark, folder)
    lines_df = export_documents(
        books, output or create_temp_folder(spark, "sie")
    ).documents()
    return sie_reading.reconcile_balances(
        sie_reading.parse_account_records(
            sie_reading.drop_header_lines(lines_df, books.headers)
        )
    )


def sie_conformance_check(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the documents and return their violations of the SIE 4 standard by line."""
    export = export_documents(
        read_books(spark, folder), output or create_temp_folder(spark, "sie")
    )
    return sie_conformance.check_documents(export.documents())
