"""CSV report and SIE document exports. Each query writes its files and returns data read back from them."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldoverk.functions.accounts import VAT_CODES
from saldoverk.functions.money import cents_columns
from saldoverk.jobs import year_end
from saldoverk.jobs.closing import ExportOptions
from saldoverk.operators import statements
from saldoverk.operators.ledger import DISPLAY_COLUMNS, build_ledger, with_posting_time
from saldoverk.plans.statements.queries import build_figures
from saldoverk.scratch import create_temp_folder
from saldoverk.sources.books import Books, read_books


def year_end_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    companies: Collection[str] | None = None,
    periods: DataFrame | None = None,
) -> DataFrame:
    """Run the full year-end job on the landed books and return one row per file with its record count.

    Covers all companies and their landed fiscal years unless overridden by `companies` or `periods`.
    """
    books = read_books(spark, folder)
    if periods is not None:
        books = books.replace(periods=periods)
    if companies is not None:
        books = books.only(companies)
    return year_end.export_year_end(
        books, output or create_temp_folder(spark, "export")
    ).inventory()


def saved_books_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the full year-end job on each book's latest readable file and return the documents with that file's ID."""
    books = read_books(spark, folder)
    export = year_end.export_saved_books(
        books.files,
        books.headers,
        books.periods,
        output or create_temp_folder(spark, "export"),
    )
    lines = export.documents().join(export.findings("used_files"), "book_id")
    return lines.select("book_id", "line_no", "file_id", "line")


def sie_document(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the full UTF-8 document for every book with a header and a year 0, returning one row per line."""
    return year_end.export_documents(
        read_books(spark, folder), output or create_temp_folder(spark, "sie")
    ).documents()


def sie_document_cp437(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the documents in CP437, the encoding importers expect, and return each line's bytes as hex."""
    export = year_end.export_documents(
        read_books(spark, folder),
        output or create_temp_folder(spark, "sie"),
        cp437=True,
    )
    return export.cp437_documents().select(
        "book_id", "line_no", F.hex("bytes").alias("bytes_hex")
    )


def sie_document_all_matches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the documents with each split repeated for every matching invoice, to reproduce legacy exports."""
    options = ExportOptions(match="all")
    return year_end.export_documents(
        read_books(spark, folder), output or create_temp_folder(spark, "sie"), options
    ).documents()
