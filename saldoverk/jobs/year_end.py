"""Year-end export job: writes each book's CSV reports and its SIE document in UTF-8 and CP437."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from saldoverk.frames import union_all
from saldoverk.jobs.closing import DEFAULT_OPTIONS, Closing, ExportOptions
from saldoverk.jobs.notices import (
    UNREADABLE_FILE,
    UNREADABLE_PATH,
    log,
    log_row_warnings,
)
from saldoverk.operators import journal, statements, vat
from saldoverk.operators.headers import check_header_periods
from saldoverk.operators.ledger import with_posting_time
from saldoverk.operators.periods import get_current_years, get_reported_periods
from saldoverk.operators.readiness import blocked_books
from saldoverk.operators.sie_records import unencodable_books
from saldoverk.scratch import create_temp_folder, write_table
from saldoverk.session import run_concurrently
from saldoverk.sinks import csv_reports, sie_files
from saldoverk.sinks.csv_reports import CsvReport
from saldoverk.sinks.versions import VersionedFolder
from saldoverk.sources.books import Books
from saldoverk.sources.loose_files import sort_out_book_files, sort_out_headers
from saldoverk.sources.saves import Saves
from saldoverk.sources.schemas import BOOK_TABLE_SCHEMAS

UTF8_DOCUMENTS = "sie"
CP437_DOCUMENTS = "sie_cp437"

# Findings tables written with an export, mapped to the warning template logged for their rows.
FINDING_MESSAGES = {
    "skipped_books": "Book {book_id} is not exported: {reason}",
    "unencodable_books": "Book {book_id} gets no code page 437 document: {bad_lines} of its lines do not fit",
    "stale_headers": "The header and periods of book {book_id} disagree on year {year_code}: {status}",
    "rejected_rows": "Transaction {tx_guid} of book {book_id} has a row that is left out: {reason}",
    "imbalanced_vouchers": "Voucher {voucher_no} of book {book_id} is off by {balance}",
    "unreadable_files": UNREADABLE_FILE,
    "used_files": None,
    "year_totals": None,
}


class Export:
    """The result of one export run: a folder per output, plus a Parquet table per finding type in `findings/`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def latest(cls, spark: SparkSession, output: str) -> Export:
        """Return the latest completed export in `output`."""
        return cls(spark, VersionedFolder(spark, output).latest().path)

    def report(self, report: CsvReport) -> DataFrame:
        return report.read(self.spark, f"{self.path}/{report.name}")

    def documents(self) -> DataFrame:
        return sie_files.read_documents(self.spark, f"{self.path}/{UTF8_DOCUMENTS}")

    def cp437_documents(self) -> DataFrame:
        return sie_files.read_document_bytes(
            self.spark, f"{self.path}/{CP437_DOCUMENTS}"
        )

    def findings(self, name: str) -> DataFrame:
        """Read a table listed in `FINDING_MESSAGES`. Only SQLite exports have `unreadable_files` and `used_files`."""
        return self.spark.read.parquet(f"{self.path}/findings/{name}")

    def inventory(self) -> DataFrame:
        """Return one row per file of a full export, with the number of `records` read back from it."""
        counters = {report.name: report.count_rows for report in csv_reports.REPORTS}
        counters |= dict.fromkeys(
            [UTF8_DOCUMENTS, CP437_DOCUMENTS], sie_files.count_lines
        )

        def count_records(output: str) -> DataFrame:
            return counters[output](self.spark, f"{self.path}/{output}").withColumn(
                "output", lit(output)
            )

        record_counts = union_all(
            run_concurrently(
                self.spark, [partial(count_records, output) for output in counters]
            )
        )
        return (
            record_counts.drop("fiscal_year")
            .fillna({"year_code": 0})
            .join(self.findings("year_totals"), statements.PERIOD_KEY)
            .select("book_id", "output", "year_code", "fiscal_year", "records")
        )


def export_year_end(
    books: Books, output: str, options: ExportOptions = DEFAULT_OPTIONS
) -> Export:
    """Write all reports and both SIE documents for every book that has a header and a year 0.

    Filter companies with `books.only(...)` and select years with `books.replace(periods=...)`.
    Invalid rows, imbalanced vouchers and skipped books are recorded as findings and never fail the run.
    The export fully replaces the previous one in `output`, but only after all writes have completed.
    """
    books.require(*BOOK_TABLE_SCHEMAS, "periods", "headers")
    with _publish_export(books.periods.sparkSession, output) as export:
        _report_finding(export, "skipped_books", blocked_books(books))
        _write_all_outputs(export, books, options)
    return export


def export_saved_books(
    files: DataFrame,
    headers: DataFrame,
    periods: DataFrame,
    output: str,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> Export:
    """Run the year-end export on uploaded SQLite files, using the latest readable file for each book."""
    saves = Saves.unpack(
        files, f"{create_temp_folder(files.sparkSession, 'saves')}/rows"
    )
    with _publish_export(files.sparkSession, output) as export:
        unreadable_files = _report_finding(
            export, "unreadable_files", saves.quarantined
        )
        used_files = _report_finding(export, "used_files", saves.newest())
        _write_readable_books(
            export,
            saves.books(used_files).replace(headers=headers, periods=periods),
            used_files,
            unreadable_files,
            options,
        )
    return export


def export_book_folder(
    folder: str,
    periods: DataFrame,
    output: str,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> Export:
    """Run the year-end export on a folder of SQLite books and header files (see `loose_files` for naming).

    Books may still be open: all committed rows are read, and the folder is never modified. Unreadable
    books and headers are recorded as findings, and the remaining books are exported.
    """
    spark = periods.sparkSession
    files, headers = run_concurrently(
        spark,
        [
            partial(classify, spark, folder)
            for classify in (sort_out_book_files, sort_out_headers)
        ],
    )
    invalid_headers = headers.filter("reason IS NOT NULL").drop("content")
    books = files.books.replace(
        headers=headers.filter("reason IS NULL").select("book_id", "content"),
        periods=periods,
    )
    with _publish_export(spark, output) as export:
        unreadable_files = _report_finding(
            export,
            "unreadable_files",
            files.unreadable.unionByName(invalid_headers),
            UNREADABLE_PATH,
        )
        _write_readable_books(
            export,
            books,
            _report_finding(export, "used_files", files.readable),
            unreadable_files,
            options,
        )
    return export


def export_documents(
    books: Books,
    output: str,
    options: ExportOptions = DEFAULT_OPTIONS,
    cp437: bool = False,
) -> Export:
    """Write only the SIE documents, in UTF-8 by default or in code page 437 if `cp437` is set."""
    books.require(*BOOK_TABLE_SCHEMAS, "periods", "headers")
    with _publish_export(books.periods.sparkSession, output) as export:
        report_skipped = partial(
            _report_finding, export, "skipped_books", blocked_books(books)
        )
        closing, _ = run_concurrently(
            export.spark, [partial(Closing.of, books, options), report_skipped]
        )
        if cp437:
            _write_cp437(export, sie_files.in_pieces(closing.document_lines()))
        else:
            sie_files.write_documents(
                closing.document_lines(), f"{export.path}/{UTF8_DOCUMENTS}"
            )
    return export


def export_report(
    report: CsvReport, rows: DataFrame, periods: DataFrame, output: str
) -> Export:
    """Write a single CSV report for every book that has a year 0."""
    with _publish_export(rows.sparkSession, output) as export:
        _write_csv(export, report, rows, periods)
    return export


@contextmanager
def _publish_export(spark: SparkSession, output: str) -> Iterator[Export]:
    with VersionedFolder(spark, output).publish("export", full=True) as version:
        export = Export(spark, version.draft)
        yield export
    export.path = version.path
    log.info("Published %s", version.path)


def _write_readable_books(
    export: Export,
    books: Books,
    used_files: DataFrame,
    unreadable_files: DataFrame,
    options: ExportOptions,
) -> None:
    """Export the books in `used_files`, and report the rest as skipped instead of exporting them as empty."""
    known_book_ids = union_all(
        table.select("book_id")
        for table in (unreadable_files, books.headers, books.periods)
    ).distinct()
    missing_books = known_book_ids.join(used_files, "book_id", "left_anti").withColumn(
        "reason", lit("no readable file")
    )
    readable_books = books.only(used_files)
    books = books.replace(
        headers=readable_books.headers, periods=readable_books.periods
    )
    _report_finding(
        export, "skipped_books", blocked_books(books, used_files).union(missing_books)
    )
    _write_all_outputs(export, books, options)


def _write_all_outputs(export: Export, books: Books, options: ExportOptions) -> None:
    closing = Closing.of(books, options, whole_ledger=True)
    monthly_vat = vat.vat_debit_credit(closing.ledger, options.vat_codes)
    reports = {
        csv_reports.LEDGER: with_posting_time(closing.ledger),
        csv_reports.BALANCE: statements.get_closing_balances(
            closing.figures, dense=False
        ),
        csv_reports.RESULT: statements.get_period_results(closing.figures, dense=False),
        csv_reports.VAT: monthly_vat,
        csv_reports.VAT_TOTAL: vat.vat_net(monthly_vat),
    }
    findings = {
        "rejected_rows": closing.rejected,
        "imbalanced_vouchers": journal.imbalanced(closing.register),
        "stale_headers": check_header_periods(closing.headers, closing.periods).filter(
            "status <> 'ok'"
        ),
        "year_totals": statements.summarize_statements(
            closing.figures, closing.periods
        ),
    }

    def write_documents() -> None:
        pieces = sie_files.in_pieces(closing.document_lines())
        run_concurrently(
            export.spark,
            [partial(write, export, pieces) for write in (_write_utf8, _write_cp437)],
        )

    run_concurrently(
        export.spark,
        [
            write_documents,
            *(
                partial(_write_csv, export, report, rows, closing.periods)
                for report, rows in reports.items()
            ),
            *(
                partial(_report_finding, export, name, rows)
                for name, rows in findings.items()
            ),
        ],
    )


def _report_finding(
    export: Export, finding: str, rows: DataFrame, warning: str | None = None
) -> DataFrame:
    finding_df = write_table(rows, f"{export.path}/findings/{finding}")
    if warning := warning or FINDING_MESSAGES[finding]:
        log_row_warnings(finding_df, f"findings/{finding}", warning)
    return finding_df


def _write_csv(
    export: Export, report: CsvReport, rows: DataFrame, periods: DataFrame
) -> None:
    file_periods = (
        get_reported_periods(periods)
        if "year_code" in report.file_keys
        else get_current_years(periods)
    )
    report.write(rows, file_periods, f"{export.path}/{report.name}")


def _write_utf8(export: Export, pieces: DataFrame) -> None:
    sie_files.write_pieces(pieces, f"{export.path}/{UTF8_DOCUMENTS}")


def _write_cp437(export: Export, pieces: DataFrame) -> None:
    """Write CP437 documents, skipping unencodable books so that no character is dropped or replaced."""
    excluded_books = _report_finding(
        export, "unencodable_books", unencodable_books(pieces)
    )
    sie_files.write_cp437_pieces(
        sie_files.without_books(pieces, excluded_books),
        f"{export.path}/{CP437_DOCUMENTS}",
    )
