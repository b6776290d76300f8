"""Tests for the output files of the year-end export."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from saldoverk import (
    Export,
    ExportOptions,
    export_documents,
    export_saved_books,
    export_year_end,
    read_books,
)
from saldoverk.operators.ledger import DISPLAY_COLUMNS, build_ledger, with_posting_time
from saldoverk.operators.periods import fiscal_years
from saldoverk.plans.exports.queries import year_end_export
from saldoverk.sources.books import landed_path
from saldoverk.sources.schemas import TABLE_SCHEMAS
from tests.support.books import (
    Book,
    write_tables,
    merged,
    build_sqlite_file,
    make_upload,
    write_rows,
)
from tests.support.comparing import rows_of
from tests.support.example_book import EXPECTED_DOCUMENT, HEADER, example_book
from tests.support.failures import stopped_before_publishing
from tests.support.files import read_csv_rows, read_file_bytes, pieces


def make_book_with_memo(book_id: str, memo: str) -> Book:
    book = example_book(book_id)
    book.row("splits", "t3-2")["memo"] = memo
    return book


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> Export:
    no_header_book = example_book("headless")
    no_year_book = example_book("yearless")
    no_header_book["headers"], no_year_book["periods"] = [], no_year_book["periods"][1:]
    tables = merged(
        example_book(),
        make_book_with_memo("euro", "10 €"),
        Book("empty", HEADER),
        no_header_book,
        no_year_book,
    )
    books = read_books(spark, write_tables(tables, tmp_path_factory.mktemp("landed")))
    return export_year_end(books, str(tmp_path_factory.mktemp("export")))


def test_document_is_written_in_utf8_and_cp437(export):
    assert (
        read_file_bytes(f"{export.path}/sie/book_id=ex") == EXPECTED_DOCUMENT.encode()
    )
    assert read_file_bytes(
        f"{export.path}/sie_cp437/book_id=ex"
    ) == EXPECTED_DOCUMENT.encode("cp437")


def test_unencodable_book_skips_only_cp437_output(export):
    assert read_file_bytes(
        f"{export.path}/sie/book_id=euro"
    ).decode() == EXPECTED_DOCUMENT.replace("Konsult", "10 €")
    assert not Path(f"{export.path}/sie_cp437/book_id=euro").exists()
    assert rows_of(export.findings("unencodable_books")) == [("euro", 1)]


def test_empty_book_produces_empty_reports(export):
    dimensions = "#DIM 8 Kund\n#DIM 9 Leverantör\n#DIM 10 Faktura\n"
    assert (
        read_file_bytes(f"{export.path}/sie/book_id=empty").decode()
        == HEADER + "\n" * 5 + dimensions + "\n" * 2
    )
    assert read_csv_rows(f"{export.path}/vat/book_id=empty") == [
        ["code", "month", "debit", "credit"]
    ]


@pytest.mark.parametrize(
    ("file", "content"),
    [
        (
            "balance/fiscal_year=2023/year_code=-1/book_id=ex",
            "code,value 1930,25500.00 2081,-25000.00 2611,-100.00",
        ),
        (
            "result/fiscal_year=2024/year_code=0/book_id=ex",
            "code,value 3010,-920.00 4010,200.00",
        ),
        ("result/fiscal_year=2023/year_code=-1/book_id=ex", "code,value 3010,-400.00"),
        (
            "vat/book_id=ex",
            "code,month,debit,credit 2611,2023-12-31,0.00,-100.00 2611,2024-01-31,20.00,-250.00"
            " 2641,2024-02-29,50.00,0.00",
        ),
        (
            "vat_total/book_id=ex",
            "code,month,value 2611,2023-12-31,-100.00 2611,2024-01-31,-230.00 2641,2024-02-29,50.00",
        ),
    ],
)
def test_csv_reports(export, file, content):
    assert (
        read_file_bytes(f"{export.path}/{file}").decode()
        == content.replace(" ", "\n") + "\n"
    )


def test_ledger_is_sorted_by_posting_time(export):
    header, *rows = read_csv_rows(f"{export.path}/ledger/book_id=ex")
    assert header == list(DISPLAY_COLUMNS)
    assert list(dict.fromkeys(row[3] for row in rows)) == [
        "t1",
        "t2",
        "t3",
        "t6",
        "t5",
        "t4",
        "t7",
    ]
    assert ",".join(rows[6]) == (
        "20240101,2024-01-01 10:59:00,Faktura,t3,Konsult,Försäljning,INCOME,3010,K1,000001,Åkerlund AB,,,-1000.000000"
    )


def test_inventory_counts_records_per_output(export):
    inventory = export.inventory().filter("book_id = 'ex'")
    assert rows_of(inventory, "output", "fiscal_year", "records") == [
        ("balance", 2023, 3),
        ("balance", 2024, 6),
        ("ledger", 2024, 17),
        ("result", 2023, 1),
        ("result", 2024, 2),
        ("sie", 2024, EXPECTED_DOCUMENT.count("\n")),
        ("sie_cp437", 2024, EXPECTED_DOCUMENT.count("\n")),
        ("vat", 2024, 3),
        ("vat_total", 2024, 3),
    ]


def test_data_quality_issues_are_reported_without_failing_export(export):
    def get_example_findings(name: str, *columns: str) -> list[tuple]:
        return rows_of(export.findings(name).filter("book_id = 'ex'"), *columns)

    assert rows_of(export.findings("skipped_books")) == [
        ("headless", "no header"),
        ("yearless", "no year 0"),
    ]
    assert get_example_findings("rejected_rows", "tx_guid", "reason") == [
        ("t7", "blank_code"),
        ("t9", "no_splits"),
    ]
    assert get_example_findings("imbalanced_vouchers", "voucher_no", "balance") == [
        (5, Decimal(-10))
    ]
    totals = get_example_findings(
        "year_totals",
        "fiscal_year",
        "assets",
        "equity_liabilities",
        "computed_result",
        "net_result",
    )
    assert totals == [
        (2023, 25500, -25100, 400, -400),
        (2024, 26640, -25530, 1110, -720),
    ]
    assert not list(Path(export.path).glob("*/book_id=*less"))


def test_reports_stale_header_when_fiscal_years_differ(spark, landed, output):
    folder = landed(merged(example_book(), example_book("left out")))
    periods = fiscal_years(read_books(spark, folder).headers, 2023, count=1)
    inventory = year_end_export(
        spark, folder, output, companies=["ex"], periods=periods
    )
    assert rows_of(inventory, "book_id", "fiscal_year") == [("ex", 2023)] * 7
    stale_headers = Export.latest(spark, output).findings("stale_headers")
    assert rows_of(stale_headers, "year_code", "status") == [
        (-1, "not_in_periods"),
        (0, "differs"),
    ]


def test_cp437_documents_are_empty_when_no_book_is_encodable(books_of, output):
    assert (
        export_documents(
            books_of(make_book_with_memo("euro", "10 €")), output, cp437=True
        )
        .cp437_documents()
        .isEmpty()
    )


def test_missing_table_fails_export_before_any_write(spark, tmp_path, output):
    for table in set(TABLE_SCHEMAS) - {"vendors"}:
        write_rows(table, example_book()[table], landed_path(str(tmp_path), table))
    with pytest.raises(AnalysisException, match="book_vendors"):
        export_year_end(read_books(spark, str(tmp_path)), output)
    assert not Path(output).exists()


def test_export_replaces_previous_version_atomically(spark, books_of, output):
    export_documents(books_of(merged(example_book(), example_book("gone"))), output)
    updated_books = books_of(make_book_with_memo("ex", "Ny text"))
    with stopped_before_publishing():
        export_documents(updated_books, output)
    assert (
        read_file_bytes(f"{Export.latest(spark, output).path}/sie/book_id=ex").decode()
        == EXPECTED_DOCUMENT
    )

    export_documents(updated_books, output)
    lines = EXPECTED_DOCUMENT.replace("Konsult", "Ny text").splitlines()
    assert rows_of(Export.latest(spark, output).documents()) == [
        ("ex", *line) for line in enumerate(lines, start=1)
    ]


def test_match_all_counts_split_once_per_invoice(books_of, output):
    book = example_book()
    book.row("invoices", "i2")["id"] = "K1"
    for match, expected_sales in [("best", "-920.00"), ("all", "-1920.00")]:
        export = export_documents(books_of(book), output, ExportOptions(match=match))
        assert (
            f"#RES 0 3010 {expected_sales}\n"
            in read_file_bytes(f"{export.path}/sie/book_id=ex").decode()
        )


def test_saved_files_produce_same_document_as_landed_tables(books_of, output, caplog):
    tables = merged(Book("ex", HEADER), Book("broken", HEADER))
    tables["files"] = [
        make_upload(
            1,
            "ex",
            2,
            build_sqlite_file(make_book_with_memo("ex", "same day, came in first")),
        ),
        make_upload(2, "ex", 2, build_sqlite_file(example_book())),
        make_upload(
            3,
            "ex",
            1,
            build_sqlite_file(make_book_with_memo("ex", "older, came in later")),
        ),
        make_upload(4, "ex", 3, b"<xml/>"),
        make_upload(5, "broken", 1, None),
        make_upload(6, "unknown", 1, build_sqlite_file(example_book())),
    ]
    books = books_of(tables)
    export = export_saved_books(
        books.files,
        books.headers,
        books.periods,
        output,
        ExportOptions(vat_codes=[2641]),
    )

    assert [folder.name for folder in Path(export.path).glob("sie/book_id=*")] == [
        "book_id=ex"
    ]
    assert (
        read_file_bytes(f"{export.path}/sie/book_id=ex").decode() == EXPECTED_DOCUMENT
    )
    assert read_csv_rows(f"{export.path}/vat_total/book_id=ex")[1:] == [
        ["2641", "2024-02-29", "50.00"]
    ]
    assert rows_of(export.findings("unreadable_files"), "file_id") == [(4,), (5,)]
    assert rows_of(export.findings("skipped_books")) == [
        ("broken", "no readable file"),
        ("unknown", "no header and no year 0"),
    ]
    assert "File 4 of book ex is unreadable" in caplog.text
