"""Test reading SQLite books from uploads and from disk. The corrupt files are synthetic test data."""

import sqlite3
from pathlib import Path

import pyarrow as pa
import pytest

from saldoverk import build_ledger
from saldoverk.jobs.saved_books import SaveArchive
from saldoverk.plans.upkeep.queries import book_file_ingest
from saldoverk.sources.saves import Saves
from tests.support.books import merged, build_sqlite_file, make_upload
from tests.support.comparing import assert_results_equal, rows_of
from tests.support.example_book import example_book
from tests.support.failures import stopped_before_publishing
from tests.support.saves import read_upload_tables

VALID_FILE = build_sqlite_file(example_book())


def make_modified_file(*statements: str) -> bytes:
    return build_sqlite_file(example_book(), *statements)


UNREADABLE_CASES = [
    (None, "no content"),
    (b"", "no content"),
    (b'<?xml version="1.0"?>', "not a SQLite database"),
    (VALID_FILE[:17], "not a database"),
    (VALID_FILE[: len(VALID_FILE) // 2], "malformed"),
    (VALID_FILE[:-1], "cut off"),
    (VALID_FILE[:4096] + b"\xff" * 4096 + VALID_FILE[8192:], "damaged|malformed"),
    (make_modified_file("DROP TABLE vendors"), "no such table: vendors"),
    (
        make_modified_file(
            "DROP TABLE vendors", "CREATE VIEW vendors AS SELECT * FROM customers"
        ),
        "no such table: vendors",
    ),
    (make_modified_file("ALTER TABLE splits DROP COLUMN memo"), "no such column: memo"),
    (
        make_modified_file("UPDATE splits SET value_num = 1.5 WHERE guid = 't1-1'"),
        "wrong type in splits",
    ),
    (make_modified_file("UPDATE accounts SET name = x'00'"), "wrong type in accounts"),
    (make_modified_file("UPDATE vendors SET name = CAST(x'ff' AS text)"), "decode"),
    (make_modified_file("UPDATE customers SET guid = NULL"), "guids in customers"),
    (make_modified_file("UPDATE invoices SET guid = 'same'"), "guids in invoices"),
]


def test_unreadable_files_are_quarantined_without_partial_ingestion(books_of, output):
    files = [
        make_upload(file_id, "ex", 1, content)
        for file_id, (content, _) in enumerate(UNREADABLE_CASES)
    ]
    saves = Saves.unpack(books_of({"files": files}).files, output)
    for (_, reason), (_, expected) in zip(
        rows_of(saves.quarantined, "file_id", "reason"), UNREADABLE_CASES, strict=True
    ):
        assert any(substring in reason for substring in expected.split("|"))
    assert [folder.name for folder in Path(output).glob("table_name=*")] == [
        "table_name=quarantine"
    ]


def test_readable_files_are_stored_unchanged(books_of, output):
    wal_mode_file = VALID_FILE[:18] + b"\x02\x02" + VALID_FILE[20:]
    extended_schema_file = make_modified_file(
        "CREATE TABLE notes (text)", "ALTER TABLE vendors RENAME COLUMN name TO NAME"
    )
    files = [
        make_upload(1, "wal", 1, wal_mode_file),
        make_upload(2, "more", 1, extended_schema_file),
        make_upload(3, "empty", 1, build_sqlite_file({})),
    ]
    books = books_of(
        merged(example_book("wal"), example_book("more"), {"files": files})
    )
    saves = Saves.unpack(books.files, output)
    assert_results_equal(saves.books(saves.newest()).stacked(), books.stacked())
    assert rows_of(saves.summary())[2] == (3, "empty", True, *[0] * 8)


def test_ingest_reports_control_totals_per_upload(spark, sample, sample_folder):
    expected = []
    for file in sample["files"]:
        totals = [None] * 8
        if book := read_upload_tables(file):
            debits = sum(max(split["value_num"] or 0, 0) for split in book["splits"])
            totals = [
                *map(len, book.values()),
                debits,
                sum(len(row["description"] or "") for row in book["transactions"]),
            ]
        expected.append((file["file_id"], file["book_id"], book is not None, *totals))
    assert rows_of(book_file_ingest(spark, sample_folder)) == sorted(expected)


def test_ingest_is_idempotent(spark, books_of, output):
    files = books_of(
        {
            "files": [
                make_upload(1, "ex", 1, VALID_FILE),
                make_upload(2, "ex", 2, None),
                make_upload(3, "ex", 3, VALID_FILE),
            ]
        }
    ).files
    archive = SaveArchive(spark, output)
    archive.ingest(files.filter("file_id < 3"))
    with stopped_before_publishing():
        archive.ingest(files)
    archive.ingest(files)
    saves = archive.ingest(files)
    assert rows_of(saves.summary(), "file_id", "split_rows") == [
        (1, 20),
        (2, None),
        (3, 20),
    ]
    assert saves.quarantined.count() == 1
