"""Tests for streaming reports, run in micro-batches with restarts from checkpoints in between."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from saldoverk import build_ledger
from saldoverk.operators.ledger import LEDGER_COLUMNS
from saldoverk.session import STREAM_DEFAULTS
from saldoverk.sinks import versions
from saldoverk.streaming.arrivals import read_table_stream
from saldoverk.streaming.figures import StreamingStatements, StreamingVat
from saldoverk.streaming.ledger import StreamingLedger
from saldoverk.streaming.monitors import (
    StreamingLateEntries,
    StreamingOpenLots,
    StreamingTransactionProblems,
)
from saldoverk.streaming.saves import StreamingSavedFigures
from tests.support.books import Book, build_sqlite_file, make_upload, write_rows
from tests.support.comparing import assert_results_equal, rows_of
from tests.support.example_book import example_book
from tests.support.failures import stopped_before_publishing


class StreamInputFolder:
    """Input directory for one table's streaming file source."""

    def __init__(self, spark, base_dir: Path, table: str):
        self._table = table
        self._folder = base_dir / table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_table_stream(
            spark, str(self._folder), table, files_per_batch=1
        )

    def deliver(self, rows: list[dict]) -> None:
        write_rows(self._table, rows, self._folder / f"{next(self._numbers)}.parquet")


@pytest.fixture
def inbox(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return lambda table: StreamInputFolder(spark, tmp_path, table)


def test_ledger_writes_each_split_exactly_once_after_batch_failure(
    spark, books_of, inbox, output
):
    book = example_book()
    splits = inbox("splits")
    report = StreamingLedger(spark, output)
    books = books_of(book)
    splits.deliver(book["splits"][8:] * 2)
    splits.deliver(
        [
            *book["splits"][:12],
            book["splits"][0] | {"guid": "orphan", "tx_guid": "gone"},
        ]
    )
    with stopped_before_publishing(successes=1):
        report.follow(splits.stream, books).awaitTermination()
    report.follow(splits.stream, books).awaitTermination()
    assert_results_equal(report.read(), build_ledger(books).select(*LEDGER_COLUMNS))
    assert rows_of(report.quarantined(), "split_guid", "reason") == [
        ("orphan", "no_transaction"),
        ("t7-2", "blank_code"),
    ]


def test_replay_of_published_but_uncommitted_batch_is_idempotent(
    spark, books_of, inbox, output
):
    book = example_book()
    splits = inbox("splits")
    report = StreamingVat(spark, output)
    books = books_of(book)
    create_marker = versions.create_marker

    def publish_then_fail(*args):
        create_marker(*args)
        raise OSError("stopped by the test")

    splits.deliver(book["splits"][6:])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(versions, "create_marker", publish_then_fail)
        report.follow(splits.stream, books).awaitTermination()
    splits.deliver(book["splits"])
    report.follow(splits.stream, books).awaitTermination()
    assert rows_of(report.read(), "code", "month", "debit", "credit") == [
        (2611, date(2023, 12, 31), 0, -100),
        (2611, date(2024, 1, 31), 20, -250),
        (2641, date(2024, 2, 29), 50, 0),
    ]


def test_late_arriving_transaction_updates_later_balances_in_running_stream(
    spark, books_of, inbox, output
):
    book = example_book()
    transactions = inbox("transactions")
    report = StreamingStatements(spark, output, interval="100 milliseconds")
    transactions.deliver(book["transactions"][1:])
    query = report.follow(transactions.stream, books_of(book))
    try:
        query.processAllAvailable()
        assert rows_of(report.read().filter("code = 1930"), "year_code", "value") == [
            (-1, 500),
            (0, 1640),
        ]
        transactions.deliver(book["transactions"])
        query.processAllAvailable()
        assert rows_of(report.read().filter("code = 1930"), "year_code", "value") == [
            (-1, 25500),
            (0, 26640),
        ]
    finally:
        query.stop()


def test_problem_is_retracted_when_missing_rows_arrive(spark, inbox, output):
    book = Book()
    transactions = inbox("transactions")
    splits = inbox("splits")
    book.post("a", "2024-01-01", (1930, 5), (3010, -5))
    book.post("b", "2024-01-01", (1930, 7), (3010, -7))
    report = StreamingTransactionProblems(spark, output)
    for tx_guids, split_guids, expected in [
        (["a"], ["b-1"], [("a", "no_splits", 0), ("b", "no_transaction", 7)]),
        (["a", "b"], ["a-1", "a-2", "b-1"], [("b", "imbalanced", 7)]),
        ([], ["b-2", "a-2"], []),
    ]:
        transactions.deliver([book.row("transactions", guid) for guid in tx_guids])
        splits.deliver([book.row("splits", guid) for guid in split_guids])
        report.follow(transactions.stream, splits.stream).awaitTermination()
        assert rows_of(report.read(), "tx_guid", "problem", "balance") == expected


def test_settled_lot_is_removed_and_retains_history_when_reopened(
    spark, books_of, inbox, output
):
    book = example_book()
    splits = inbox("splits")
    report = StreamingOpenLots(spark, output)
    book.post("refund", "2024-06-01", (1510, 50, "lot1"))
    invoices = books_of(book).invoices
    for guids, expected in [
        (["t4-2"], [("i1", -125000, 1)]),
        (["t3-1", "t4-2"], []),
        (["refund-1"], [("i1", 5000, 3)]),
    ]:
        splits.deliver([book.row("splits", guid) for guid in guids])
        report.follow(splits.stream, invoices).awaitTermination()
        assert (
            rows_of(report.read(), "invoice_guid", "open_cents", "split_count")
            == expected
        )


def test_late_entry_alerts_are_deduplicated(spark, books_of, inbox, output):
    book = Book()
    transactions = inbox("transactions")
    report = StreamingLateEntries(spark, output)
    book.post("late", "2023-12-30", enter_date="20240102080000")
    book.post("on time", "2023-12-30", enter_date="2023-12-31 23:59:59")
    for _ in range(2):
        transactions.deliver(book["transactions"])
        report.follow(transactions.stream, books_of(book).periods).awaitTermination()
        assert rows_of(report.read(), "tx_guid", "year_code", "days_after_end") == [
            ("late", -1, 2)
        ]


def test_report_uses_rocksdb_state_store_without_changing_session_conf(
    spark, books_of, inbox, output
):
    transactions = inbox("transactions")
    transactions.deliver(example_book()["transactions"])
    query = StreamingLateEntries(spark, output).follow(
        transactions.stream, books_of(example_book()).periods
    )
    query.awaitTermination()
    assert "rocksdb" in query.lastProgress.json
    assert not any(spark.conf.get(key, None) for key in STREAM_DEFAULTS)


def test_figures_use_latest_readable_save(spark, books_of, inbox, output):
    small_book = Book("ex")
    files = inbox("files")
    report = StreamingSavedFigures(spark, output)
    small_book.post("t", "2024-01-01", (1910, 5))
    periods = books_of(small_book).periods
    files.deliver([make_upload(1, "ex", 1, build_sqlite_file(example_book()))])
    report.follow(files.stream, periods).awaitTermination()

    files.deliver(
        [
            make_upload(2, "ex", 5, build_sqlite_file(small_book)),
            make_upload(3, "ex", 9, None),
        ]
    )
    with stopped_before_publishing(successes=1):
        report.follow(files.stream, periods).awaitTermination()
    assert rows_of(report.read().groupBy("file_id").count()) == [(1, 8)]

    files.deliver([make_upload(4, "ex", 3, build_sqlite_file(example_book()))])
    report.follow(files.stream, periods).awaitTermination()
    assert rows_of(report.read(), "file_id", "code", "value") == [(2, 1910, 5)]
    assert rows_of(report.quarantined(), "file_id", "reason") == [(3, "no content")]
