"""Test that archiving closed years carries balances forward and preserves all postings and account figures."""

from datetime import date
from decimal import Decimal

import pytest

from saldoverk import all_postings, fiscal_years, read_books
from saldoverk.jobs.posting_archive import PostingArchive
from saldoverk.operators.ledger import LEDGER_DETAILS
from saldoverk.operators.statements import compute_account_figures
from tests.support.books import Book, merged
from tests.support.comparing import assert_results_equal, rows_of
from tests.support.failures import stopped_before_publishing
from tests.support.files import snapshot_mtimes, find_unpublished_versions


def make_old_book() -> Book:
    book = Book()
    book.post("paid", "2021-03-01", (1510, 100, "settled"), (3010, -100))
    book.post("payment", "2022-04-01", (1510, -100, "settled"), (1930, 100))
    book.post(
        "nearly", "2022-05-01", (1510, 50, "short"), (1510, "-49.999999", "short")
    )
    book.post("credited", "2022-12-31", (1510, 70, "reused"), (1510, -70, "reused"))
    book.post("billed", "2023-01-01", (1510, 30, "reused"), (3010, -30))
    return book


def test_balances_are_carried_forward_per_code_and_open_lot(spark, books_of, output):
    book_without_periods = Book("whole", years=())
    book_without_periods.post("old", "2001-01-01", (1510, 5, "settled"))
    books = books_of(merged(make_old_book(), book_without_periods))
    archive = PostingArchive(spark, output)
    archive.update(all_postings(books, "lot_guid"), books.periods)
    carry_forward_date = date(2022, 12, 31)
    cutoff_date = date(2023, 1, 1)
    assert rows_of(
        archive.live(),
        "split_guid",
        "code",
        "lot_guid",
        "post_date",
        "value",
        "source_count",
    ) == [
        (None, 1510, None, carry_forward_date, 0, 2),
        (None, 1510, "reused", carry_forward_date, 0, 2),
        (None, 1510, "short", carry_forward_date, Decimal("0.000001"), 2),
        (None, 1930, None, carry_forward_date, 100, 1),
        (None, 3010, None, carry_forward_date, -100, 1),
        ("billed-1", 1510, "reused", cutoff_date, 30, 1),
        ("billed-2", 3010, None, cutoff_date, -30, 1),
        ("old-1", 1510, "settled", date(2001, 1, 1), 5, 1),
    ]


def test_restart_is_idempotent_and_preserves_postings_and_figures(
    spark, sample_folder, output, as_if_large
):
    books = read_books(spark, sample_folder)
    archive = PostingArchive(spark, output)
    postings = all_postings(books, *LEDGER_DETAILS)
    input_mtimes = snapshot_mtimes(sample_folder)
    with stopped_before_publishing():
        archive.update(postings, books.periods)
    assert archive.update(postings, books.periods)
    output_mtimes = snapshot_mtimes(output)
    assert not archive.update(postings, books.periods)
    assert (
        snapshot_mtimes(output),
        snapshot_mtimes(sample_folder),
        find_unpublished_versions(output),
    ) == (output_mtimes, input_mtimes, [])

    live_postings = archive.live().filter("split_guid IS NOT NULL").drop("source_count")
    assert_results_equal(
        live_postings.unionByName(archive.archived()).select(postings.columns), postings
    )
    assert_results_equal(
        *(
            compute_account_figures(df, books.periods).drop("posting_count")
            for df in (archive.live(), postings)
        )
    )


def test_incremental_archiving_matches_single_run(spark, books_of, output):
    books = books_of(make_old_book())
    postings = all_postings(books, "lot_guid")
    incremental = PostingArchive(spark, f"{output}/stepwise")
    single_run = PostingArchive(spark, f"{output}/at-once")
    incremental.update(postings.filter("tx_guid <> 'nearly'"), books.periods)
    for year in (2025, 2026):
        assert incremental.update(postings, fiscal_years(books.headers, year))
    single_run.update(postings, fiscal_years(books.headers, 2026))
    assert_results_equal(incremental.live(), single_run.live())
    assert_results_equal(incremental.archived(), single_run.archived())
    with pytest.raises(ValueError, match="archived through 2024-12-31"):
        incremental.update(postings, books.periods)


def test_books_without_postings_produce_empty_tables(spark, books_of, output):
    books = books_of(Book())
    archive = PostingArchive(spark, output)
    archive.update(all_postings(books, "lot_guid"), books.periods)
    assert archive.live().isEmpty() and archive.archived().isEmpty()
