"""Tests that incremental jobs match a full recompute, even after failures and reruns."""

from collections import defaultdict
from pathlib import Path

import pytest

from saldoverk import all_postings
from saldoverk.jobs.document_folder import DocumentFolder
from saldoverk.jobs.month_totals import MonthTotals
from saldoverk.jobs.saved_books import BookStore
from saldoverk.plans.exports.queries import saved_books_export, year_end_export
from saldoverk.plans.streams.queries import stream_book_saves
from saldoverk.plans.upkeep import queries
from saldoverk.sources.saves import Saves
from saldoverk.sources.schemas import BOOK_TABLE_SCHEMAS
from tests.support.books import (
    Book,
    write_tables,
    merged,
    build_sqlite_file,
    make_upload,
)
from tests.support.comparing import assert_results_equal, run_sql_definition, rows_of
from tests.support.example_book import EXPECTED_DOCUMENT, example_book
from tests.support.failures import stopped_before_publishing
from tests.support.files import (
    read_file_bytes,
    snapshot_mtimes,
    find_unpublished_versions,
)
from tests.support.saves import apply_latest_uploads, get_latest_readable_uploads


@pytest.fixture(scope="module")
def saved_folder(sample, tmp_path_factory) -> str:
    return write_tables(apply_latest_uploads(sample), tmp_path_factory.mktemp("saved"))


def get_expected_documents(folder: str) -> dict[str, list[tuple[int, str]]]:
    documents = defaultdict(list)
    for row in (
        run_sql_definition("sie_document", folder).sort_by("line_no").to_pylist()
    ):
        documents[row["book_id"]].append((row["line_no"], row["line"]))
    return documents


def test_merged_splits_match_latest_saves(spark, sample, sample_folder):
    result = queries.merge_book_saves(spark, sample_folder)
    expected = {
        tuple(map(split.get, result.columns))
        for split in apply_latest_uploads(sample)["splits"]
    }
    rows = rows_of(result)
    assert set(rows) == expected and len(rows) == len(expected)


def test_changes_match_diff_between_landed_and_saved_books(
    spark, sample, sample_folder
):
    saved, expected = apply_latest_uploads(sample), []
    for table, schema in BOOK_TABLE_SCHEMAS.items():
        old, new = (
            {(row["book_id"], table, row["guid"]): row for row in tables[table]}
            for tables in (sample, saved)
        )
        expected += [(*key, "insert", None) for key in new.keys() - old.keys()]
        expected += [(*key, "delete", None) for key in old.keys() - new.keys()]
        for key in old.keys() & new.keys():
            if changed_columns := sorted(
                name
                for name in schema.names
                if old[key].get(name) != new[key].get(name)
            ):
                expected.append((*key, "update", ",".join(changed_columns)))
    assert rows_of(queries.book_save_changes(spark, sample_folder)) == sorted(expected)


def test_saved_books_export_matches_landed_books_export(
    spark, sample, sample_folder, saved_folder
):
    documents = get_expected_documents(saved_folder)
    expected = [
        (book_id, line_no, upload["file_id"], line)
        for book_id, upload in get_latest_readable_uploads(sample).items()
        for line_no, line in documents[book_id]
    ]
    assert rows_of(saved_books_export(spark, sample_folder)) == sorted(expected)


def test_streaming_figures_match_latest_saves(
    spark, sample, sample_folder, saved_folder
):
    uploads = get_latest_readable_uploads(sample)
    expected = [
        (
            row["book_id"],
            row["code"],
            uploads[row["book_id"]]["file_id"],
            row["value_cents"],
            row["posting_count"],
        )
        for row in run_sql_definition("stream_statements", saved_folder).to_pylist()
        if row["year_code"] == 0 and row["book_id"] in uploads
    ]
    assert rows_of(stream_book_saves(spark, sample_folder)) == sorted(expected)


def test_incremental_refresh_matches_full_export(
    spark, sample_folder, saved_folder, output
):
    old = get_expected_documents(sample_folder)
    new = get_expected_documents(saved_folder)
    report = queries.reexport_changed_books(spark, sample_folder, output)
    assert rows_of(report) == sorted(
        (book, old[book] != new[book], len(old[book]), len(new[book])) for book in new
    )
    documents = DocumentFolder(spark, f"{output}/documents").documents()
    assert rows_of(documents) == sorted(
        (book, *line) for book, lines in new.items() for line in lines
    )


def test_refresh_rewrites_only_changed_documents(spark, books_of, output):
    folder = DocumentFolder(spark, output)
    folder.refresh(
        books_of(merged(*map(example_book, ["edited", "next year", "closed"])))
    )
    initial_mtimes = snapshot_mtimes(output)
    initial_manifest = dict(rows_of(folder.record(), "book_id", "folder"))

    edited = example_book("edited")
    next_year = example_book("next year")
    edited.row("splits", "t3-2")["memo"] = "Ny text"
    next_year.post("t10", "2025-03-01", (1930, 1), (3010, -1))
    books = books_of(merged(edited, next_year, example_book("new")))
    with stopped_before_publishing():
        folder.refresh(books)
    assert dict(rows_of(folder.record(), "book_id", "folder")) == initial_manifest

    assert rows_of(folder.refresh(books), "book_id", "rewritten") == [
        ("edited", True),
        ("new", True),
        ("next year", False),
    ]
    manifest = dict(rows_of(folder.record(), "book_id", "folder"))
    assert manifest["next year"] == initial_manifest["next year"]
    assert read_file_bytes(
        f"{output}/{manifest['edited']}/book_id=edited"
    ).decode() == EXPECTED_DOCUMENT.replace("Konsult", "Ny text")
    assert initial_mtimes.items() <= snapshot_mtimes(output).items()

    assert folder.refresh(books).filter("rewritten").isEmpty()
    assert folder.documents().count() == 3 * EXPECTED_DOCUMENT.count("\n")


@pytest.mark.parametrize(
    ("query", "successes"),
    [
        (year_end_export, 0),
        (saved_books_export, 0),
        (queries.reexport_changed_books, 4),
    ],
)
def test_failed_export_cleans_up_and_preserves_unrelated_files(
    spark, landed, output, query, successes
):
    book = example_book()
    book["files"] = [
        make_upload(
            1, "ex", 1, build_sqlite_file(book, "UPDATE splits SET memo = 'Ny text'")
        )
    ]
    folder = landed(book)
    unrelated_file = Path(output, "notes.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("Mine")
    with stopped_before_publishing(successes):
        query(spark, folder, output)
    assert not find_unpublished_versions(output)

    assert not query(spark, folder, output).isEmpty()
    assert (
        not find_unpublished_versions(output) and unrelated_file.read_text() == "Mine"
    )
    documents = [read_file_bytes(file) for file in Path(output).rglob("sie/book_id=ex")]
    assert documents and len(documents) == len(set(documents))


def test_merge_is_atomic_and_ignores_stale_saves(spark, books_of, tmp_path):
    def unpack_saves(name: str, *uploads: dict) -> Saves:
        return Saves.unpack(
            books_of({"files": list(uploads)}).files, str(tmp_path / name)
        )

    landed_books = books_of(
        merged(example_book("saved"), example_book("emptied"), example_book("other"))
    )
    store = BookStore(spark, str(tmp_path / "store"))
    store.seed(landed_books)
    edited = example_book("saved")
    edited.row("accounts", "a1930")["name"] = "Bank"
    edited["vendors"].clear()
    newer_saves = unpack_saves(
        "newer",
        make_upload(1, "saved", 9, build_sqlite_file(edited)),
        make_upload(2, "emptied", 9, build_sqlite_file({})),
    )
    with stopped_before_publishing():
        store.merge(newer_saves)
    assert_results_equal(store.books().stacked(), landed_books.stacked())

    assert store.merge(newer_saves).count() == 2
    store.seed(landed_books)
    assert store.merge(newer_saves).isEmpty()
    store.table.compact()
    assert store.merge(
        unpack_saves(
            "older",
            make_upload(3, "saved", 8, build_sqlite_file({})),
            make_upload(4, "other", 10, b"x"),
        )
    ).isEmpty()
    assert_results_equal(
        store.books().stacked(),
        books_of(merged(edited, example_book("other"))).stacked(),
    )


def test_loads_are_idempotent_and_backdated_postings_update_past_months(
    spark, books_of, output
):
    book = Book()
    for guid, enter_date in [
        ("on time", "2023-03-02"),
        ("backdated", "2024-06-01"),
        ("undated", None),
    ]:
        book.post(guid, "2023-03-01", (1930, "0.005"), enter_date=enter_date)
    postings = all_postings(books_of(book), "entered_on")
    totals = MonthTotals(spark, output)
    with stopped_before_publishing(successes=1):
        totals.catch_up(postings)
    assert totals.applied_loads() == ["2023"]

    totals.catch_up(postings)
    assert not totals.apply("2024", postings)
    assert totals.apply("by hand", postings.limit(1))
    assert totals.applied_loads() == ["2023", "2024", "undated", "by hand"]
    assert rows_of(totals.read(), "string(debit)", "posting_count", "load_count") == [
        ("0.020000", 4, 4)
    ]
