"""Jobs that update stored data from newly saved files or newly loaded postings."""

from pyspark.sql import DataFrame, SparkSession

from saldoverk.functions.money import cents_columns, to_millionths
from saldoverk.jobs.document_folder import DocumentFolder
from saldoverk.jobs.month_totals import MonthTotals
from saldoverk.jobs.posting_archive import PostingArchive
from saldoverk.jobs.saved_books import BookStore, SaveArchive
from saldoverk.operators.integrity import diff_books
from saldoverk.operators.ledger import LEDGER_DETAILS
from saldoverk.operators.postings import all_postings
from saldoverk.scratch import create_temp_folder, materialize
from saldoverk.session import run_concurrently
from saldoverk.sources.books import Books, read_books
from saldoverk.sources.saves import Saves


def _build_merged_store(
    spark: SparkSession, landed_books: Books, output: str
) -> BookStore:
    store = BookStore(spark, f"{output}/books")
    archive = SaveArchive(spark, f"{output}/uploads")
    _, saves = run_concurrently(
        spark,
        [lambda: store.seed(landed_books), lambda: archive.ingest(landed_books.files)],
    )
    store.merge(saves)
    return store


def book_file_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest all uploaded SQLite files into six tables and summarize each file's read status and contents."""
    return (
        SaveArchive(spark, output or create_temp_folder(spark, "uploads"))
        .ingest(read_books(spark, folder).files)
        .summary()
    )


def merge_book_saves(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge each book's latest readable file into a copy of the six landed tables and return the merged splits."""
    return (
        _build_merged_store(
            spark,
            read_books(spark, folder),
            output or create_temp_folder(spark, "merged"),
        )
        .books()
        .splits
    )


def book_save_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail of the rows inserted, updated and deleted by each book's latest readable file."""
    landed_books = read_books(spark, folder)
    saves = Saves.unpack(
        landed_books.files, f"{create_temp_folder(spark, 'saves')}/rows"
    )
    latest_saves_df = materialize(saves.newest())
    return diff_books(
        landed_books.only(latest_saves_df).stacked(), saves.rows_of(latest_saves_df)
    )


def reexport_changed_books(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the landed books, merge the saved files, and rewrite only the documents changed by the merge."""
    landed_books, output = read_books(spark, folder), output or create_temp_folder(
        spark, "documents"
    )
    documents = DocumentFolder(spark, f"{output}/documents")
    _, store = run_concurrently(
        spark,
        [
            lambda: documents.seed(landed_books),
            lambda: _build_merged_store(spark, landed_books, output),
        ],
    )
    merged_books = store.books().replace(
        periods=landed_books.periods, headers=landed_books.headers
    )
    return documents.refresh(merged_books, only=store.table.sources())


def incremental_month_totals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally load a table of monthly account totals, one entry year at a time."""
    totals = MonthTotals(spark, output or create_temp_folder(spark, "month-totals"))
    totals.catch_up(all_postings(read_books(spark, folder), "entered_on"))
    return totals.read().select(
        "book_id",
        "code",
        "month",
        *cents_columns("debit", "credit"),
        "posting_count",
        "load_count",
    )


def archive_closed_years(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive postings that predate each book's periods and return the live table with their totals carried forward."""
    books = read_books(spark, folder)
    archive = PostingArchive(spark, output or create_temp_folder(spark, "postings"))
    archive.update(all_postings(books, *LEDGER_DETAILS), books.periods)
    value_col = to_millionths("value").alias("value_millionths")
    return archive.live().select(
        "book_id",
        "split_guid",
        "code",
        "lot_guid",
        "post_date",
        value_col,
        "source_count",
    )
