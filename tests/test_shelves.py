"""Test single-shuffle bucketing of books that fit in one partition, and compression of intermediate tables."""

import re

import pytest

from saldoverk import read_books
from saldoverk.frames import union_all
from saldoverk.jobs.closing import Closing
from saldoverk.operators.shelves import BUCKET_COLUMN, plan_bucketing
from saldoverk.plans.catalog import discover_queries
from tests.support.comparing import assert_results_equal, run_sql_definition, rows_of
from tests.support.example_book import example_book

pytestmark = pytest.mark.usefixtures("as_if_large")

PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_every_row_is_bucketed_or_belongs_to_a_large_book(spark, configure):
    configure({PARTITION_SIZE_KEY: "10k"})
    # Synthetic data: one book is large by row count and another by text size.
    data = [
        *[("many", "")] * 100,
        ("long", "x" * 20_000),
        *[("small", None)] * 3,
        (None, ""),
    ]
    df = spark.createDataFrame(data, "book_id string, memo string")
    bucketed_df, large_books_df = (
        partitioner(df) for partitioner in plan_bucketing(df)
    )
    assert rows_of(
        bucketed_df.groupBy("book_id", BUCKET_COLUMN).count(), "book_id", "count"
    ) == [(None, 1), ("small", 3)]
    assert rows_of(large_books_df.groupBy("book_id").count()) == [
        ("long", 1),
        ("many", 100),
    ]


@pytest.mark.parametrize("name", ["ledger_all_matches", "clean_ledger"])
def test_ledger_combines_large_and_bucketed_books(
    spark, sample_folder, configure, name
):
    books = read_books(spark, sample_folder)
    book_ids_df = union_all(
        books.table(table).select("book_id")
        for table in ("transactions", "splits", "accounts", "invoices")
    )
    max_rows_per_book = max(
        count for _, count in rows_of(book_ids_df.groupBy("book_id").count())
    )
    configure({PARTITION_SIZE_KEY: str(200 * max_rows_per_book)})
    bucketed_count, large_count = (
        partitioner(books.splits).count() for partitioner in plan_bucketing(book_ids_df)
    )
    assert bucketed_count and large_count
    assert_results_equal(
        discover_queries()[name](spark, sample_folder),
        run_sql_definition(name, sample_folder),
    )


def test_conformance_check_records_use_zstd_compression(spark, landed):
    files = discover_queries()["sie_conformance_check"](
        spark, landed(example_book())
    ).inputFiles()
    record_files = [
        file for file in files if "well_formed" in spark.read.parquet(file).columns
    ]
    assert record_files and all(file.endswith(".zstd.parquet") for file in record_files)


def test_document_ledger_uses_zstd_compression(books_of):
    files = Closing.of(books_of(example_book())).ledger.inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_document_lines_use_binary_sort_keys_for_guids(books_of):
    lines = Closing.of(books_of(example_book())).document_lines()
    assert [data_type for name, data_type in lines.dtypes if name.endswith("guid")] == [
        "binary"
    ] * 3
