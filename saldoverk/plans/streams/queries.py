"""Queries that replay landed rows through a streaming report in micro-batches and return its final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from saldoverk.functions.accounts import statement_type
from saldoverk.functions.money import cents_columns, to_millionths
from saldoverk.scratch import create_temp_folder
from saldoverk.sources.books import read_books
from saldoverk.streaming.arrivals import backfill
from saldoverk.streaming.figures import StreamingStatements, StreamingVat
from saldoverk.streaming.ledger import StreamingLedger
from saldoverk.streaming.monitors import (
    StreamingLateEntries,
    StreamingOpenLots,
    StreamingTransactionProblems,
)
from saldoverk.streaming.saves import StreamingSavedFigures


def stream_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ledger by appending splits as they arrive."""
    report = StreamingLedger(spark, create_temp_folder(spark, "live-ledger"))
    report.follow(
        backfill(spark, folder, "splits"), read_books(spark, folder)
    ).awaitTermination()
    return report.read().select(
        "book_id",
        "split_guid",
        "tx_guid",
        "post_date",
        "code",
        "memo",
        "invoice_id",
        "customer_id",
        "vendor_id",
        *cents_columns("value"),
    )


def stream_vat_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Update monthly VAT debit, credit and net totals as splits arrive."""
    report = StreamingVat(spark, create_temp_folder(spark, "live-vat"))
    report.follow(
        backfill(spark, folder, "splits"), read_books(spark, folder)
    ).awaitTermination()
    monthly_df = report.read().withColumn("net", expr("debit + credit"))
    return monthly_df.select(
        "book_id", "code", "month", *cents_columns("debit", "credit", "net")
    )


def stream_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Update closing balances and results per period as transactions arrive."""
    report = StreamingStatements(spark, create_temp_folder(spark, "live-statements"))
    report.follow(
        backfill(spark, folder, "transactions"), read_books(spark, folder)
    ).awaitTermination()
    return report.read().select(
        "book_id",
        "year_code",
        "code",
        statement_type().alias("kind"),
        *cents_columns("value"),
        "posting_count",
    )


def stream_imbalanced_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Track incomplete or unbalanced transactions across the transaction and split streams."""
    report = StreamingTransactionProblems(
        spark, create_temp_folder(spark, "live-problems")
    )
    report.follow(
        backfill(spark, folder, "transactions"), backfill(spark, folder, "splits")
    ).awaitTermination()
    return report.read().select(
        "book_id",
        "tx_guid",
        "problem",
        "split_count",
        to_millionths("balance").alias("balance_millionths"),
    )


def stream_book_saves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-end figures from each book's latest readable save as files are uploaded."""
    report = StreamingSavedFigures(spark, create_temp_folder(spark, "live-saves"))
    report.follow(
        backfill(spark, folder, "files"), read_books(spark, folder).periods
    ).awaitTermination()
    return report.read().select(
        "book_id", "code", "file_id", *cents_columns("value"), "posting_count"
    )


def stream_open_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Track invoice lots with an outstanding balance as billing and payment splits arrive."""
    report = StreamingOpenLots(spark, create_temp_folder(spark, "live-lots"))
    report.follow(
        backfill(spark, folder, "splits"), read_books(spark, folder).invoices
    ).awaitTermination()
    return report.read()


def stream_late_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each incoming transaction entered after the end of its fiscal year."""
    report = StreamingLateEntries(spark, create_temp_folder(spark, "live-late-entries"))
    report.follow(
        backfill(spark, folder, "transactions"), read_books(spark, folder).periods
    ).awaitTermination()
    return report.read()
