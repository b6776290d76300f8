"""Streaming monitors for issues that need a bookkeeper's attention."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, when
from pyspark.sql.streaming import StreamingQuery

from saldoverk.functions.dates import posting_date
from saldoverk.functions.money import MONEY_SUM, to_cents, is_imbalanced, sum_if
from saldoverk.operators.periods import is_in_period
from saldoverk.operators.postings import TRANSACTION_KEY, parse_splits
from saldoverk.scratch import materialize
from saldoverk.sinks.keyed_table import KeyedTable
from saldoverk.streaming.live_report import StreamingReport, salted_join


class StreamingTransactionProblems(StreamingReport):
    """Tracks incomplete or imbalanced transactions, removing them once later rows resolve the problem.

    `problem` is the first match among 'no_transaction', 'no_splits', 'bad_amount' and 'imbalanced'.
    """

    @cached_property
    def _table(self) -> KeyedTable:
        schema = f"book_id string, tx_guid string, problem string, split_count bigint, balance {MONEY_SUM}"
        return KeyedTable(
            self.spark,
            f"{self.root}/table",
            schema,
            TRANSACTION_KEY,
            keep="problem IS NOT NULL",
        )

    def follow(self, transactions: DataFrame, splits: DataFrame) -> StreamingQuery:
        """Reconcile the two streams. A transaction's rows may arrive out of order and arbitrarily late."""
        # A running aggregate per transaction avoids the row buffering of a stream-stream join.
        events = (
            parse_splits(splits.filter("tx_guid IS NOT NULL"))
            .selectExpr(*TRANSACTION_KEY, "true AS is_split", "value")
            .union(transactions.selectExpr("guid", "book_id", "false", "NULL"))
        )
        totals = events.groupBy(*TRANSACTION_KEY).agg(
            expr("bool_or(NOT is_split) AS has_transaction"),
            expr("bool_or(is_split AND value IS NULL) AS has_bad_amount"),
            count_if("is_split").alias("split_count"),
            sum_if("is_split").alias("balance"),
        )
        problem = (
            when(~col("has_transaction"), "no_transaction")
            .when(col("split_count") == 0, "no_splits")
            .when(col("has_bad_amount"), "bad_amount")
            .when(is_imbalanced("balance"), "imbalanced")
        )
        return self._upsert_into(self._table, totals.withColumn("problem", problem))

    def read(self) -> DataFrame:
        return self._table.read()


class StreamingOpenLots(StreamingReport):
    """Tracks lots with an outstanding balance. A settled lot is removed, and reappears if a later split reopens it."""

    _KEYS = ["lot_guid", "book_id"]

    @cached_property
    def _table(self) -> KeyedTable:
        schema = "book_id string, lot_guid string, invoice_guid string, open_cents bigint, split_count bigint"
        return KeyedTable(
            self.spark, f"{self.root}/table", schema, self._KEYS, keep="open_cents <> 0"
        )

    def follow(self, splits: DataFrame, invoices: DataFrame) -> StreamingQuery:
        """Aggregate a stream of splits by lot, linking each lot to its invoice with the lowest GUID."""
        lot_invoices = materialize(
            invoices.filter("post_lot IS NOT NULL")
            .groupBy(col("post_lot").alias("lot_guid"), "book_id")
            .agg(F.min("guid").alias("invoice_guid"))
        )
        lot_totals = (
            parse_splits(splits.filter("lot_guid IS NOT NULL"), ["lot_guid"])
            .filter("value IS NOT NULL")
            .groupBy(*self._KEYS)
            .agg(
                to_cents(F.sum("value")).alias("open_cents"),
                count("*").alias("split_count"),
            )
        )
        return self._upsert_into(
            self._table, lot_totals.join(lot_invoices, self._KEYS, "left")
        )

    def read(self) -> DataFrame:
        return self._table.read()


class StreamingLateEntries(StreamingReport):
    """Alerts on transactions backdated into a period that has ended, since they make its exports stale."""

    _SCHEMA = "book_id string, tx_guid string, year_code int, post_date date, entered_on date, days_after_end int"

    def follow(self, transactions: DataFrame, periods: DataFrame) -> StreamingQuery:
        transaction_dates = transactions.select(
            "book_id",
            "guid",
            posting_date("post_date").alias("post_date"),
            posting_date("enter_date").alias("entered_on"),
        )
        # Deduplicate last so that the state store holds one key per alert rather than per transaction.
        alerts = (
            salted_join(transaction_dates, periods, ["book_id"])
            .filter(is_in_period("activity") & expr("entered_on > end_date"))
            .withColumns(
                {
                    "tx_guid": col("guid"),
                    "days_after_end": datediff("entered_on", "end_date"),
                }
            )
            .select(
                "book_id",
                "tx_guid",
                "year_code",
                "post_date",
                "entered_on",
                "days_after_end",
            )
            .dropDuplicates([*TRANSACTION_KEY, "year_code"])
        )
        return self._start(
            alerts.writeStream.format("parquet").option("path", f"{self.root}/table")
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.root}/table")
