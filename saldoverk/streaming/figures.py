"""Streaming aggregations for monthly VAT and financial statements. Totals are stored without rounding."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from saldoverk.functions.accounts import VAT_CODES
from saldoverk.functions.money import MONEY_SUM
from saldoverk.operators.periods import assign_periods, filter_through_year_end
from saldoverk.operators.postings import (
    ACCOUNT_KEY,
    TRANSACTION_KEY,
    join_accounts,
    parse_accounts,
    parse_splits,
    parse_transactions,
)
from saldoverk.operators.vat import vat_debit_credit, vat_postings
from saldoverk.scratch import materialize
from saldoverk.sinks.keyed_table import KeyedTable
from saldoverk.sources.books import Books
from saldoverk.streaming.live_report import StreamingReport, salted_join


class StreamingVat(StreamingReport):
    """`debit` and `credit` totals per book, VAT account and month. Late postings update their posting month."""

    @cached_property
    def _table(self) -> KeyedTable:
        schema = f"book_id string, code int, month date, debit {MONEY_SUM}, credit {MONEY_SUM}"
        return KeyedTable(
            self.spark, f"{self.root}/table", schema, ["book_id", "code", "month"]
        )

    def follow(
        self, splits: DataFrame, books: Books, codes: Collection[int] = VAT_CODES
    ) -> StreamingQuery:
        """Aggregate a stream of splits against a static snapshot of the transactions and accounts in `books`."""
        vat_accounts = materialize(
            vat_postings(parse_accounts(books.accounts), codes).select(
                *ACCOUNT_KEY, "code"
            )
        )
        post_dates = materialize(parse_transactions(books.transactions).dropna())
        # Filter to VAT accounts first to keep other splits out of the deduplication state.
        vat_splits = parse_splits(
            salted_join(splits, vat_accounts, ACCOUNT_KEY)
        ).filter("value IS NOT NULL")

        def aggregate_batch(new_splits: DataFrame) -> DataFrame:
            return vat_debit_credit(
                new_splits.join(vat_accounts, ACCOUNT_KEY).join(
                    post_dates, TRANSACTION_KEY
                ),
                codes,
            )

        return self._add_into(
            self._table,
            vat_splits.select(*ACCOUNT_KEY, "tx_guid", "value"),
            aggregate_batch,
        )

    def read(self) -> DataFrame:
        return self._table.read()


class StreamingStatements(StreamingReport):
    """The closing balance or result (`value`) and `posting_count` per account and period."""

    _KEYS = ("book_id", "year_code", "code")

    @cached_property
    def _table(self) -> KeyedTable:
        schema = f"book_id string, year_code int, code int, value {MONEY_SUM}, posting_count bigint"
        return KeyedTable(self.spark, f"{self.root}/table", schema, self._KEYS)

    def follow(self, transactions: DataFrame, books: Books) -> StreamingQuery:
        """Aggregate a stream of transactions against the static splits, accounts and periods in `books`."""
        amounts = materialize(
            join_accounts(parse_splits(books.splits), books.accounts)
            .dropna(subset=["tx_guid", "code", "value"])
            .groupBy(*TRANSACTION_KEY, "code")
            .agg(F.sum("value").alias("value"), count("*").alias("postings"))
        )

        def aggregate_batch(new_transactions: DataFrame) -> DataFrame:
            dated_amounts = filter_through_year_end(
                new_transactions, books.periods
            ).join(amounts, TRANSACTION_KEY)
            return (
                assign_periods(dated_amounts, books.periods, "statement")
                .groupBy(*self._KEYS)
                .agg(
                    F.sum("value").alias("value"),
                    F.sum("postings").alias("posting_count"),
                )
            )

        return self._add_into(
            self._table, parse_transactions(transactions), aggregate_batch
        )

    def read(self) -> DataFrame:
        return self._table.read()
