"""An append-only ledger built from a stream of splits."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from saldoverk.functions.guids import SPLIT_REFERENCES, pack_guids, unpack_guids
from saldoverk.functions.money import MONEY
from saldoverk.operators import invoices
from saldoverk.operators.ledger import LEDGER_COLUMNS, LEDGER_DETAILS
from saldoverk.operators.periods import get_current_years
from saldoverk.operators.postings import (
    REJECTED_COLUMNS,
    TRANSACTION_KEY,
    join_accounts,
    rejection_reason,
    parse_splits,
    parse_transactions,
)
from saldoverk.scratch import short_lived_folder, materialize, write_table
from saldoverk.sinks.append_table import AppendTable
from saldoverk.sources.books import Books
from saldoverk.streaming.live_report import StreamingReport

_COLUMNS = (*LEDGER_COLUMNS, "raw_code", "reason")
_COLUMN_TYPES = {
    "current_year": "boolean",
    "post_date": "date",
    "code": "int",
    "value": MONEY,
}
_MAX_BROADCAST_BOOKS = 500_000


class StreamingLedger(StreamingReport):
    """Writes each split exactly once: to the ledger, enriched with account, invoice and party, or to quarantine."""

    @cached_property
    def _table(self) -> AppendTable:
        schema = ", ".join(
            f"{name} {_COLUMN_TYPES.get(name, 'string')}" for name in _COLUMNS
        )
        return AppendTable(self.spark, f"{self.root}/table", schema)

    def follow(self, splits: DataFrame, books: Books) -> StreamingQuery:
        """Append a stream of splits, enriched from a static snapshot of the other tables in `books`."""
        books = books.packed()
        invoice_index = invoices.invoice_index(invoices.owned_invoices(books))
        with_invoices = invoices.look_up_by_number(
            parse_transactions(books.transactions, LEDGER_DETAILS), invoice_index
        )
        transactions = materialize(
            with_invoices.join(
                get_current_years(books.periods), "book_id", "left"
            ).withColumn("has_transaction", lit(True))
        )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_folder(self.spark, "batch") as temp_folder:
                new_splits = self._as_table(
                    pack_guids(batch_df, ["split_guid"]), temp_folder
                )
                batch_accounts, batch_index, batch_transactions = (
                    _filter_to_batch_books(
                        new_splits,
                        temp_folder,
                        books.accounts,
                        invoice_index,
                        transactions,
                    )
                )
                enriched = invoices.look_up_by_lot(
                    join_accounts(new_splits, batch_accounts), batch_index
                )
                enriched = invoices.look_up_by_transaction(
                    enriched.join(batch_transactions, TRANSACTION_KEY, "left"),
                    batch_index,
                )
                self._table.append(
                    unpack_guids(_classify_splits(invoices.choose_invoice(enriched))),
                    batch_id,
                )

        # A split's own GUID is the streaming state key, which persists across runs, so it is packed after deduplication.
        parsed_splits = parse_splits(
            pack_guids(splits, SPLIT_REFERENCES), LEDGER_DETAILS
        )
        return self._once_per_batch(parsed_splits, self._table.folder, append_batch)

    def read(self) -> DataFrame:
        return self._table.read().filter("reason IS NULL").select(*LEDGER_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the rejected splits as in `postings.rejected_rows`, plus those with reason 'no_transaction'."""
        return self._table.read().filter("reason IS NOT NULL").select(*REJECTED_COLUMNS)


def _filter_to_batch_books(
    batch_df: DataFrame, temp_folder: str, *tables: DataFrame
) -> list[DataFrame]:
    """Filter the tables to the books in the batch, unless there are too many book IDs to broadcast."""
    book_ids = write_table(
        batch_df.select("book_id").distinct(), f"{temp_folder}/books"
    )
    if book_ids.count() > _MAX_BROADCAST_BOOKS:
        return list(tables)
    return [table.join(broadcast(book_ids), "book_id", "left_semi") for table in tables]


def _classify_splits(enriched: DataFrame) -> DataFrame:
    """Classify enriched splits as ledger rows or rejected rows. Valid splits dated after year 0 are dropped."""
    return (
        enriched.withColumn(
            "reason",
            when(col("has_transaction"), rejection_reason()).otherwise(
                "no_transaction"
            ),
        )
        .filter("reason IS NOT NULL OR post_date <= year_end")
        .withColumn("current_year", expr("post_date >= year_start"))
        .select(*_COLUMNS)
    )
