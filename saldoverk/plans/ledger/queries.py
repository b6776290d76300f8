"""Queries that transform the raw tables into the ledger used by all reports."""

from pyspark.sql import DataFrame, SparkSession

from saldoverk.functions.guids import unpack_guids
from saldoverk.functions.money import cents_columns
from saldoverk.jobs import tables
from saldoverk.operators import invoices
from saldoverk.operators.ledger import INVOICE_COLUMNS, matched_postings
from saldoverk.operators.postings import parse_splits, parse_transactions
from saldoverk.scratch import create_temp_folder
from saldoverk.sources.books import read_books

ACTIVITY_PER_ACCOUNT_TYPE_SQL = """
WITH invoiced_lots AS (
    -- The hint lets Spark split a hot lot in the join below.
    SELECT /*+ REBALANCE */ i.book_id, i.post_lot, count(c.guid) > 0 AS of_customer, count(v.guid) > 0 AS of_vendor
    FROM invoices i
    LEFT JOIN customers c ON c.guid = i.owner_guid AND c.book_id = i.book_id
    LEFT JOIN vendors v ON v.guid = i.owner_guid AND v.book_id = i.book_id
    GROUP BY i.book_id, i.post_lot
),
marked_splits AS (
    SELECT s.book_id, s.tx_guid, s.account_guid, l.post_lot IS NOT NULL AS invoiced, l.of_customer, l.of_vendor
    FROM splits s
    LEFT JOIN invoiced_lots l ON l.post_lot = s.lot_guid AND l.book_id = s.book_id
    WHERE s.lot_guid IS NOT NULL
    UNION ALL
    -- Most splits have no lot, and are led past the join.
    SELECT book_id, tx_guid, account_guid, false, false, false FROM splits WHERE lot_guid IS NULL
),
per_transaction AS (
    SELECT s.book_id,
           a.account_type,
           count(*) AS split_count,
           count_if(s.invoiced) AS invoiced_splits,
           count_if(s.of_customer) AS customer_splits,
           count_if(s.of_vendor) AS vendor_splits
    FROM marked_splits s
    LEFT JOIN accounts a ON a.guid = s.account_guid AND a.book_id = s.book_id
    -- Joined last, the transactions leave their splits together for this grouping.
    JOIN (SELECT /*+ REBALANCE */ DISTINCT guid, book_id FROM transactions) t
      ON t.guid = s.tx_guid AND t.book_id = s.book_id
    GROUP BY s.tx_guid, s.book_id, a.account_type
)
SELECT book_id,
       account_type,
       sum(split_count) AS split_count,
       count(*) AS transaction_count,
       sum(invoiced_splits) AS invoiced_splits,
       sum(customer_splits) AS customer_splits,
       sum(vendor_splits) AS vendor_splits
FROM per_transaction
GROUP BY book_id, account_type
"""


def typed_postings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return every valid split with its date, account and exact value, separating out invalid splits."""
    postings = tables.write_postings(
        read_books(spark, folder), output or create_temp_folder(spark, "postings")
    )
    return postings.filter("outcome = 'posted'").select(
        "book_id",
        "split_guid",
        "tx_guid",
        "account_guid",
        "lot_guid",
        "post_date",
        "enter_date",
        "description",
        "memo",
        "name",
        "account_type",
        "code",
        *cents_columns("value"),
    )


def rejected_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the splits and empty transactions excluded from the ledger, each with its rejection reason."""
    return tables.quarantine_rejected_rows(
        read_books(spark, folder), output or create_temp_folder(spark, "quarantine")
    )


def invoice_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return all invoices matching each split by transaction, lot or number, with the best match flagged."""
    books = read_books(spark, folder).packed()
    matches = invoices.invoice_matches(
        parse_transactions(books.transactions, ["num"]),
        parse_splits(books.splits, ["lot_guid"], copies=True),
        invoices.typed_invoices(books.invoices),
    )
    return unpack_guids(matches)


def clean_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write every posting through year end with its best-matching invoice and that invoice's customer or vendor."""
    ledger = tables.write_ledger(
        read_books(spark, folder), output or create_temp_folder(spark, "ledger")
    )
    return ledger.select(
        "book_id",
        "split_guid",
        "post_date",
        "enter_date",
        "description",
        "tx_guid",
        "memo",
        "name",
        "account_type",
        "code",
        *INVOICE_COLUMNS,
        *cents_columns("value"),
        "current_year",
    )


def ledger_all_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger with a row for every invoice that a posting matches, each with the posting's full value."""
    return matched_postings(read_books(spark, folder), match="all").select(
        "book_id",
        "split_guid",
        "invoice_guid",
        "tx_guid",
        "post_date",
        "code",
        *INVOICE_COLUMNS,
        *cents_columns("value"),
    )


def book_sql(
    spark: SparkSession, folder: str, statement: str = ACTIVITY_PER_ACCOUNT_TYPE_SQL
) -> DataFrame:
    """Run SQL over the six raw tables of all books. The default query counts activity per account type."""
    return read_books(spark, folder).sql(statement)
