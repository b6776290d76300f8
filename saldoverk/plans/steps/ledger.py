"""Pipeline stages that build the ledger from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from saldoverk.functions.money import cents_columns
from saldoverk.operators import invoices, ledger, periods, postings
from saldoverk.operators.running import row_number, with_running_aggregates
from saldoverk.sources.books import Books, read_books

_ROW_KEY = ("book_id", "tx_guid", "split_guid")


def select_posting_columns(df: DataFrame) -> DataFrame:
    """Select the output columns shared by the stages that only filter postings."""
    return df.select(
        "book_id", "split_guid", "post_date", "code", *cents_columns("value")
    )


def _build_matched_rows(
    books: Books, invoices_df: DataFrame, match: ledger.MatchMode
) -> DataFrame:
    transactions_df = postings.parse_transactions(books.transactions, ["num"])
    splits_df = postings.parse_splits(books.splits, ["lot_guid"], copies=True)
    return ledger.match_invoices(transactions_df, splits_df, invoices_df, match)


def join_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Join transactions to their splits, keeping one row for each transaction with no splits."""
    books = read_books(spark, folder)
    transactions_df = postings.parse_transactions(books.transactions, ["raw_post_date"])
    joined_df = postings.join_splits(
        transactions_df, postings.parse_splits(books.splits)
    )
    return joined_df.select(
        *_ROW_KEY, "raw_post_date", "account_guid", *cents_columns("value")
    )


def join_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the joined rows with account details, before invalid rows are filtered out."""
    return postings.build_joined_rows(read_books(spark, folder)).select(
        *_ROW_KEY, "name", "account_type", "raw_code"
    )


def match_invoices(
    spark: SparkSession, folder: str, match: ledger.MatchMode = "best"
) -> DataFrame:
    """Return each joined row with its best-matching invoice, if any."""
    books = read_books(spark, folder)
    return _build_matched_rows(
        books, invoices.typed_invoices(books.invoices), match
    ).select(*_ROW_KEY, "invoice_guid", "invoice_id")


def join_customers(
    spark: SparkSession, folder: str, match: ledger.MatchMode = "best"
) -> DataFrame:
    """Enrich each matched row with the customer that owns its invoice, if any."""
    books = read_books(spark, folder)
    enriched_invoices_df = invoices.join_customers(
        invoices.typed_invoices(books.invoices), books.customers
    )
    return _build_matched_rows(books, enriched_invoices_df, match).select(
        *_ROW_KEY, "invoice_guid", "customer_id", "customer_name"
    )


def join_vendors(
    spark: SparkSession, folder: str, match: ledger.MatchMode = "best"
) -> DataFrame:
    """Enrich each matched row with the vendor that owns its invoice, if any."""
    books = read_books(spark, folder)
    enriched_invoices_df = invoices.join_vendors(
        invoices.typed_invoices(books.invoices), books.vendors
    )
    return _build_matched_rows(books, enriched_invoices_df, match).select(
        *_ROW_KEY, "invoice_guid", "vendor_id", "vendor_name"
    )


def coded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the joined rows that have an account code, regardless of date or amount."""
    return select_posting_columns(
        postings.filter_coded_rows(
            postings.build_joined_rows(read_books(spark, folder))
        )
    )


def through_year_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return postings through the end of each book's year 0, the input for all figures."""
    return select_posting_columns(postings.reported_postings(read_books(spark, folder)))


def current_year_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return postings within each book's year 0, the input for vouchers and objects."""
    return select_posting_columns(
        periods.filter_current_year(
            postings.reported_postings(read_books(spark, folder))
        )
    )


def ledger_order(spark: SparkSession, folder: str) -> DataFrame:
    """Map each split to its row number in the exported ledger, which does not include split IDs."""
    order_cols = ["posting_time", "tx_guid", "split_guid"]
    timestamped_df = ledger.with_posting_time(
        postings.reported_postings(read_books(spark, folder), "raw_post_date")
    )
    sort_keys_df = timestamped_df.select("book_id", *order_cols)
    return with_running_aggregates(
        sort_keys_df, ["book_id"], order_cols, row_no=row_number()
    ).select(*_ROW_KEY, "row_no")
