"""Accounts receivable, accounts payable and counterparty queries."""

from pyspark.sql import DataFrame, SparkSession

from saldoverk.functions.money import cents_columns
from saldoverk.operators import parties, receivables
from saldoverk.operators.ledger import matched_postings
from saldoverk.operators.postings import all_postings, reported_postings
from saldoverk.plans.journal.queries import build_current_ledger
from saldoverk.sources.books import Books, read_books


def build_invoice_settlement(books: Books) -> DataFrame:
    return receivables.invoice_settlement(
        all_postings(books, "lot_guid"), receivables.get_invoices_with_side(books)
    )


def invoice_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the billed amount, outstanding amount and days to settle for each posted invoice and bill."""
    return build_invoice_settlement(read_books(spark, folder))


def open_invoice_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return receivables and payables outstanding at year end, by owner and age."""
    books = read_books(spark, folder)
    year_end_settlement_df = receivables.invoice_settlement(
        reported_postings(books, "lot_guid"), receivables.get_invoices_with_side(books)
    )
    return receivables.open_invoice_aging(year_end_settlement_df, books.periods)


def unapplied_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return receivable and payable postings with no invoice, along with suggested open invoice matches."""
    books = read_books(spark, folder)
    return receivables.suggest_invoice_matches(
        receivables.find_postings_without_invoice(books),
        build_invoice_settlement(books),
    )


def invoice_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps and duplicates in each book's customer invoice number sequence."""
    books = read_books(spark, folder)
    return receivables.find_invoice_number_gaps(books.invoices, books.customers)


def settlement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group lots linked by shared or partial payments so they can be reconciled together."""
    books = read_books(spark, folder)
    return receivables.find_settlement_groups(books.transactions, books.splits)


def party_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return a statement of account with a running balance for each customer and vendor."""
    entries_df = parties.party_statements(matched_postings(read_books(spark, folder)))
    amount_cols = cents_columns("value", "balance")
    return entries_df.select(
        "book_id",
        "split_guid",
        "side",
        "party_id",
        "entry_no",
        "post_date",
        "invoice_id",
        *amount_cols
    )


def top_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's top ten customers and top ten vendors for the current year."""
    return parties.top_parties(
        build_current_ledger(read_books(spark, folder)), count=10
    )


def similar_party_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate customers or vendors within each book by name similarity."""
    books = read_books(spark, folder)
    return parties.find_similar_party_names(books.customers, books.vendors)
