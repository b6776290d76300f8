"""Build the ledger: every posting through the year end with its account, invoice, customer and vendor."""

from collections.abc import Collection
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace

from saldoverk.broadcasts import broadcast_if_small
from saldoverk.frames import union_all
from saldoverk.functions.guids import unpack_guids
from saldoverk.functions.money import amount
from saldoverk.operators.invoices import (
    owned_invoices,
    with_all_invoices,
    with_best_invoice,
)
from saldoverk.operators.periods import get_current_years
from saldoverk.operators.postings import (
    Denominator,
    find_empty_transactions,
    is_posting,
    join_accounts,
    rejection_reason,
    parse_splits,
    parse_transactions,
    filter_valid_rows,
)
from saldoverk.operators.shelves import BUCKET_COLUMN, plan_bucketing
from saldoverk.scratch import materialize
from saldoverk.sources.books import Books

MatchMode = Literal["best", "all"]

LEDGER_DETAILS = (
    "num",
    "raw_post_date",
    "enter_date",
    "description",
    "lot_guid",
    "memo",
)
INVOICE_COLUMNS = (
    "invoice_id",
    "customer_id",
    "customer_name",
    "vendor_id",
    "vendor_name",
)

# Ledger display columns, in export order.
DISPLAY_COLUMNS = (
    "post_date",
    "enter_date",
    "description",
    "tx_guid",
    "memo",
    "name",
    "account_type",
    "code",
    *INVOICE_COLUMNS,
    "value",
)
LEDGER_COLUMNS = (
    "book_id",
    "split_guid",
    "invoice_guid",
    "account_guid",
    "raw_post_date",
    "current_year",
    *DISPLAY_COLUMNS,
)

# Sort keys for a book's exported ledger. Requires the column added by `with_posting_time`.
LEDGER_ORDER = ("posting_time", "tx_guid", "split_guid", "invoice_guid")

_MATCHERS = {"best": with_best_invoice, "all": with_all_invoices}


def match_invoices(
    transactions: DataFrame, splits: DataFrame, invoices: DataFrame, match: MatchMode
) -> DataFrame:
    """Join typed transactions, splits and invoices.

    With 'best', each split gets at most one invoice. With 'all', a split is duplicated for every matching
    invoice and inflates every sum, so this mode is only useful for reproducing exports made that way.
    """
    if match not in _MATCHERS:
        raise ValueError(
            f"Unknown match mode {match!r}; choose from {tuple(_MATCHERS)}"
        )
    return _MATCHERS[match](transactions, splits, invoices)


def _matched_rows(
    books: Books,
    transactions: DataFrame,
    detail_cols: Collection[str],
    match: MatchMode,
    denominator: Denominator,
) -> DataFrame:
    """Deduplicate typed transactions and run `match_invoices`. A book that fits in a bucket is shuffled only once."""
    # Compute `value` last: its integer numerator and denominator are cheaper to shuffle than a decimal.
    splits = parse_splits(books.splits, detail_cols, denominator, copies=True).drop(
        "value"
    )
    invoices = materialize(owned_invoices(books), compact=True)
    partitioners = plan_bucketing(
        books.transactions.select("book_id", "description"),
        books.splits.select("book_id", "memo"),
        books.accounts.select("book_id", "name"),
        invoices,
    )
    return union_all(
        match_invoices(
            partitioner(transactions).distinct(),
            join_accounts(partitioner(splits), partitioner(books.accounts)),
            partitioner(invoices),
            match,
        ).drop(BUCKET_COLUMN)
        for partitioner in partitioners
    ).withColumn("value", amount("value_num", denominator))


def matched_postings(
    books: Books,
    *detail_cols: str,
    match: MatchMode = "best",
    denominator: Denominator = "quantity_denom",
) -> DataFrame:
    """Return `postings.reported_postings` with the given detail columns, `invoice_guid` and `INVOICE_COLUMNS`."""
    books = books.packed()
    detail_cols = (*detail_cols, "num", "lot_guid")
    transactions = parse_transactions(
        books.transactions, detail_cols, broadcast_if_small(books.periods), copies=True
    )
    return unpack_guids(
        filter_valid_rows(
            _matched_rows(books, transactions, detail_cols, match, denominator)
        )
    )


def build_ledger(
    books: Books, match: MatchMode = "best", denominator: Denominator = "quantity_denom"
) -> DataFrame:
    """Build the ledger for every book that has a year 0, with `LEDGER_COLUMNS` and that year's bounds."""
    postings = matched_postings(
        books, *LEDGER_DETAILS, match=match, denominator=denominator
    )
    return postings.select(*LEDGER_COLUMNS, "year_start", "year_end")


def ledger_and_rejects(
    books: Books, match: MatchMode = "best", denominator: Denominator = "quantity_denom"
) -> DataFrame:
    """Return the rows of both `build_ledger` and `postings.rejected_rows` from a single join.

    Rejected rows have a `reason`. In 'all' mode, rejected splits also appear once per matching invoice.
    """
    books = books.packed()
    transactions = parse_transactions(books.transactions, LEDGER_DETAILS, copies=True)
    transactions_with_year = transactions.join(
        get_current_years(broadcast_if_small(books.periods)), "book_id", "left"
    )
    return unpack_guids(
        _matched_rows(books, transactions_with_year, LEDGER_DETAILS, match, denominator)
        .filter("split_guid IS NOT NULL")
        .unionByName(
            find_empty_transactions(transactions.distinct(), books.splits),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "reason": rejection_reason(),
                "current_year": expr("post_date >= year_start"),
            }
        )
        .filter(~is_posting() | expr("post_date <= year_end"))
        .select(*LEDGER_COLUMNS, "year_start", "year_end", "reason", "raw_code")
    )


def document_ledger(
    books: Books, match: MatchMode = "best", denominator: Denominator = "quantity_denom"
) -> DataFrame:
    """Return the ledger columns a document needs. Prior years are only aggregated, so their details are null."""
    postings = matched_postings(
        books, "description", "memo", match=match, denominator=denominator
    )
    detail_cols = (
        "tx_guid",
        "split_guid",
        "invoice_guid",
        "description",
        "memo",
        *INVOICE_COLUMNS,
    )
    summary_cols = (
        "book_id",
        "account_guid",
        "name",
        "code",
        "post_date",
        "value",
        "current_year",
    )
    return postings.selectExpr(
        *summary_cols,
        *(f"if(current_year, {name}, NULL) AS {name}" for name in detail_cols),
    )


def with_posting_time(ledger: DataFrame) -> DataFrame:
    """Add `posting_time`, the digits of the raw timestamp, which sort chronologically in either date format."""
    return ledger.withColumn(
        "posting_time", regexp_replace("raw_post_date", "[^0-9]+", "")
    )
