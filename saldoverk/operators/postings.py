"""Build postings from raw splits. A posting is a split with a transaction, an account and a valid code, date and value.

Each table is parsed before it is joined, so a date is parsed once per transaction and a code once per
account. Transactions are deduplicated first to prevent join fan-out. Splits can be deduplicated after the
join, which co-locates duplicates anyway and can split skewed partitions. Because `distinct` prevents
column pruning, callers specify which `DETAIL_COLUMNS` they need.
"""

from collections.abc import Collection
from functools import partial
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, trim, when

from saldoverk.functions.accounts import parse_account_code
from saldoverk.functions.dates import posting_date
from saldoverk.functions.guids import unpack_guids
from saldoverk.functions.money import amount
from saldoverk.functions.text import one_line, strip_newlines
from saldoverk.operators.periods import filter_through_year_end
from saldoverk.operators.shelves import with_hash_join_hint, get_bucket_keys
from saldoverk.sources.books import Books

Denominator = Literal["quantity_denom", "value_denom"]

# The GUID comes first: sorts compare a prefix of the first key, and GUIDs have higher cardinality than book IDs.
TRANSACTION_KEY = ["tx_guid", "book_id"]
ACCOUNT_KEY = ["account_guid", "book_id"]

_TRANSACTION_DETAIL_COLUMNS = {
    "num": partial(col, "num"),
    "raw_post_date": partial(col, "post_date"),
    "enter_date": partial(strip_newlines, "enter_date"),
    "entered_on": partial(posting_date, "enter_date"),
    "description": partial(one_line, "description"),
}
_SPLIT_DETAIL_COLUMNS = ("lot_guid", "memo", "value_denom")
DETAIL_COLUMNS = (*_TRANSACTION_DETAIL_COLUMNS, *_SPLIT_DETAIL_COLUMNS)

REJECTED_COLUMNS = (
    "book_id",
    "tx_guid",
    "split_guid",
    "reason",
    "raw_code",
    "raw_post_date",
)


def _get_requested_columns(
    details: Collection[str], available_columns: Collection[str]
) -> list[str]:
    if unknown := set(details) - set(DETAIL_COLUMNS):
        raise ValueError(
            f"Unknown posting details {sorted(unknown)}; choose from {DETAIL_COLUMNS}"
        )
    return [name for name in available_columns if name in details]


def _deduplicate(df: DataFrame, guid_column: str) -> DataFrame:
    # Streaming deduplication stores its keys in state, so use only the columns that identify a row.
    return (
        df.dropDuplicates([guid_column, "book_id"]) if df.isStreaming else df.distinct()
    )


def parse_transactions(
    transactions: DataFrame,
    details: Collection[str] = (),
    periods: DataFrame | None = None,
    copies: bool = False,
) -> DataFrame:
    """Deduplicate transactions and parse `post_date` as a date (null if invalid).

    If `periods` is given, apply `filter_through_year_end` so downstream steps skip later transactions.
    Set `copies` to leave deduplication to the caller.
    """
    parsed = transactions.select(
        col("guid").alias("tx_guid"),
        "book_id",
        posting_date("post_date").alias("post_date"),
        *(
            _TRANSACTION_DETAIL_COLUMNS[name]().alias(name)
            for name in _get_requested_columns(details, _TRANSACTION_DETAIL_COLUMNS)
        ),
    )
    if periods is not None:
        parsed = filter_through_year_end(parsed, periods)
    return parsed if copies else _deduplicate(parsed, "tx_guid")


def parse_splits(
    splits: DataFrame,
    details: Collection[str] = (),
    denominator: Denominator = "quantity_denom",
    copies: bool = False,
) -> DataFrame:
    """Deduplicate splits and compute their exact `value` (null if invalid).

    Set `copies` to leave deduplication to `join_splits`. Reports divide by `quantity_denom` by default;
    `value_denom` differs from it mainly on fund accounts.
    """
    if denominator not in get_args(Denominator):
        raise ValueError(
            f"Unknown denominator {denominator!r}; choose from {get_args(Denominator)}"
        )
    extra_columns = dict.fromkeys(
        [denominator, *_get_requested_columns(details, _SPLIT_DETAIL_COLUMNS)]
    )
    projected = splits.selectExpr(
        "guid AS split_guid",
        "book_id",
        "tx_guid",
        "account_guid",
        "value_num",
        *extra_columns,
    )
    parsed_columns = {"value": amount("value_num", denominator)}
    if "memo" in extra_columns:
        parsed_columns["memo"] = one_line("memo")
    return (projected if copies else _deduplicate(projected, "split_guid")).withColumns(
        parsed_columns
    )


def parse_accounts(accounts: DataFrame) -> DataFrame:
    """Parse each account's `code` as a number (null if invalid), keeping the original in `raw_code`."""
    return accounts.select(
        col("guid").alias("account_guid"),
        "book_id",
        "parent_guid",
        strip_newlines("name").alias("name"),
        strip_newlines("account_type").alias("account_type"),
        col("code").alias("raw_code"),
        parse_account_code("code").alias("code"),
        *get_bucket_keys(accounts),
    )


def join_accounts(splits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Parse accounts and left join them onto parsed splits. `has_account` is null if the book has no match."""
    parsed_accounts = (
        parse_accounts(accounts)
        .drop("parent_guid")
        .withColumn("has_account", lit(True))
    )
    return splits.join(
        with_hash_join_hint(parsed_accounts),
        [*ACCOUNT_KEY, *get_bucket_keys(parsed_accounts)],
        "left",
    )


def prepare_splits_for_join(
    books: Books,
    details: Collection[str] = (),
    denominator: Denominator = "quantity_denom",
) -> DataFrame:
    """Parse splits and join their accounts, leaving deduplication to `join_splits`."""
    return join_accounts(
        parse_splits(books.splits, details, denominator, copies=True), books.accounts
    )


def filter_splits_by_account(books: Books, condition: Column) -> Books:
    """Return the books with only the splits whose parsed account matches `condition`, to reduce downstream work."""
    accounts = parse_accounts(books.accounts).filter(condition)
    return books.replace(splits=books.splits.join(accounts, ACCOUNT_KEY, "left_semi"))


def find_empty_transactions(transactions: DataFrame, splits: DataFrame) -> DataFrame:
    join_keys = [*TRANSACTION_KEY, *get_bucket_keys(splits)]
    return transactions.join(
        splits.select(join_keys).distinct(), join_keys, "left_anti"
    )


def join_splits(
    transactions: DataFrame, splits: DataFrame, copies: bool = False
) -> DataFrame:
    """Join parsed transactions to parsed splits, keeping empty transactions and dropping orphan splits.

    Set `copies` if the splits still contain duplicates. They are removed after the join without another shuffle.
    """
    # Spark cannot handle skew on the right side of a left join, so empty transactions use a separate
    # branch. The optimiser prunes it when a downstream filter keeps only rows with a split.
    # With null join keys filtered out, both branches read the same rows and reuse one shuffle.
    has_key = expr("tx_guid IS NOT NULL AND book_id IS NOT NULL")
    keyed_transactions = transactions.filter(has_key)
    empty_transactions = find_empty_transactions(
        keyed_transactions, splits
    ).unionByName(transactions.filter(~has_key))
    joined = with_hash_join_hint(keyed_transactions).join(
        splits, [*TRANSACTION_KEY, *get_bucket_keys(splits)]
    )
    return (joined.distinct() if copies else joined).unionByName(
        empty_transactions, allowMissingColumns=True
    )


def build_joined_rows(
    books: Books, *details: str, denominator: Denominator = "quantity_denom"
) -> DataFrame:
    """Join every transaction to its splits and their accounts. Rows are parsed but not yet validated."""
    books = books.packed()
    splits = prepare_splits_for_join(books, details, denominator)
    return unpack_guids(
        join_splits(
            parse_transactions(books.transactions, details), splits, copies=True
        )
    )


def is_posting() -> Column:
    return expr("code IS NOT NULL AND post_date IS NOT NULL AND value IS NOT NULL")


def filter_coded_rows(joined: DataFrame) -> DataFrame:
    """Keep joined rows with an account code. Dropping a split leaves the rest of its voucher unbalanced."""
    return joined.filter("code IS NOT NULL").drop("has_account", "raw_code")


def filter_valid_rows(joined: DataFrame) -> DataFrame:
    """Keep joined rows that are postings: those with a valid account code, date and value."""
    return filter_coded_rows(joined).filter(is_posting())


def rejection_reason() -> Column:
    """Return the first validation failure for a joined row, or null for a valid posting."""
    return (
        when(isnull("split_guid"), "no_splits")
        .when(isnull("has_account"), "unknown_account")
        .when(trim(one_line("raw_code")) == "", "blank_code")
        .when(isnull("code"), "bad_code")
        .when(isnull("post_date"), "bad_date")
        .when(isnull("value"), "bad_amount")
    )


def with_outcome(joined: DataFrame) -> DataFrame:
    """Add `outcome` ('posted' or 'rejected') and the rejection `reason`, without dropping any rows."""
    outcome = when(is_posting(), "posted").otherwise("rejected")
    return joined.withColumns({"reason": rejection_reason(), "outcome": outcome}).drop(
        "has_account"
    )


def rejected_rows(
    books: Books, denominator: Denominator = "quantity_denom"
) -> DataFrame:
    """Return joined rows that fail validation, with the reason and the raw values to correct."""
    books = books.packed()
    splits = prepare_splits_for_join(books, denominator=denominator).drop(
        "name", "account_type"
    )
    transactions = parse_transactions(books.transactions, ["raw_post_date"])
    rejected = join_splits(transactions, splits, copies=True).filter(~is_posting())
    return unpack_guids(
        rejected.withColumn("reason", rejection_reason()).select(*REJECTED_COLUMNS)
    )


def all_postings(
    books: Books, *details: str, denominator: Denominator = "quantity_denom"
) -> DataFrame:
    """Return all postings, regardless of date.

    The output has book_id, tx_guid, split_guid, account_guid, post_date, code, name, account_type and value,
    plus any requested `DETAIL_COLUMNS`.
    """
    return filter_valid_rows(
        build_joined_rows(books, *details, denominator=denominator)
    )


def reported_postings(
    books: Books, *details: str, denominator: Denominator = "quantity_denom"
) -> DataFrame:
    """Return postings through the end of each book's year 0, with the columns added by `filter_through_year_end`."""
    transactions = parse_transactions(books.transactions, details, books.periods)
    splits = join_accounts(
        parse_splits(books.splits, details, denominator), books.accounts
    )
    return filter_valid_rows(join_splits(transactions, splits))


def compute_account_totals(books: Books, *group_keys: str) -> DataFrame:
    """Aggregate `reported_postings` by account and `group_keys` into a total `value` and a `postings` count.

    Aggregating before the account join avoids one of the three shuffles of the splits.
    """
    transactions = parse_transactions(books.transactions, periods=books.periods)
    totals = (
        transactions.join(parse_splits(books.splits), TRANSACTION_KEY)
        .groupBy(*ACCOUNT_KEY, *group_keys)
        .agg(F.sum("value").alias("value"), count("value").alias("postings"))
    )
    return filter_coded_rows(
        join_accounts(totals.filter("postings > 0"), books.accounts)
    )
