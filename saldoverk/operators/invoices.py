"""Match splits to invoices.

An invoice matches under the first of four rules that holds:

1. it was posted by the split's transaction;
2. its lot is the split's lot;
3. its id is the transaction's number;
4. its id and the transaction's number are both empty. This match is spurious and is never the best match.

A single join on an OR condition would compare every split in a book with every invoice in that book, so each
rule is a separate equi-join. Transactions need the detail column `num`, and splits the detail column `lot_guid`.
"""

from itertools import combinations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from saldoverk.functions.text import strip_newlines
from saldoverk.operators.postings import join_splits
from saldoverk.operators.shelves import (
    BUCKET_COLUMN,
    with_hash_join_hint,
    is_bucketed,
    get_bucket_keys,
)
from saldoverk.scratch import materialize
from saldoverk.sources.books import Books

BY_TRANSACTION = 1
BY_LOT = 2
BY_NUMBER = 3
BY_EMPTY_NUMBER = 4

# Join keys for each rule. Raw strings are compared exactly, and null never matches.
_SPLIT_KEYS = {BY_TRANSACTION: "tx_guid", BY_LOT: "lot_guid", BY_NUMBER: "num"}
_INVOICE_KEYS = {BY_TRANSACTION: "post_txn", BY_LOT: "post_lot", BY_NUMBER: "id"}

_CANDIDATE_COLUMNS = [f"invoice_{rule}" for rule in _INVOICE_KEYS]


def typed_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoices keyed by `invoice_guid`, with `invoice_id` for display and the raw `id` for matching."""
    keyed = invoices.selectExpr(
        "guid AS invoice_guid", "book_id", "owner_guid", *_INVOICE_KEYS.values()
    )
    return keyed.withColumn("invoice_id", strip_newlines("id"))


def _join_owners(invoices: DataFrame, parties: DataFrame, side: str) -> DataFrame:
    owners = parties.select(
        col("guid").alias("owner_guid"),
        "book_id",
        strip_newlines("id").alias(f"{side}_id"),
        strip_newlines("name").alias(f"{side}_name"),
    )
    return invoices.join(owners, ["owner_guid", "book_id"], "left")


def join_customers(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_id` and `customer_name`, null unless the owner is a customer."""
    return _join_owners(invoices, customers, "customer")


def join_vendors(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add `vendor_id` and `vendor_name`, null unless the owner is a vendor."""
    return _join_owners(invoices, vendors, "vendor")


def owned_invoices(books: Books) -> DataFrame:
    """Join typed invoices to their owners, so the lookup runs once per invoice rather than once per split."""
    invoices = join_customers(typed_invoices(books.invoices), books.customers)
    return join_vendors(invoices, books.vendors).drop("owner_guid")


def _invoice_output_columns(invoices: DataFrame) -> list[str]:
    """Return the invoice columns added to a matched split, starting with `invoice_guid`."""
    excluded = {"invoice_guid", "book_id", BUCKET_COLUMN, *_INVOICE_KEYS.values()}
    return [
        "invoice_guid",
        *(name for name in invoices.columns if name not in excluded),
    ]


def _explode_by_rule(df: DataFrame, keys: dict[int, str]) -> DataFrame:
    """Explode each row into one row per rule with a non-null `match_key`."""
    structs = [
        struct(lit(rule).alias("match_rule"), col(key).alias("match_key"))
        for rule, key in keys.items()
    ]
    return df.select("*", inline(array(*structs))).filter("match_key IS NOT NULL")


def _group_by_match_key(invoices: DataFrame) -> GroupedData:
    return _explode_by_rule(invoices, _INVOICE_KEYS).groupBy(
        "match_key", "book_id", "match_rule", *get_bucket_keys(invoices)
    )


def _materialize_index_if_needed(index: DataFrame) -> DataFrame:
    """Materialize the index, since every rule reads it, unless the rules can reuse the bucketing shuffle."""
    return index if is_bucketed(index) else materialize(index)


def invoice_index(invoices: DataFrame) -> DataFrame:
    """Index the lowest-guid `invoice` per book, rule and key. Keys are unique, so lookups never fan out."""
    return _materialize_index_if_needed(
        _group_by_match_key(invoices).agg(
            F.min(struct(*_invoice_output_columns(invoices))).alias("invoice")
        )
    )


def _look_up(df: DataFrame, index: DataFrame, rule: int, condition: str) -> DataFrame:
    key_aliases = {
        name: f"match_{name}" for name in ("book_id", *get_bucket_keys(index))
    }
    candidates = index.filter(f"match_rule = {rule}").selectExpr(
        "match_key", *key_aliases, f"invoice AS invoice_{rule}"
    )
    same_book = " AND ".join(map(" = ".join, key_aliases.items()))
    joined = df.join(
        with_hash_join_hint(candidates).withColumnsRenamed(key_aliases),
        expr(f"{condition} AND {same_book}"),
        "left",
    )
    return joined.drop("match_key", *key_aliases.values())


def look_up_by_transaction(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add the candidate invoice posted by each row's transaction."""
    return _look_up(df, index, BY_TRANSACTION, "tx_guid = match_key")


def look_up_by_lot(splits: DataFrame, index: DataFrame) -> DataFrame:
    """Add the candidate invoice whose lot matches the split's lot."""
    if is_bucketed(splits):
        return _look_up(splits, index, BY_LOT, "lot_guid = match_key")
    # Most splits have no lot. Scanning twice so they bypass the join is cheaper than shuffling them.
    splits_with_lot = _look_up(
        splits.filter("lot_guid IS NOT NULL"), index, BY_LOT, "lot_guid = match_key"
    )
    return splits_with_lot.unionByName(
        splits.filter("lot_guid IS NULL"), allowMissingColumns=True
    )


def look_up_by_number(
    transactions: DataFrame, index: DataFrame, even_empty: bool = False
) -> DataFrame:
    """Add the candidate invoice whose id matches the transaction's number."""
    # Many transactions have no number. Use their guid as the join key to avoid skew.
    has_number = "num IS NOT NULL" if even_empty else "num <> ''"
    return _look_up(
        transactions,
        index,
        BY_NUMBER,
        f"if({has_number}, num, tx_guid) = match_key AND {has_number}",
    )


def _with_candidates(
    transactions: DataFrame, splits: DataFrame, index: DataFrame, even_empty: bool
) -> DataFrame:
    joined = join_splits(
        look_up_by_number(transactions, index, even_empty),
        look_up_by_lot(splits, index),
        copies=True,
    )
    # This lookup reuses the join's partitioning. Running it first would prevent Spark from splitting a skewed key.
    return look_up_by_transaction(joined, index)


def choose_invoice(df: DataFrame) -> DataFrame:
    """Replace the three candidate columns with the fields of the invoice matched by the lowest-numbered rule."""
    return (
        df.withColumn("best", coalesce(*_CANDIDATE_COLUMNS))
        .select("*", "best.*")
        .drop("best", *_CANDIDATE_COLUMNS)
    )


def with_best_invoice(
    transactions: DataFrame, splits: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return `join_splits` with each row's best invoice: lowest rule, then lowest guid. Preserves the row count."""
    return choose_invoice(
        _with_candidates(
            transactions, splits, invoice_index(invoices), even_empty=False
        )
    )


def with_ambiguity_flag(
    transactions: DataFrame, splits: DataFrame, invoices: DataFrame, even_empty: bool
) -> DataFrame:
    """Return `join_splits` with `ambiguous` set where multiple invoices match. Rule 4 applies if `even_empty`."""
    index = materialize(
        _group_by_match_key(invoices).agg(
            expr("struct(min(invoice_guid) AS guid, count(*) AS sharing) AS invoice")
        )
    )
    guid_cols, count_cols = (
        [f"{candidate}.{field}" for candidate in _CANDIDATE_COLUMNS]
        for field in ("guid", "sharing")
    )
    is_ambiguous = (greatest(*count_cols) > 1) | (
        least(*guid_cols) != greatest(*guid_cols)
    )
    joined = _with_candidates(transactions, splits, index, even_empty)
    return joined.withColumn("ambiguous", coalesce(is_ambiguous, lit(False))).drop(
        *_CANDIDATE_COLUMNS
    )


def _with_matches(
    transactions: DataFrame, splits: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return `with_all_invoices` with each pair's `match_rule` and the row's best invoice as `best_guid`.

    Most keys identify one invoice, which the index lookup returns. Only rows with a shared key are shuffled again.
    """
    invoice = struct(*_invoice_output_columns(invoices), *_INVOICE_KEYS.values())
    index_entry = struct(F.min(invoice).alias("found"), count("*").alias("sharing"))
    joined = _with_candidates(
        transactions,
        splits,
        _materialize_index_if_needed(
            _group_by_match_key(invoices).agg(index_entry.alias("invoice"))
        ),
        True,
    )
    by_transaction, by_lot, by_number = map(col, _CANDIDATE_COLUMNS)
    best_match = coalesce(by_transaction, by_lot, when(col("num") != "", by_number))
    structs = [
        when(
            isnotnull(name),
            struct(
                lit(rule).alias("match_rule"), col(key).alias("match_key"), f"{name}.*"
            ),
        )
        for (rule, key), name in zip(_SPLIT_KEYS.items(), _CANDIDATE_COLUMNS)
    ]
    matches = joined.select(
        "*",
        best_match["found"]["invoice_guid"].alias("best_guid"),
        inline_outer(array_compact(array(*structs))),
    ).drop(*_CANDIDATE_COLUMNS)

    join_keys = ["match_key", "book_id", "match_rule", *get_bucket_keys(matches)]
    is_shared_key = expr("coalesce(sharing, 0) > 1")
    invoices_by_key = _explode_by_rule(invoices, _INVOICE_KEYS).select(
        *join_keys, invoice.alias("found")
    )
    if is_bucketed(matches):
        pairs = matches.drop("found").join(
            with_hash_join_hint(invoices_by_key), join_keys, "left"
        )
    else:
        pairs = matches.filter(~is_shared_key).unionByName(
            matches.filter(is_shared_key).drop("found").join(invoices_by_key, join_keys)
        )
    # Pairs that match under several rules can be deduplicated from their own columns, without a shuffle.
    lowest_rule = coalesce(
        *(
            when(col(key) == col("found")[_INVOICE_KEYS[rule]], rule)
            for rule, key in _SPLIT_KEYS.items()
        )
    )
    rule = col("match_rule")
    by_empty_number = (rule == BY_NUMBER) & (col("num") == "")
    return pairs.filter(rule.eqNullSafe(lowest_rule)).select(
        *(name for name in joined.columns if name not in _CANDIDATE_COLUMNS),
        *(f"found.{name}" for name in _invoice_output_columns(invoices)),
        when(by_empty_number, BY_EMPTY_NUMBER).otherwise(rule).alias("match_rule"),
        "best_guid",
    )


def with_all_invoices(
    transactions: DataFrame, splits: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return `join_splits` with one row per matching invoice, or one row with a null invoice if none matches."""
    return _with_matches(transactions, splits, invoices).drop("match_rule", "best_guid")


def invoice_matches(
    transactions: DataFrame, splits: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return every matching split-invoice pair, with its rule and whether it is the split's best match."""
    invoices = invoices.select("invoice_guid", "book_id", *_INVOICE_KEYS.values())
    pairs = _with_matches(transactions, splits, invoices).filter(
        "split_guid IS NOT NULL AND match_rule IS NOT NULL"
    )
    return pairs.selectExpr(
        "book_id",
        "split_guid",
        "invoice_guid",
        "tx_guid",
        "match_rule",
        "invoice_guid <=> best_guid AS is_best",
    )


def _explode_by_rule_set(df: DataFrame, keys: dict[int, str]) -> DataFrame:
    """Explode each row by the non-empty rule sets with no null keys, adding the inclusion-exclusion `sign`."""
    rule_sets = [rules for size in (1, 2, 3) for rules in combinations(keys, size)]
    structs = [
        struct(
            lit(rule_set_id).alias("rule_set"),
            lit(1 if len(rules) % 2 else -1).alias("sign"),
            *(
                (col(key) if rule in rules else lit("")).alias(f"key_{rule}")
                for rule, key in keys.items()
            ),
        )
        for rule_set_id, rules in enumerate(rule_sets)
    ]
    return df.select("*", inline(array(*structs))).dropna(
        subset=[f"key_{rule}" for rule in keys]
    )


def with_match_count(df: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add `match_count`, the number of matching invoices, to distinct rows containing the split join keys.

    There can be up to splits * invoices matching pairs, so they are counted without being enumerated, by
    applying inclusion-exclusion to the invoice counts for each combination of the row's three keys.
    """
    join_keys = [*(f"key_{rule}" for rule in _INVOICE_KEYS), "book_id", "rule_set"]
    invoice_counts = (
        _explode_by_rule_set(invoices, _INVOICE_KEYS)
        .groupBy(*join_keys, "sign")
        .count()
    )
    return (
        _explode_by_rule_set(df, _SPLIT_KEYS)
        .drop("sign")
        .join(invoice_counts, join_keys, "left")
        .groupBy(*df.columns)
        .agg(expr("coalesce(sum(sign * count), 0) AS match_count"))
    )
