"""Integrity checks for structural issues that cause reports to silently drop, merge or misstate amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from saldoverk.frames import union_all
from saldoverk.functions.accounts import is_balance_code
from saldoverk.functions.money import amount, to_cents, sum_if
from saldoverk.operators.invoices import (
    typed_invoices,
    with_ambiguity_flag,
    with_match_count,
)
from saldoverk.operators.periods import filter_current_figure_postings
from saldoverk.operators.postings import (
    ACCOUNT_KEY,
    join_accounts,
    parse_accounts,
    parse_splits,
    parse_transactions,
    filter_valid_rows,
)
from saldoverk.scratch import checkpoint_rows, materialize
from saldoverk.sources.books import Books
from saldoverk.sources.schemas import UNION_SCHEMA


def find_broken_references(books: Books) -> DataFrame:
    """Return one row per reference whose `target` is missing from the same book. Nulls count only for splits."""

    def select_keys(df: DataFrame, column: str = "guid") -> DataFrame:
        return df.selectExpr(f"{column} AS target", "book_id")

    # Deduplicate first: these keys can repeat any number of times, which would skew the anti-join.
    transaction_keys = checkpoint_rows(select_keys(books.transactions).distinct())
    lot_keys = checkpoint_rows(
        select_keys(books.splits, "lot_guid").dropna().distinct()
    )
    foreign_keys = [
        ("splits", "tx_guid", transaction_keys),
        ("splits", "account_guid", select_keys(books.accounts)),
        ("accounts", "parent_guid", select_keys(books.accounts)),
        ("invoices", "post_txn", transaction_keys),
        ("invoices", "post_lot", lot_keys),
        (
            "invoices",
            "owner_guid",
            select_keys(books.customers).union(select_keys(books.vendors)),
        ),
    ]

    def find_orphans(table: str, column: str, target_keys: DataFrame) -> DataFrame:
        references = books.table(table).selectExpr(
            "book_id", "guid", f"{column} AS target"
        )
        if table != "splits":
            references = references.filter("target IS NOT NULL")
        return references.join(
            target_keys, ["target", "book_id"], "left_anti"
        ).selectExpr(
            "book_id",
            f"'{table}' AS table_name",
            "guid",
            f"'{column}' AS column_name",
            "target",
        )

    # Deduplicate the small result rather than the full splits table.
    return union_all(
        find_orphans(*foreign_key) for foreign_key in foreign_keys
    ).distinct()


def accounts_in_use(books: Books) -> DataFrame:
    """Return the parsed accounts referenced by any split, valid or not, with their `split_count`."""
    splits = books.splits.select("guid", *ACCOUNT_KEY).distinct()
    split_counts = splits.groupBy(*ACCOUNT_KEY).agg(count("*").alias("split_count"))
    return parse_accounts(books.accounts).join(split_counts, ACCOUNT_KEY)


def audit_account_codes(accounts: DataFrame) -> DataFrame:
    """Validate the account codes from `accounts_in_use`, returning one row per account and `issue`."""
    accounts = materialize(
        accounts.select(*ACCOUNT_KEY, "account_type", "raw_code", "code", "split_count")
    )
    duplicate_codes = materialize(
        accounts.groupBy("book_id", "code").count().filter("count > 1")
    )
    checks = {
        "no_code": isnull("code"),
        "altered_code": expr("raw_code <> string(code)"),
        "shared_code": isnotnull("count"),
        "type_conflict": col("account_type").isin("INCOME", "EXPENSE")
        == is_balance_code(),
    }
    issue = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        accounts.join(duplicate_codes, ["book_id", "code"], "left")
        .select(
            "book_id",
            "account_guid",
            issue.alias("issue"),
            "raw_code",
            "code",
            "split_count",
        )
        .filter("issue IS NOT NULL")
    )


def double_count_impact(books: Books) -> DataFrame:
    """Compute the error in year 0 totals, per affected code, from counting a split once per matching invoice."""
    flagged_postings = with_ambiguity_flag(
        parse_transactions(books.transactions, ["num"], books.periods),
        join_accounts(
            parse_splits(books.splits, ["lot_guid"], copies=True), books.accounts
        ),
        typed_invoices(books.invoices),
        even_empty=True,
    )
    # Only ambiguous postings keep their join keys for match counting. The rest are aggregated per code.
    join_keys = [
        expr(f"if(ambiguous, {key}, '') AS {key}")
        for key in ("tx_guid", "lot_guid", "num")
    ]
    totals = (
        filter_current_figure_postings(filter_valid_rows(flagged_postings))
        .groupBy("book_id", "code", "ambiguous", *join_keys)
        .agg(F.sum("value").alias("value"), count("*").alias("postings"))
    )
    return (
        with_match_count(totals, books.invoices)
        .withColumn("times", expr("if(ambiguous, match_count, 1)"))
        .groupBy("book_id", "code")
        .agg(
            sum_if("ambiguous", "postings").alias("repeated_splits"),
            expr("sum(postings * (times - 1)) AS extra_rows"),
            to_cents(F.sum("value")).alias("single_cents"),
            to_cents(expr("sum(value * times)")).alias("repeated_cents"),
        )
        .filter("repeated_splits > 0")
        .withColumn("error_cents", expr("repeated_cents - single_cents"))
    )


def denominator_impact(postings: DataFrame) -> DataFrame:
    """Compute how year 0 totals would change if amounts were divided by `value_denom`.

    Expects postings up to the year end with the `value_denom` detail column. Unaffected codes are omitted.
    """
    denom_mismatch = expr("value_denom NOT IN (0, quantity_denom)")
    corrected_value = when(
        denom_mismatch, amount("value_num", "value_denom")
    ).otherwise(col("value"))
    return (
        filter_current_figure_postings(postings)
        .groupBy("book_id", "code")
        .agg(
            count_if(denom_mismatch).alias("differing_splits"),
            to_cents(F.sum("value")).alias("reported_cents"),
            to_cents(F.sum(corrected_value)).alias("corrected_cents"),
        )
        .filter("differing_splits > 0")
        .withColumn("error_cents", expr("reported_cents - corrected_cents"))
    )


def diff_books(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots in `UNION_SCHEMA` format.

    Raw values are compared exactly. Updates list their `changed_columns` in alphabetical order.
    """
    key_cols = ["guid", "book_id", "table_name"]
    value_cols = sorted(set(UNION_SCHEMA.names) - set(key_cols))
    old = before.select(*key_cols, struct(*value_cols).alias("old"))
    new = after.select(*key_cols, struct(*value_cols).alias("new"))
    changed_cols_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_cols
    )
    return (
        old.join(new, key_cols, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "book_id",
            "table_name",
            "guid",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
            f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_cols_sql})) AS changed_columns",
        )
    )
