"""Track the billed, paid and open amounts of invoices and bills by lot.

Postings must include the `lot_guid` detail column. Signs are preserved, so bills and payables are negative.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnull,
    negative,
    when,
)

from saldoverk.functions.accounts import PAYABLES_CODE, RECEIVABLES_CODE
from saldoverk.functions.money import to_cents, sum_if
from saldoverk.functions.text import extract_integer
from saldoverk.operators.components import connected_components
from saldoverk.operators.invoices import typed_invoices, with_best_invoice
from saldoverk.operators.periods import get_current_years
from saldoverk.operators.postings import (
    TRANSACTION_KEY,
    join_accounts,
    parse_splits,
    parse_transactions,
    filter_valid_rows,
)
from saldoverk.operators.running import (
    preceding_max,
    with_running_aggregates,
    running_sum,
)
from saldoverk.scratch import materialize
from saldoverk.sources.books import Books

# Maps each aging report column to its predicate on invoice age in days.
_AGING_BUCKETS = {
    "days_0_30_cents": "age <= 30",
    "days_31_60_cents": "age BETWEEN 31 AND 60",
    "days_61_90_cents": "age BETWEEN 61 AND 90",
    "over_90_cents": "age > 90",
}


def get_invoices_with_side(books: Books) -> DataFrame:
    """Return parsed invoices with their owner's `side`: 'customer', 'vendor' or 'other', in order of precedence."""
    owner_key = ["owner_guid", "book_id"]
    customers = books.customers.selectExpr(
        "guid AS owner_guid", "book_id", "'customer' AS as_customer"
    )
    vendors = books.vendors.selectExpr(
        "guid AS owner_guid", "book_id", "'vendor' AS as_vendor"
    )
    return (
        typed_invoices(books.invoices)
        .join(customers, owner_key, "left")
        .join(vendors, owner_key, "left")
        .withColumn("side", expr("coalesce(as_customer, as_vendor, 'other')"))
        .drop("as_customer", "as_vendor")
    )


def invoice_settlement(postings: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute the settlement status of each posted invoice from `get_invoices_with_side`.

    Within an invoice's lot, postings in the invoice's own transaction are charges and the rest are payments.
    Lots are aggregated before the invoice join, so shared lots cause no fan-out.
    """
    lot_key = ["post_lot", "book_id"]
    entries = materialize(
        postings.filter("lot_guid IS NOT NULL")
        .groupBy(
            col("lot_guid").alias("post_lot"),
            "book_id",
            col("tx_guid").alias("post_txn"),
            "post_date",
        )
        .agg(F.sum("value").alias("value"), count("*").alias("postings"))
    )
    lot_totals = entries.groupBy(*lot_key).agg(
        to_cents(F.sum("value")).alias("open_cents"),
        F.sum("postings").alias("lot_postings"),
        F.max("post_date").alias("last_date"),
    )
    status_sql = "CASE WHEN open_cents = 0 THEN 'settled' WHEN lot_postings = postings THEN 'unpaid' ELSE 'partial' END"
    # Only billing entries are joined to the lot totals. Payments are just aggregated, however many a lot has.
    return (
        invoices.join(entries, ["post_txn", *lot_key])
        .join(materialize(lot_totals), lot_key)
        .select(
            "book_id",
            "invoice_guid",
            "side",
            "owner_guid",
            col("post_date").alias("invoice_date"),
            to_cents("value").alias("billed_cents"),
            "open_cents",
            expr("lot_postings - postings AS payment_count"),
            expr(f"{status_sql} AS status"),
            expr(
                "if(open_cents = 0, datediff(last_date, post_date), NULL) AS days_to_settle"
            ),
        )
    )


def open_invoice_aging(settlement: DataFrame, periods: DataFrame) -> DataFrame:
    """Sum open amounts by owner and aging bucket at year end. `settlement` must be computed as of that date."""
    return (
        settlement.filter("open_cents <> 0")
        .join(get_current_years(periods), "book_id")
        .withColumn("age", datediff("year_end", "invoice_date"))
        .groupBy("book_id", "side", "owner_guid")
        .agg(
            count("*").alias("invoice_count"),
            *(
                sum_if(expr(condition), "open_cents").alias(name)
                for name, condition in _AGING_BUCKETS.items()
            ),
            F.sum("open_cents").alias("total_cents"),
            F.max("age").alias("oldest_days"),
        )
    )


def find_postings_without_invoice(books: Books) -> DataFrame:
    """Return receivable and payable postings that have no matching invoice, with their `side`."""
    details = ("num", "lot_guid")
    splits = join_accounts(parse_splits(books.splits, details), books.accounts)
    joined = with_best_invoice(
        parse_transactions(books.transactions, details),
        splits,
        typed_invoices(books.invoices),
    )
    code = col("code")
    return (
        filter_valid_rows(joined)
        .filter(code.isin(RECEIVABLES_CODE, PAYABLES_CODE) & isnull("invoice_guid"))
        .withColumn(
            "side", when(code == RECEIVABLES_CODE, "customer").otherwise("vendor")
        )
    )


def suggest_invoice_matches(postings: DataFrame, settlement: DataFrame) -> DataFrame:
    """For each row of `find_postings_without_invoice`, suggest the latest prior invoice it would settle exactly.

    Postings and open invoices with the same amount are unioned and scanned in date order, which avoids a
    many-to-many join on common amounts. Ties on invoice date are broken by the lowest GUID.
    """
    match_keys = ["value_cents", "book_id", "side"]
    daily_invoices = (
        settlement.filter("open_cents <> 0")
        .groupBy(
            negative("open_cents").alias("value_cents"),
            "book_id",
            "side",
            col("invoice_date").alias("post_date"),
        )
        .agg(count("*").alias("invoices"), F.min("invoice_guid").alias("invoice_guid"))
    )
    payments = postings.select(
        "book_id",
        "split_guid",
        "side",
        "post_date",
        to_cents("value").alias("value_cents"),
    )
    # Invoices have a null split_guid and nulls sort first, so invoices precede payments on the same date.
    with_candidates = with_running_aggregates(
        payments.unionByName(daily_invoices, allowMissingColumns=True),
        match_keys,
        ["post_date", "split_guid"],
        candidate_count=running_sum("invoices"),
        latest=preceding_max(
            expr("if(invoices > 0, struct(post_date, invoice_guid), NULL)")
        ),
    )
    return with_candidates.filter("split_guid IS NOT NULL").select(
        *payments.columns, "candidate_count", "latest.invoice_guid"
    )


def find_invoice_number_gaps(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Find missing ranges ('gap') and duplicates ('repeat') in customer invoice numbers."""
    number_counts = (
        typed_invoices(invoices)
        .join(
            customers.selectExpr("guid AS owner_guid", "book_id"),
            ["owner_guid", "book_id"],
            "left_semi",
        )
        .select(
            "book_id",
            extract_integer("invoice_id", r"^ *([0-9]{1,18}) *\z", "bigint").alias(
                "no"
            ),
        )
        .filter("no IS NOT NULL")
        .groupBy("book_id", "no")
        .count()
    )
    findings_sql = """stack(2, previous + 1, 'gap', no - 1, no - previous - 1, no, 'repeat', no, count)
                  AS (first_no, kind, last_no, occurrences)"""
    return (
        with_running_aggregates(
            number_counts, ["book_id"], ["no"], previous=preceding_max("no")
        )
        .selectExpr("book_id", findings_sql)
        .filter("occurrences > if(kind = 'gap', 0, 1)")
    )


def find_settlement_groups(transactions: DataFrame, splits: DataFrame) -> DataFrame:
    """Group lots into connected components, where lots are linked by shared transactions.

    Return each lot with its group's lowest lot GUID, lot count and transaction count.
    """
    lot_key = ["lot_guid", "book_id"]
    group_key = ["component", "book_id"]
    transaction_lots = materialize(
        splits.select(*TRANSACTION_KEY, "lot_guid")
        .filter("lot_guid IS NOT NULL")
        .distinct()
        .join(parse_transactions(transactions), TRANSACTION_KEY, "left_semi")
    )
    # Linking a transaction's lots to one hub (the lowest GUID) gives the same components as linking all pairs.
    hubs = materialize(
        transaction_lots.groupBy(*TRANSACTION_KEY).agg(F.min("lot_guid").alias("hub"))
    )
    lots_with_hub = transaction_lots.join(hubs, TRANSACTION_KEY)
    edges = lots_with_hub.filter("lot_guid <> hub").selectExpr(
        "book_id", "lot_guid AS a", "hub AS b"
    )
    lots = materialize(
        lots_with_hub.groupBy(*lot_key)
        .agg(expr("count_if(lot_guid = hub) AS transactions"))
        .join(
            connected_components(edges).withColumnRenamed("node", "lot_guid"),
            lot_key,
            "left",
        )
        .withColumn("component", coalesce("component", "lot_guid"))
    )
    groups = lots.groupBy(*group_key).agg(
        F.min("lot_guid").alias("group_lot"),
        count("*").alias("lot_count"),
        F.sum("transactions").alias("transaction_count"),
    )
    return lots.join(materialize(groups), group_key).select(
        "book_id", "lot_guid", "group_lot", "lot_count", "transaction_count"
    )
