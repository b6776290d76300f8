"""Screen postings for duplicate, reversed, recurring or potentially fabricated entries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, negative, row_number

from saldoverk.functions.dates import month_from_number, month_number
from saldoverk.functions.fingerprints import fingerprint
from saldoverk.functions.money import to_cents, sum_if
from saldoverk.functions.text import label
from saldoverk.operators.filling import fill_series
from saldoverk.operators.postings import TRANSACTION_KEY
from saldoverk.operators.running import preceding_max, with_running_aggregates
from saldoverk.operators.statements import filter_result_postings
from saldoverk.scratch import materialize


def _debit_cents() -> Column:
    return to_cents(sum_if(expr("value > 0"))).alias("debit_cents")


def find_duplicate_vouchers(postings: DataFrame) -> DataFrame:
    """Find transactions with the same date, description and postings as another in the same book.

    Return one row per transaction, with its group's lowest transaction GUID and size, rather than every
    duplicate pair. Postings must include the `description` detail column.
    """
    match_keys = ["postings", "book_id", "post_date", "label"]
    transactions = materialize(
        postings.groupBy(*TRANSACTION_KEY, "post_date", "description")
        .agg(
            label("description").alias("label"),
            fingerprint("code", "value").alias("postings"),
            _debit_cents(),
        )
        .drop("description")
    )
    groups = transactions.groupBy(*match_keys).agg(
        F.min("tx_guid").alias("first_tx_guid"), count("*").alias("group_size")
    )
    return transactions.join(
        materialize(groups.filter("group_size > 1")), match_keys
    ).select(
        "book_id", "tx_guid", "first_tx_guid", "group_size", "post_date", "debit_cents"
    )


def reversed_vouchers(postings: DataFrame, max_days: int = 60) -> DataFrame:
    """Match each transaction to the latest prior transaction that it exactly reverses, within `max_days`.

    Transactions with identical or exactly negated postings form one series, ordered by date. A window finds
    the latest one with the opposite sign, which avoids a self-join on long series of equal amounts.
    """
    series_key = ["series", "book_id"]
    transactions = materialize(
        postings.groupBy(*TRANSACTION_KEY, "post_date")
        .agg(
            fingerprint("code", "value").alias("own"),
            fingerprint("code", negative("value")).alias("negated"),
            _debit_cents(),
        )
        .withColumns({"series": least("own", "negated"), "sign": expr("own < negated")})
        .drop("own", "negated")
    )
    # Few series contain both signs. A series of transactions that equal their own negation never does.
    mixed_sign_series = (
        transactions.groupBy(*series_key)
        .agg(expr("max(sign) <> min(sign) AS has_both"))
        .filter("has_both")
    )
    with_previous = with_running_aggregates(
        transactions.join(materialize(mixed_sign_series), series_key, "left_semi"),
        series_key,
        ["post_date", "tx_guid"],
        last_plus=preceding_max(expr("if(sign, struct(post_date, tx_guid), NULL)")),
        last_minus=preceding_max(expr("if(sign, NULL, struct(post_date, tx_guid))")),
    )
    return (
        with_previous.withColumn("original", expr("if(sign, last_minus, last_plus)"))
        .selectExpr(
            "book_id",
            "tx_guid",
            "original.tx_guid AS original_tx_guid",
            "datediff(post_date, original.post_date) AS days_between",
            "debit_cents",
        )
        .filter(col("days_between") <= max_days)
    )


def recurring_entries(postings: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months with the same amount and description on an income statement account.

    Postings must include the `description` detail column.
    """
    series_key = ["book_id", "code", "label", "value_cents"]
    monthly_counts = (
        filter_result_postings(postings)
        .withColumns({"label": label("description"), "value_cents": to_cents("value")})
        .filter("label <> '' AND value_cents <> 0")
        .groupBy(*series_key, month_number("post_date").alias("month_no"))
        .count()
    )
    # Gaps and islands: month minus row number is constant within a run. The window holds one row per month.
    run_id = col("month_no") - row_number().over(
        Window.partitionBy(*reversed(series_key)).orderBy("month_no")
    )
    return (
        monthly_counts.withColumn("run", run_id)
        .groupBy(*series_key, "run")
        .agg(
            month_from_number(F.min("month_no")).alias("first_month"),
            month_from_number(F.max("month_no")).alias("last_month"),
            expr("int(count(*)) AS month_count"),
            F.sum("count").alias("posting_count"),
        )
        .filter(col("month_count") >= min_months)
        .drop("run")
    )


def run_benford_test(postings: DataFrame) -> DataFrame:
    """Compare the leading-digit counts of each book's debits with those expected under Benford's law."""
    digit_counts = (
        postings.select("book_id", to_cents("value").alias("value_cents"))
        .filter("value_cents > 0")
        .groupBy("book_id", expr("int(left(string(value_cents), 1)) AS digit"))
        .agg(count("*").alias("observed"))
    )
    book_window = Window.partitionBy("book_id")
    return (
        fill_series(digit_counts, ["book_id"], "digit", lit(1), lit(9))
        .withColumn(
            "expected",
            F.sum("observed").over(book_window) * expr("log10(1 + 1 / digit)"),
        )
        .withColumn(
            "chi_square",
            expr("sum(pow(observed - expected, 2) / expected)").over(book_window),
        )
    )
