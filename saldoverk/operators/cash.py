"""Daily cash positions and flows between accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    expr,
    greatest,
    unix_date,
)

from saldoverk.functions.accounts import CASH_CODES, is_code_in_range
from saldoverk.functions.money import debit_and_credit
from saldoverk.operators.filling import fill_series
from saldoverk.operators.postings import TRANSACTION_KEY


def daily_cash_position(postings: DataFrame, low_days: int = 30) -> DataFrame:
    """Return daily cash `inflow`, `outflow`, `balance` and its `low_days` rolling minimum (`low`) for year 0.

    Expects postings up to the year end. Transfers between a book's own cash accounts net to zero.
    """
    year_key = ["book_id", "year_start", "year_end"]
    changes = (
        postings.filter(is_code_in_range(CASH_CODES) & expr("year_start <= year_end"))
        .groupBy("tx_guid", *year_key, "post_date", "current_year")
        .agg(F.sum("value").alias("change"))
    )
    # Earlier years count towards the first day's balance, but not towards its flows.
    daily_totals = changes.groupBy(
        *year_key, unix_date(greatest("post_date", "year_start")).alias("day_no")
    ).agg(
        *debit_and_credit(expr("if(current_year, change, NULL)")),
        F.sum("change").alias("change")
    )
    day_window = Window.partitionBy(*year_key).orderBy("day_no")
    return (
        fill_series(
            daily_totals,
            year_key,
            "day_no",
            unix_date("year_start"),
            unix_date("year_end"),
        )
        .withColumn("balance", F.sum("change").over(day_window))
        .select(
            "book_id",
            date_from_unix_date("day_no").alias("day"),
            col("debit").alias("inflow"),
            col("credit").alias("outflow"),
            "balance",
            F.min("balance").over(day_window.rowsBetween(1 - low_days, 0)).alias("low"),
        )
    )


def account_flows(postings: DataFrame) -> DataFrame:
    """Return the `amount` transferred from each credited account code to each debited one.

    Within a transaction, each credit is allocated pro rata across the debits. Postings are netted per
    code first, so even a very large voucher cannot fan out to more rows than the final report has.
    """
    netted = postings.groupBy(*TRANSACTION_KEY, "code").agg(F.sum("value").alias("net"))
    credits = netted.filter("net < 0").selectExpr(
        *TRANSACTION_KEY, "code AS credit_code", "double(-net) AS credit"
    )
    share = expr("double(net)") / F.sum("net").over(
        Window.partitionBy(*TRANSACTION_KEY)
    ).cast("double")
    debits = netted.filter("net > 0").select(
        *TRANSACTION_KEY, col("code").alias("debit_code"), share.alias("share")
    )
    return (
        credits.join(debits, TRANSACTION_KEY)
        .groupBy("book_id", "credit_code", "debit_code")
        .agg(expr("sum(credit * share) AS amount"), count("*").alias("voucher_count"))
    )
