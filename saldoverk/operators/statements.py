"""Build the chart of accounts, balance sheets and profit and loss statements.

Inputs are the ledger or postings filtered by `periods.filter_through_year_end`. Accounts that share a code are merged.
Postings are joined only to periods before aggregation, so other joins and windows process one row per account.
The chart and figures also accept `postings.compute_account_totals`, which is cheaper to compute.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    min_by,
    try_divide,
    when,
)

from saldoverk.functions.accounts import (
    FIRST_LIABILITY_CODE,
    is_balance_code,
    is_result_code,
    statement_type,
)
from saldoverk.functions.dates import fiscal_year_label, month_from_number, month_number
from saldoverk.functions.money import to_cents, debit_and_credit, is_imbalanced, sum_if
from saldoverk.operators.filling import fill_series, zero_fill
from saldoverk.operators.periods import (
    assign_periods,
    is_in_period,
    get_reported_periods,
)

PERIOD_KEY = ["book_id", "year_code"]


def filter_balance_postings(df: DataFrame) -> DataFrame:
    """Return the rows for balance sheet accounts."""
    return df.filter(is_balance_code())


def filter_result_postings(df: DataFrame) -> DataFrame:
    """Return the rows for profit and loss accounts."""
    return df.filter(is_result_code())


def _first_account_name() -> Column:
    # With a plain `min`, Spark would optimize away the preceding hash aggregate and sort every posting.
    return coalesce(min_by("name", "name"), lit("")).alias("name")


def _aggregate_postings(postings: DataFrame, *keys: str) -> DataFrame:
    """Sum `value` and count `postings` per key. Pre-aggregated input is returned unchanged."""
    if "postings" in postings.columns:
        return postings
    return postings.groupBy(*keys).agg(
        F.sum("value").alias("value"), count("*").alias("postings")
    )


def get_posted_account_codes(postings: DataFrame) -> DataFrame:
    """Return (book_id, kind, code) for every account code with postings."""
    return postings.select("book_id", statement_type().alias("kind"), "code").distinct()


def build_chart_of_accounts(postings: DataFrame) -> DataFrame:
    """Return each code in use, with its first account name in sort order and its position `seq` in the book."""
    accounts = _aggregate_postings(postings, "book_id", "code", "account_guid", "name")
    return (
        accounts.groupBy("book_id", "code")
        .agg(
            _first_account_name(),
            statement_type().alias("kind"),
            count("*").alias("account_count"),
        )
        .withColumn(
            "seq",
            F.row_number()
            .over(Window.partitionBy("book_id").orderBy("code"))
            .cast("bigint"),
        )
    )


def compute_account_figures(postings: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute zero-filled figures for every code in use and every period of its book, in a single pass.

    `value` is the statement amount (a closing balance or the period's result) and `posting_count`
    is the number of postings it includes. `opening` is the sum of all postings before the period.
    """
    if "postings" not in postings.columns:
        # Accounts have few postings per day, so pre-aggregating by day would add a shuffle for little gain.
        postings = postings.selectExpr(
            "book_id", "code", "post_date", "value", "1 AS postings"
        )
    is_on_statement = is_in_period("statement")
    return (
        postings.join(periods, "book_id")
        .groupBy(
            *PERIOD_KEY, "code", fiscal_year_label("end_date").alias("fiscal_year")
        )
        .agg(
            sum_if(is_in_period("opening")).alias("opening"),
            sum_if(is_on_statement).alias("value"),
            sum_if(is_on_statement, "postings").alias("posting_count"),
        )
    )


def filter_posted_figures(figures: DataFrame) -> DataFrame:
    """Return the figures with at least one posting, as listed in the CSV statements."""
    return figures.filter("posting_count > 0")


def _build_statement(figures: DataFrame, dense: bool) -> DataFrame:
    return (figures if dense else filter_posted_figures(figures)).drop("opening")


def get_opening_balances(figures: DataFrame) -> DataFrame:
    """Return each balance sheet account's opening `value` per period, determined by dates alone."""
    return filter_balance_postings(figures).selectExpr(
        *PERIOD_KEY, "code", "fiscal_year", "opening AS value"
    )


def get_closing_balances(figures: DataFrame, dense: bool = True) -> DataFrame:
    """Return each balance sheet account's closing `value` per period. Unless `dense`, omit those not yet used."""
    return _build_statement(filter_balance_postings(figures), dense)


def get_period_results(figures: DataFrame, dense: bool = True) -> DataFrame:
    """Return each profit and loss account's `value` per period. Unless `dense`, omit those unused in the period."""
    return _build_statement(filter_result_postings(figures), dense)


def summarize_statements(figures: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute the totals of both statements for every period, including periods without postings.

    `computed_result` is the balance sheet residual and `net_result` is the profit and loss total,
    negative for a profit. They sum to zero only if earlier years were closed and all entries balance.
    """
    is_asset = col("code") < FIRST_LIABILITY_CODE
    totals = figures.groupBy(*PERIOD_KEY).agg(
        sum_if(is_asset).alias("assets"),
        sum_if(is_balance_code() & ~is_asset).alias("equity_liabilities"),
        sum_if(is_balance_code()).alias("computed_result"),
        sum_if(is_result_code()).alias("net_result"),
    )
    return zero_fill(
        totals,
        get_reported_periods(periods).select(*PERIOD_KEY, "fiscal_year"),
        PERIOD_KEY,
    )


def limit_accounts_per_report(
    report: DataFrame, partition_keys: list[str], limit: int = 100
) -> DataFrame:
    """Keep the `limit` lowest codes per report, numbered by `seq`. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("code")
    )
    return report.withColumn("seq", row_number).filter(col("seq") <= limit)


def report_previews(
    chart: DataFrame, figures: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the first `limit` accounts of each book's chart, balance sheets and profit and loss statements."""
    chart_rows = chart.selectExpr(
        "book_id", "'chart' AS report", "0 AS year_code", "code", "name"
    )
    statement_rows = filter_posted_figures(figures).select(
        *PERIOD_KEY, statement_type().alias("report"), "code", "value"
    )
    return limit_accounts_per_report(
        chart_rows.unionByName(statement_rows, allowMissingColumns=True),
        [*PERIOD_KEY, "report"],
        limit,
    )


def trial_balance(postings: DataFrame) -> DataFrame:
    """Year 0's opening, debit, credit and closing for every code in use, also an idle one."""
    is_current_year = col("current_year")
    # Include the name in the first grouping key so the pass over the postings remains a hash aggregate.
    totals_by_name = postings.groupBy("book_id", "code", "name").agg(
        sum_if(is_balance_code() & ~is_current_year).alias("opening"),
        *debit_and_credit(when(is_current_year, col("value"))),
        count_if(is_current_year).alias("posting_count"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("opening", "debit", "credit", "posting_count")
    ]
    return (
        totals_by_name.groupBy("book_id", "code")
        .agg(_first_account_name(), *sum_exprs)
        .withColumn("closing", expr("opening + debit + credit"))
    )


def compute_monthly_balances(postings: DataFrame) -> DataFrame:
    """Compute each code's `movement` and month-end balance or year-to-date result for every month of year 0."""
    account_keys = ["book_id", "code", "year_start", "year_end"]
    monthly_totals = postings.groupBy(
        *account_keys,
        month_number(greatest("post_date", "year_start")).alias("month_no"),
    ).agg(
        sum_if("current_year").alias("movement"),
        sum_if(is_balance_code() | col("current_year")).alias("change"),
    )
    monthly_totals = monthly_totals.filter("year_start <= year_end")
    filled_months = fill_series(
        monthly_totals,
        account_keys,
        "month_no",
        month_number("year_start"),
        month_number("year_end"),
    )
    return filled_months.select(
        "book_id",
        "code",
        month_from_number("month_no").alias("month"),
        "movement",
        F.sum("change")
        .over(Window.partitionBy(*account_keys).orderBy("month_no"))
        .alias("balance"),
    )


def roll_up_statements(figures: DataFrame) -> DataFrame:
    """Compare years 0 and -1 per account, with subtotals by group (two digits), class (one digit) and statement."""
    rollup_levels = expr(
        "stack(4, 'account', code, 'group', int(code div 100), 'class', int(code div 1000), 'total', 0)"
        " AS (level, node)"
    )
    return (
        figures.filter("year_code IN (0, -1)")
        .select(
            "book_id",
            statement_type().alias("kind"),
            "year_code",
            "value",
            rollup_levels,
        )
        .groupBy("book_id", "kind", "level", "node")
        .agg(
            to_cents(expr("sum(value) FILTER (WHERE year_code = 0)")).alias(
                "current_cents"
            ),
            to_cents(expr("sum(value) FILTER (WHERE year_code = -1)")).alias(
                "previous_cents"
            ),
        )
        .withColumn("change_cents", expr("current_cents - previous_cents"))
        .withColumn("change_ratio", try_divide("change_cents", F.abs("previous_cents")))
    )


def reconcile_results(postings: DataFrame, periods: DataFrame) -> DataFrame:
    """Reconcile each period's balance sheet with its profit and loss statement.

    The `gap` between them is the cumulative `imbalance` of all entries, minus the `unclosed` results
    of earlier years.
    """
    transaction_totals = postings.groupBy("tx_guid", "book_id", "post_date").agg(
        F.sum("value").alias("balance"), sum_if(is_result_code()).alias("result")
    )
    daily_totals = transaction_totals.groupBy("book_id", "post_date").agg(
        F.sum("balance").alias("balance"),
        F.sum("result").alias("result"),
        count_if(is_imbalanced("balance")).alias("unbalanced"),
    )
    period_totals = (
        assign_periods(daily_totals, periods, "closing")
        .groupBy(*PERIOD_KEY)
        .agg(
            sum_if(is_in_period("opening"), "result").alias("unclosed"),
            F.sum("balance").alias("imbalance"),
            F.sum("unbalanced").alias("unbalanced_transactions"),
        )
    )
    return (
        zero_fill(
            period_totals, get_reported_periods(periods).select(*PERIOD_KEY), PERIOD_KEY
        )
        .withColumn("gap", expr("imbalance - unclosed"))
        .withColumn("reconciled", ~is_imbalanced("gap"))
    )


def compute_late_entry_restatement(
    postings: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return the figures restated by late entries, with the value `known` at period end and the `final` value.

    Requires the `entered_on` column. Postings without a valid entry date are not considered late.
    """
    daily_totals = postings.groupBy("book_id", "code", "post_date", "entered_on").agg(
        F.sum("value").alias("value"), count("*").alias("postings")
    )
    is_late = expr("coalesce(entered_on > end_date, false)")
    return (
        assign_periods(daily_totals, periods, "statement")
        .groupBy(*PERIOD_KEY, "code")
        .agg(
            sum_if(is_late, "postings").alias("late_postings"),
            F.max("entered_on").alias("last_entered"),
            sum_if(~is_late).alias("known"),
            F.sum("value").alias("final"),
        )
        .filter("late_postings > 0")
    )
