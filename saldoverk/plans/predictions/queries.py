"""Queries that train models on historical data and return predictions alongside later actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from saldoverk.functions.accounts import SALES_CODES, is_code_in_range
from saldoverk.jobs.notices import log
from saldoverk.models import account_codes, payment_delay, segments
from saldoverk.models.sales_forecast import forecast_sales, monthly_sales
from saldoverk.models.surprise import rank_by_anomaly_score
from saldoverk.operators.periods import filter_current_year
from saldoverk.operators.postings import (
    all_postings,
    is_posting,
    build_joined_rows,
    filter_splits_by_account,
    reported_postings,
)
from saldoverk.plans.receivables.queries import build_invoice_settlement
from saldoverk.scratch import create_temp_folder, materialize
from saldoverk.sinks.versions import replace_table
from saldoverk.sources.books import read_books


def _save_and_log_metrics(metrics: DataFrame, output: str, model_name: str) -> None:
    log.info(
        "%s: %s",
        model_name,
        replace_table(metrics, f"{output}/metrics", "metrics").first().asDict(),
    )


def suggest_account_codes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    test_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Suggest an expense account for each split on an uncoded account, and for test postings from `test_from` on.

    The model is saved to `<output>/model` and its test set accuracy to `<output>/metrics`.
    """
    output = output or create_temp_folder(spark, "account-codes")
    is_expense = is_posting() & is_code_in_range(account_codes.SUGGESTED_CODE_RANGE)
    role = (
        when(is_expense & (col("post_date") < lit(test_from)), "training")
        .when(is_expense, "test")
        .when(expr("has_account AND code IS NULL"), "uncoded")
    )
    dataset = materialize(
        build_joined_rows(read_books(spark, folder), "description", "memo")
        .filter(
            col("has_account")
            & (isnull("code") | is_code_in_range(account_codes.SUGGESTED_CODE_RANGE))
        )
        .select(
            "book_id",
            "split_guid",
            "description",
            "memo",
            "value",
            "code",
            role.alias("role"),
        )
    )
    model = account_codes.AccountCodeModel.train(
        dataset.filter("role = 'training'")
    ).save(f"{output}/model")
    inference_rows = dataset.filter("role <> 'training'").withColumnRenamed(
        "code", "actual_code"
    )
    suggestions = replace_table(
        model.suggest(inference_rows, "role", "actual_code"),
        f"{output}/suggestions",
        "suggestions",
    )
    _save_and_log_metrics(
        account_codes.accuracy(suggestions), output, "Account code model"
    )
    return suggestions


def payment_delay_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    test_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Predict days to settlement for customer invoices from `test_from` on, training on data known at that date.

    The errors of the model and of a median baseline are saved to `<output>/metrics`.
    """
    invoices = materialize(
        payment_delay.labelled_invoices(
            build_invoice_settlement(read_books(spark, folder))
        )
    )
    model = payment_delay.PaymentDelayModel.train(invoices, before=test_from)
    predictions = model.predict(invoices.filter(col("invoice_date") >= lit(test_from)))
    _save_and_log_metrics(
        model.errors(predictions),
        output or create_temp_folder(spark, "payment-delay"),
        "Payment delay model",
    )
    return predictions.select(
        "book_id", "invoice_guid", "invoice_date", "actual_days", "predicted_days"
    )


def sales_forecast(
    spark: SparkSession, folder: str, cutoff_date: date = date(2024, 6, 30)
) -> DataFrame:
    """Return each book's forecast and actual sales for the six months after the month of `cutoff_date`."""
    books = filter_splits_by_account(
        read_books(spark, folder), is_code_in_range(SALES_CODES)
    )
    return forecast_sales(monthly_sales(all_postings(books)), cutoff_date, horizon=6)


def book_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster companies into five peer groups by the current year's mix of sales and expenses."""
    postings = filter_current_year(reported_postings(read_books(spark, folder)))
    return segments.book_segments(segments.book_profiles(postings), segments=5)


def unusual_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each book's current-year vouchers by an anomaly score based on accounts, amount and timing."""
    return rank_by_anomaly_score(
        reported_postings(read_books(spark, folder), "description", "entered_on")
    )
