"""Forecasts each book's monthly sales as a level times a seasonal index.

The level is the median of the last year's seasonally adjusted monthly sales, making it robust to a single
large order. Each calendar month uses the book's own seasonal index, shrunk towards the index pooled
across all books when the book has few sales.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    median,
    try_divide,
)

from saldoverk.functions.accounts import SALES_CODES, is_code_in_range
from saldoverk.functions.dates import month_from_number, month_number
from saldoverk.functions.money import to_cents
from saldoverk.operators.filling import fill_series
from saldoverk.scratch import materialize

_LEVEL_MONTHS = 12
_SEASON_MONTHS = 24

# Postings per calendar month at which a book's own index has the same weight as the pooled index.
_BOOK_PRIOR = 50
# Number of book-months at which the pooled index has the same weight as a prior of no seasonality.
_SHARED_PRIOR = 100


def monthly_sales(postings: DataFrame) -> DataFrame:
    """Return (book_id, month_no, sales_cents, postings) for each month with sales postings."""
    return (
        postings.filter(is_code_in_range(SALES_CODES))
        .groupBy("book_id", month_number("post_date").alias("month_no"))
        .agg(
            to_cents(-F.sum("value")).alias("sales_cents"), count("*").alias("postings")
        )
    )


def _build_monthly_series(
    sales: DataFrame, known_through: date, horizon: int
) -> DataFrame:
    """Gap-fill each active book's recent history and horizon. `ahead` is the offset from the last known month."""
    last_month = month_number(lit(known_through))
    in_range = sales.select(
        "book_id",
        (col("month_no") - last_month).alias("ahead"),
        "sales_cents",
        "postings",
    ).filter(col("ahead").between(1 - _SEASON_MONTHS, horizon))
    book_window = Window.partitionBy("book_id")
    sale_offset = expr("if(ahead <= 0 AND postings > 0, ahead, NULL)")
    return (
        fill_series(
            in_range, ["book_id"], "ahead", lit(1 - _SEASON_MONTHS), lit(horizon)
        )
        .withColumns(
            {
                "first_sale": F.min(sale_offset).over(book_window),
                "last_sale": F.max(sale_offset).over(book_window),
            }
        )
        .filter(col("last_sale") > -_LEVEL_MONTHS)
        .select(
            "book_id",
            "ahead",
            month_from_number(col("ahead") + last_month).alias("month"),
            expr("pmod(ahead, 12) AS season"),
            "sales_cents",
            # The only model inputs. Both are null in future months, as is `known_cents` before the first sale.
            expr(
                "if(ahead BETWEEN first_sale AND 0, sales_cents, NULL) AS known_cents"
            ),
            expr("if(ahead <= 0, postings, NULL) AS known_postings"),
        )
    )


def forecast_sales(
    sales: DataFrame, known_through: date, horizon: int = 6
) -> DataFrame:
    """Forecast the next `horizon` months from `monthly_sales` up to and including the month of `known_through`.

    Only books with sales in the last year are included. Sales after the cutoff appear only as `actual_cents`.
    """
    book_window = Window.partitionBy("book_id")
    clipped_sales = expr("if(known_cents < 0, 0, known_cents)")
    # Decimal sums are order-independent, so the forecast does not depend on partitioning.
    relative_sales = try_divide(
        clipped_sales, avg(clipped_sales).over(book_window)
    ).cast("decimal(12,6)")
    series = materialize(
        _build_monthly_series(sales, known_through, horizon).withColumn(
            "relative", relative_sales
        )
    )

    pooled_index = series.groupBy("season").agg(
        expr(
            f"double(coalesce(sum(relative), 0) + {_SHARED_PRIOR}) / (count(relative) + {_SHARED_PRIOR}) AS shared"
        )
    )
    book_index = avg("relative").over(Window.partitionBy("book_id", "season"))
    sample_size = F.sum("known_postings").over(book_window) / 12
    index = col("shared") + coalesce(
        sample_size / (sample_size + _BOOK_PRIOR) * (book_index - col("shared")), lit(0)
    )
    level = median(
        expr(f"if(ahead > -{_LEVEL_MONTHS}, known_cents / index, NULL)")
    ).over(book_window)
    # Broadcast the pooled index, which has only twelve rows.
    return (
        series.join(broadcast(pooled_index), "season")
        .repartition("book_id")
        .withColumn("index", index)
        .withColumn("forecast_cents", level * col("index"))
        .filter("ahead > 0")
        .selectExpr("book_id", "month", "sales_cents AS actual_cents", "forecast_cents")
    )
