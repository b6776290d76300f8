"""Test that range-partitioned running aggregates match plain window functions and split large groups across tasks."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, row_number

from saldoverk.operators import running
from saldoverk.plans.journal.queries import voucher_lines
from saldoverk.plans.sie.queries import sie_voucher_records
from tests.support.comparing import assert_results_equal, run_sql_definition
from tests.support.example_book import example_book

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark) -> DataFrame:
    return spark.range(6000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 101)) AS key",
        "if(id = 0, NULL, hash(id)) AS position",
        "if(id % 7 = 0 OR hash(id) < -1e9, NULL, id % 13 - 6) AS value",
    )


def test_running_aggregates_match_window_functions(skewed):
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("position")
    expected = skewed.withColumns(
        {
            "number": row_number().over(ordered_window),
            "so_far": coalesce(F.sum("value").over(ordered_window), lit(0)),
            "total": F.sum("value").over(group_window),
            "peak": F.max("value").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    actual = running.with_running_aggregates(
        skewed,
        ["key"],
        ["position"],
        number=running.row_number(),
        so_far=running.running_sum("value"),
        total=running.group_sum("value"),
        peak=running.preceding_max("value"),
    )
    assert_results_equal(actual, expected)


def test_hot_key_is_spread_across_range_partitions(skewed):
    partition_counts = (
        running.partition_by_range(skewed, ["key", "position"])
        .filter("key = 'hot'")
        .groupBy(running.RANGE_PARTITION_COLUMN)
        .count()
    )
    assert max(row["count"] for row in partition_counts.collect()) < 1200


def test_empty_input_returns_empty_output(skewed):
    assert running.with_running_aggregates(
        skewed.limit(0), ["key"], ["position"], number=running.row_number()
    ).isEmpty()


@pytest.mark.parametrize("query", [voucher_lines, sie_voucher_records])
def test_voucher_can_span_range_partitions(spark, landed, query):
    book = example_book()
    book.post("long", "2024-02-01", *((1930 + line % 3, line) for line in range(200)))
    folder = landed(book)
    assert_results_equal(
        query(spark, folder), run_sql_definition(query.__name__, folder)
    )
