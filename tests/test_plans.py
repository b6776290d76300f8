"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import DataFrame

from saldoverk import build_ledger, read_books, scratch
from saldoverk.operators.postings import rejected_rows
from saldoverk.operators.receivables import invoice_settlement
from saldoverk.plans.catalog import discover_queries
from saldoverk.scratch import materialize
from tests.support.example_book import example_book

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def small_partitions(configure) -> None:
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.fixture
def stored_plans(monkeypatch, plan_of) -> list[str]:
    """Collect the plan of every materialized intermediate table."""
    plans, write_table = [], scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda df, *args: plans.append(plan_of(df)) or write_table(df, *args),
    )
    return plans


def count_scans(plan: str, table: str) -> int:
    return len(re.findall(rf"Location: .*book_{table}\.parquet", plan))


@pytest.mark.parametrize("match", ["best", "all"])
def test_ledger_uses_only_equi_joins_and_no_python_udfs(
    spark, sample_folder, plan_of, match
):
    plan = plan_of(build_ledger(read_books(spark, sample_folder), match))
    assert not re.search("NestedLoop|Cartesian|Python|Broadcast|Window", plan)
    book_only_join_conditions = re.findall(
        r"Left keys \[1\].*\n.*\n.*\nJoin condition: (.*)", plan
    )
    assert book_only_join_conditions and all(
        "year_end" in condition for condition in book_only_join_conditions
    )


@pytest.mark.parametrize(
    ("rows_from", "hot_joins"), [(build_ledger, 4), (rejected_rows, 2)]
)
@pytest.mark.usefixtures("small_partitions")
def test_hot_transaction_account_and_lot_keys_use_skew_joins(
    spark, books_of, plan_of, rows_from, hot_joins
):
    books = books_of(example_book())
    skewed_splits = spark.range(50_000).selectExpr(
        "'ex'", "md5(string(id))", "'t3'", "'a1510'", "'lot1'", "''", "id", "100", "100"
    )
    result = rows_from(
        books.replace(splits=materialize(books.splits.union(skewed_splits)))
    )
    result.toArrow()
    final_plan = plan_of(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("skew=true") == hot_joins


@pytest.mark.usefixtures("small_partitions")
def test_skewed_lot_payments_and_invoices_are_distributed_across_tasks(spark, plan_of):
    lot_transactions = spark.range(100_000).selectExpr(
        "'ex' AS book_id", "'lot' AS lot_guid", "md5(string(id)) AS tx_guid"
    )
    postings = materialize(
        lot_transactions.selectExpr(
            "*", "date'2024-01-01' AS post_date", "1.000000 AS value"
        )
    )
    invoices = lot_transactions.limit(20_000).selectExpr(
        "book_id",
        "lot_guid AS post_lot",
        "tx_guid AS post_txn",
        "tx_guid AS invoice_guid",
        "'' side",
        "'' owner_guid",
    )
    settlement = invoice_settlement(postings, materialize(invoices))
    assert set(settlement.toArrow()["payment_count"].to_pylist()) == {99_999}
    # Only the join on the lot alone needs skew handling; the other join key also includes the transaction.
    plan = plan_of(settlement)
    assert plan.partition("== Initial Plan ==")[0].count("skew=true") == 1
    lot_shuffle_inputs = re.findall(
        r"Exchange\nInput.*: (.*)\nArguments: hashpartitioning\(post_lot", plan
    )
    assert lot_shuffle_inputs and all(
        "invoice_guid" in columns or "lot_postings" in columns
        for columns in lot_shuffle_inputs
    )


def test_ledger_scans_invoices_customers_and_vendors_once(
    spark, sample_folder, plan_of, stored_plans
):
    plans = plan_of(build_ledger(read_books(spark, sample_folder))) + "".join(
        stored_plans
    )
    assert [
        count_scans(plans, table) for table in ("invoices", "customers", "vendors")
    ] == [1, 1, 1]


@pytest.mark.parametrize("name", ["report_previews", "sie_account_records"])
def test_chart_of_accounts_and_figures_share_one_splits_scan(
    spark, sample_folder, plan_of, stored_plans, name
):
    assert (
        count_scans(
            plan_of(discover_queries()[name](spark, sample_folder))
            + "".join(stored_plans),
            "splits",
        )
        == 1
    )


@pytest.mark.parametrize("name", ["vat_debit_credit", "daily_cash_position"])
def test_account_filter_runs_before_deduplication(spark, sample_folder, capsys, name):
    discover_queries()[name](spark, sample_folder).explain()
    distinct_subplan = capsys.readouterr().out.rpartition("HashAggregate(keys=[")[2]
    assert (
        "split_guid" in distinct_subplan.partition("]")[0]
        and "LeftSemi" in distinct_subplan
    )


def test_statements_aggregate_before_shuffling_by_account(
    spark, sample_folder, plan_of
):
    plan = plan_of(discover_queries()["opening_closing_balances"](spark, sample_folder))
    account_shuffle_inputs = re.findall(
        r"Exchange\nInput.*: (.*)\nArguments: hashpartitioning\(account_guid", plan
    )
    assert account_shuffle_inputs and not any(
        "tx_guid" in columns and "split_guid" not in columns
        for columns in account_shuffle_inputs
    )


def test_statements_prune_text_columns_and_push_down_year_filter(
    spark, sample_folder, plan_of
):
    plan = plan_of(discover_queries()["opening_closing_balances"](spark, sample_folder))
    columns_read = " ".join(re.findall("ReadSchema: (.*)", plan))
    assert not re.search("description|memo|name|lot_guid|enter_date", columns_read)
    assert columns_read.count("value_num") == 1
    assert "EqualTo(year_code,0)" in plan


def test_book_filter_is_pushed_down_to_every_scan(
    spark, sample_folder, plan_of, stored_plans
):
    plan = plan_of(
        build_ledger(read_books(spark, sample_folder).only(["007"]))
    ) + "".join(stored_plans)
    source_scan_filters = re.findall(r"Location: .*book_\w+\.parquet.*\n(.*)", plan)
    assert len(source_scan_filters) >= 7 and all(
        "EqualTo(book_id,007)" in filters for filters in source_scan_filters
    )


@pytest.mark.parametrize(
    "name",
    ["voucher_register", "general_ledger", "party_statements", "dimension_objects"],
)
def test_numbering_windows_are_scoped_to_range_partitions(
    spark, sample_folder, plan_of, name
):
    windows = re.findall(
        r"windowspecdefinition\((.*?ASC.*?), specifiedwindowframe",
        plan_of(discover_queries()[name](spark, sample_folder)),
    )
    assert windows and all("_slice" in window for window in windows)
