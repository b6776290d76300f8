"""Reports based on each book's account hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from saldoverk.operators.filling import zero_fill
from saldoverk.operators.periods import (
    filter_current_figure_postings,
    get_current_years,
)
from saldoverk.operators.postings import parse_accounts
from saldoverk.operators.trees import find_nearest_marked_ancestor, roll_up
from saldoverk.scratch import materialize


def account_tree_totals(
    postings: DataFrame, accounts: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return each account's year 0 amount, both excluding (`own`) and including (`total`) its descendants."""
    node_key = ["node", "book_id"]
    direct_totals = (
        filter_current_figure_postings(postings)
        .groupBy(col("account_guid").alias("node"), "book_id")
        .agg(F.sum("value").alias("own"))
    )
    in_scope = accounts.join(get_current_years(periods), "book_id", "left_semi")
    nodes = materialize(
        zero_fill(
            direct_totals,
            in_scope.selectExpr("guid AS node", "book_id", "parent_guid AS parent"),
            node_key,
        )
    )
    subtree_totals = roll_up(
        nodes.selectExpr(*node_key, "parent", "own AS total", "1L AS size"),
        ["total", "size"],
    )
    return subtree_totals.join(nodes, node_key).selectExpr(
        "book_id",
        "node AS account_guid",
        "depth",
        "size - 1 AS descendant_count",
        "own",
        "total",
    )


def inherited_account_codes(used_accounts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Look up the nearest ancestor code, if any, for each `integrity.accounts_in_use` row without a code."""
    parsed = parse_accounts(accounts)
    nodes = parsed.selectExpr(
        "account_guid AS node",
        "book_id",
        "parent_guid AS parent",
        "code IS NOT NULL AS marked",
    )
    ancestor_codes = (
        find_nearest_marked_ancestor(nodes)
        .join(
            parsed.selectExpr("account_guid AS ancestor", "book_id", "code"),
            ["ancestor", "book_id"],
        )
        .selectExpr(
            "book_id",
            "node AS account_guid",
            "ancestor AS source_guid",
            "code",
            "distance",
        )
    )
    uncoded_accounts = used_accounts.filter("code IS NULL").select(
        "book_id", "account_guid", "split_count"
    )
    return uncoded_accounts.join(ancestor_codes, ["book_id", "account_guid"], "left")
