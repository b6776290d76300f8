"""Customer and vendor statements, top-N rankings and duplicate detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, lower, regexp_replace, when

from saldoverk.functions.accounts import (
    COST_CODES,
    PAYABLES_CODE,
    RECEIVABLES_CODE,
    SALES_CODES,
    is_code_in_range,
)
from saldoverk.functions.money import to_cents
from saldoverk.operators.running import row_number, with_running_aggregates, running_sum
from saldoverk.scratch import materialize


def _explode_by_party(
    ledger: DataFrame, customer_condition: Column, vendor_condition: Column
) -> DataFrame:
    """Keep ledger rows that meet either condition and have the corresponding party, adding `side` and `party_id`."""
    return (
        ledger.filter(customer_condition | vendor_condition)
        .withColumn("side", when(customer_condition, "customer").otherwise("vendor"))
        .withColumn("party_id", expr("if(side = 'customer', customer_id, vendor_id)"))
        .filter("party_id IS NOT NULL")
    )


def party_statements(ledger: DataFrame) -> DataFrame:
    """Return each party's receivable or payable postings, with `entry_no` and a running `balance` in date order."""
    code = col("code")
    party_keys = ["book_id", "side", "party_id"]
    order_by = ["post_date", "tx_guid", "split_guid"]
    postings = _explode_by_party(
        ledger, code == RECEIVABLES_CODE, code == PAYABLES_CODE
    ).select(*party_keys, *order_by, "invoice_id", "value")
    return with_running_aggregates(
        postings,
        party_keys,
        order_by,
        entry_no=row_number(),
        balance=running_sum("value"),
    )


def top_parties(ledger: DataFrame, count: int = 10) -> DataFrame:
    """Return each book's top customers by sales and vendors by cost, with their `share` of that side's total."""
    group_keys = ["book_id", "side"]
    parties = materialize(
        _explode_by_party(
            ledger, is_code_in_range(SALES_CODES), is_code_in_range(COST_CODES)
        )
        .groupBy(*group_keys, "party_id")
        .agg(
            to_cents(expr("sum(if(side = 'customer', -value, value))")).alias(
                "amount_cents"
            )
        )
        .filter("amount_cents > 0")
    )
    totals = parties.groupBy(*group_keys).agg(
        F.sum("amount_cents").alias("total_cents")
    )
    # Spark applies the rank limit before the shuffle, so no single task sorts all of a book's parties.
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("amount_cents"), "party_id")
    )
    return (
        parties.withColumn("party_rank", rank)
        .filter(col("party_rank") <= count)
        .join(totals, group_keys)
        .selectExpr(
            *group_keys,
            "party_rank",
            "party_id",
            "amount_cents",
            "amount_cents / total_cents AS share",
        )
    )


def _names_one_edit_apart(names: DataFrame) -> DataFrame:
    """Return the id pairs (name_a, name_b) of names with a Levenshtein distance of 1.

    Two distinct names share a single-wildcard pattern if and only if they are one edit apart, so joining
    on patterns finds the pairs without comparing any others. Patterns are shuffled as hashes, so a long
    name costs only a few bytes per character. Candidate pairs are then verified exactly.
    """
    group_keys = ["book_id", "side"]
    positions = names.selectExpr("*", "explode(sequence(0, length(plain))) AS spot")
    # The wildcard after `spot` characters either replaces the next character or is inserted before it.
    patterns = positions.selectExpr(
        *group_keys,
        "name_id",
        """stack(2,
             true, if(spot < length(plain), xxhash64(spot, left(plain, spot), substring(plain, spot + 2)), NULL),
             false, xxhash64(spot, left(plain, spot), substring(plain, spot + 1))
           ) AS (replaces, pattern)""",
    )
    candidates = (
        patterns.filter("replaces")
        .selectExpr("pattern", *group_keys, "name_id AS name_a")
        .join(patterns.withColumnRenamed("name_id", "name_b"), ["pattern", *group_keys])
        .filter("name_a < name_b OR NOT replaces")
        .selectExpr(
            *group_keys,
            "least(name_a, name_b) AS name_a",
            "greatest(name_a, name_b) AS name_b",
        )
        .distinct()
    )
    for suffix in "ab":
        name_lookup = names.selectExpr(
            f"name_id AS name_{suffix}", *group_keys, f"plain AS plain_{suffix}"
        )
        candidates = candidates.join(name_lookup, [f"name_{suffix}", *group_keys])
    return candidates.filter("levenshtein(plain_a, plain_b, 1) = 1").select(
        *group_keys, "name_a", "name_b"
    )


def find_similar_party_names(customers: DataFrame, vendors: DataFrame) -> DataFrame:
    """Find customer pairs and vendor pairs within a book whose names are at most one edit apart.

    Case and whitespace are ignored. Names are deduplicated before comparison.
    """
    group_keys = ["book_id", "side"]
    all_parties = customers.withColumn("side", lit("customer")).unionByName(
        vendors.withColumn("side", lit("vendor"))
    )
    normalized_name = regexp_replace(lower("name"), "[ \t\r\n]+", "")
    parties = all_parties.select(
        *group_keys, "guid", normalized_name.alias("plain")
    ).filter("plain <> ''")
    names = materialize(
        parties.groupBy("plain", *group_keys).agg(
            F.min("guid").alias("name_id"), F.count("*").alias("bearers")
        )
    )
    exact_matches = names.filter("bearers > 1").selectExpr(
        *group_keys, "name_id AS name_a", "name_id AS name_b", "0 AS distance"
    )
    pairs = exact_matches.unionByName(
        _names_one_edit_apart(names).withColumn("distance", lit(1))
    )
    parties_with_name_id = parties.join(names, ["plain", *group_keys])
    for suffix in "ab":
        pairs = pairs.join(
            parties_with_name_id.selectExpr(
                f"name_id AS name_{suffix}", *group_keys, f"guid AS {suffix}"
            ),
            [f"name_{suffix}", *group_keys],
        )
    return pairs.filter("distance = 1 OR a < b").selectExpr(
        *group_keys, "least(a, b) AS guid_a", "greatest(a, b) AS guid_b", "distance"
    )
