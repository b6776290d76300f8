"""Traverse parent links within each book using pointer doubling.

Each node holds one `jump` pointer to an ancestor, and each iteration doubles the distance it spans. Any chain
therefore takes a logarithmic number of iterations over one row per node, without building the transitive
closure. Nodes are (book_id, node, parent); a parent may be null, unknown or part of a cycle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from saldoverk.scratch import IterationStore, materialize

_NODE_KEY = ["node", "book_id"]
_JUMP_KEY = ["jump", "book_id"]


def _materialize_and_count(
    iteration_store: IterationStore, df: DataFrame, *conditions: str
) -> tuple[DataFrame, list[int]]:
    """Materialize one iteration and count the rows matching each condition."""
    df = iteration_store.store(df)
    return df, list(
        df.agg(*(count_if(expr(condition)) for condition in conditions)).first()
    )


def _join_next_state(state: DataFrame, how: str) -> DataFrame:
    """Self-join each node to the state of its `jump` target, added as the struct `next`."""
    targets = state.select(
        col("node").alias("jump"), "book_id", struct(*state.columns).alias("next")
    )
    return state.join(targets, _JUMP_KEY, how)


def find_cycle_members(nodes: DataFrame) -> DataFrame:
    """Return (book_id, node, cycle) for each node in a cycle. `cycle` is the cycle's smallest node ID."""
    state = nodes.filter("parent IS NOT NULL").selectExpr(
        *_NODE_KEY, "parent AS jump", "node AS cycle"
    )
    iteration_store = IterationStore()
    previous_count = None
    while True:
        # Every cycle member has an incoming and an outgoing pointer. Prune nodes that lack either.
        jump_targets = state.selectExpr("jump AS node", "book_id").distinct()
        inner_nodes = _join_next_state(state, "inner").join(
            jump_targets, _NODE_KEY, "left_semi"
        )
        next_state = inner_nodes.selectExpr(
            *_NODE_KEY,
            "next.jump AS jump",
            "least(cycle, next.cycle) AS cycle",
            "cycle <> next.cycle AS unsettled",
        )
        state, (remaining_count, unconverged_count) = _materialize_and_count(
            iteration_store, next_state, "true", "unsettled"
        )
        if remaining_count in (0, previous_count) and not unconverged_count:
            return state.select(*_NODE_KEY, "cycle")
        previous_count = remaining_count


def _roll_up_forest(nodes: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Compute each node's `root`, `depth` and subtree sums. Assumes all parents exist and there are no cycles."""
    iteration_store = IterationStore()
    state, (active_count,) = _materialize_and_count(
        iteration_store,
        nodes.selectExpr(
            *_NODE_KEY,
            "parent AS jump",
            "coalesce(parent, node) AS root",
            "int(parent IS NOT NULL) AS depth",
            *sum_cols,
        ),
        "jump IS NOT NULL",
    )
    while active_count:
        # A node's sums cover the levels less than one jump below it. Adding the sums of the nodes that
        # point to it doubles the number of levels covered.
        descendant_sums = (
            state.filter("jump IS NOT NULL")
            .groupBy(col("jump").alias("node"), "book_id")
            .agg(struct(*(F.sum(name).alias(name) for name in sum_cols)).alias("below"))
        )
        joined_state = _join_next_state(state, "left").join(
            descendant_sums, _NODE_KEY, "left"
        )
        next_state = joined_state.selectExpr(
            *_NODE_KEY,
            "next.jump AS jump",
            "coalesce(next.root, root) AS root",
            "depth + coalesce(next.depth, 0) AS depth",
            *(f"{name} + coalesce(below.{name}, 0) AS {name}" for name in sum_cols),
        )
        state, (active_count,) = _materialize_and_count(
            iteration_store, next_state, "jump IS NOT NULL"
        )
    return state.drop("jump")


def roll_up(nodes: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Compute each node's `depth` (number of ancestors) and sum `sum_cols` over the node and its descendants.

    Members of a cycle are each other's ancestors and descendants, and are counted once. `nodes` is read
    several times.
    """
    cycle_members = find_cycle_members(nodes)
    known_parents = nodes.selectExpr("node AS parent", "book_id", "true AS known")
    forest = (
        nodes.join(known_parents, ["parent", "book_id"], "left")
        .join(cycle_members, _NODE_KEY, "left")
        .withColumn("parent", expr("if(known AND cycle IS NULL, parent, NULL)"))
    )
    # With its parent link removed, each cycle member is a root. A cycle's total is the sum of those trees.
    subtree_totals = _roll_up_forest(forest, sum_cols)
    cycle_totals = (
        subtree_totals.join(cycle_members, _NODE_KEY)
        .groupBy("cycle", "book_id")
        .agg(
            struct(
                count("*").alias("members"),
                *(F.sum(name).alias(name) for name in sum_cols),
            ).alias("whole")
        )
    )
    cycle_totals_by_root = cycle_members.join(
        materialize(cycle_totals), ["cycle", "book_id"]
    ).selectExpr("node AS root", "book_id", "whole")
    return subtree_totals.join(
        cycle_totals_by_root, ["root", "book_id"], "left"
    ).selectExpr(
        *_NODE_KEY,
        "int(depth + coalesce(whole.members - 1, 0)) AS depth",
        *(
            f"coalesce(if(node = root, whole.{name}, NULL), {name}) AS {name}"
            for name in sum_cols
        ),
    )


def find_nearest_marked_ancestor(nodes: DataFrame) -> DataFrame:
    """Return (book_id, node, ancestor, distance) for each unmarked node's nearest `marked` ancestor, if any."""
    marked_nodes = nodes.filter("marked").selectExpr(
        "node AS jump", "book_id", "marked AS found"
    )
    initial_state = nodes.filter("NOT marked AND parent IS NOT NULL").selectExpr(
        *_NODE_KEY, "parent AS jump", "1L AS distance"
    )
    iteration_store = IterationStore()
    state, (found_count, active_count) = _materialize_and_count(
        iteration_store,
        initial_state.join(marked_nodes, _JUMP_KEY, "left").fillna({"found": False}),
        "found",
        "NOT found",
    )
    # Each iteration resolves at least one node while any can still reach a marked ancestor.
    # Stop when there is no progress, since nodes caught in a cycle would loop forever.
    previous_found_count = 0
    while active_count and found_count > previous_found_count:
        advanced_nodes = _join_next_state(state, "inner").selectExpr(
            *_NODE_KEY,
            "next.jump AS jump",
            "distance + next.distance AS distance",
            "next.found AS found",
        )
        previous_found_count = found_count
        next_state = state.filter("found").unionByName(advanced_nodes)
        state, (found_count, active_count) = _materialize_and_count(
            iteration_store, next_state, "found", "NOT found"
        )
    return state.filter("found").selectExpr(
        *_NODE_KEY, "jump AS ancestor", "int(distance) AS distance"
    )
