"""Test connected components and tree operators against known results and sequential reference traversals."""

from collections import defaultdict
from random import Random

import pytest

from saldoverk.operators.components import connected_components
from saldoverk.operators.trees import find_nearest_marked_ancestor, roll_up
from saldoverk.scratch import materialize
from tests.support.comparing import rows_of


def shuffled_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{index}" for index in Random(count).sample(range(count), count)]


def test_components_are_found_across_many_small_chunks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    chain = shuffled_names("n", 600)
    star = shuffled_names("s", 300)
    edges = [("a", x, y) for x, y in zip(chain, chain[1:])] + [
        ("a", "hub", leaf) for leaf in star
    ]
    edges += [
        ("b", "n1", "n2"),
        ("b", "n2", "n1"),
        ("b", "n3", "n4"),
        ("b", "n5", "n5"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "book_id string, a string, b string"),
        batches_per_chunk=1,
    )

    nodes_by_component = defaultdict(list)
    for book_id, component, node in rows_of(
        components_df, "book_id", "component", "node"
    ):
        nodes_by_component[book_id, component].append(node)
    expected = [chain, ["hub", *star], ["n1", "n2"], ["n3", "n4"], ["n5"]]
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))
    assert all(
        component in nodes for (_, component), nodes in nodes_by_component.items()
    )


def make_cyclic_parents() -> dict[str, str | None]:
    rng = Random(5)
    chain, cycle, tail, random_nodes = (
        shuffled_names(*args) for args in [("c", 70), ("r", 12), ("t", 21), ("b", 150)]
    )
    parents = dict(zip(chain, [*chain[1:], None]))
    parents |= dict(zip(cycle, [*cycle[1:], cycle[0]])) | dict(
        zip(tail, [*tail[1:], cycle[3]])
    )
    parents |= {
        node: rng.choice([*random_nodes, None, "unknown"]) for node in random_nodes
    }
    return parents | {"self": "self", "x": "y", "y": "x"}


def get_ancestors(parents: dict[str, str | None], node: str) -> list[str]:
    visited = [node]
    while parents[visited[-1]] in parents and parents[visited[-1]] not in visited:
        visited.append(parents[visited[-1]])
    return visited[1:]


GRAPH_CASES = {
    "tangled": make_cyclic_parents(),
    "flat": {"a": None, "b": "unknown"},
    "empty": {},
}


@pytest.mark.parametrize("parents", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_roll_up_includes_each_descendant_once(spark, parents):
    weights = {node: weight for weight, node in enumerate(parents, start=1)}
    totals = dict(weights)
    for node in parents:
        for ancestor in get_ancestors(parents, node):
            totals[ancestor] += weights[node]
    rows = [("a", node, parent, weights[node]) for node, parent in parents.items()]
    nodes_df = materialize(
        spark.createDataFrame(
            rows, "book_id string, node string, parent string, total long"
        )
    )
    expected = sorted(
        (node, len(get_ancestors(parents, node)), totals[node]) for node in parents
    )
    assert rows_of(roll_up(nodes_df, ["total"]), "node", "depth", "total") == expected


@pytest.mark.parametrize("parents", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_finds_nearest_marked_ancestor_at_any_distance(spark, parents):
    marked = {
        node
        for node, parent in parents.items()
        if parent is None or node.startswith("b1")
    }
    expected = []
    for node in sorted(parents.keys() - marked):
        ancestor_rows = [
            (node, ancestor, distance)
            for distance, ancestor in enumerate(get_ancestors(parents, node), start=1)
        ]
        expected += [row for row in ancestor_rows if row[1] in marked][:1]
    rows = [("a", node, parent, node in marked) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(
        rows, "book_id string, node string, parent string, marked boolean"
    )
    assert (
        rows_of(find_nearest_marked_ancestor(nodes_df), "node", "ancestor", "distance")
        == expected
    )
