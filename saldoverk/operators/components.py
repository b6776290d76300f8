"""Connected components within each book, computed by iterative local contraction.

Edges are sorted by book and split into chunks of bounded size. Each chunk contracts its local components
to single nodes, and nodes that span several chunks define the edges of the next, smaller graph. A book that
fits in one chunk takes a single pass; a component of any size takes a logarithmic number of passes
(Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from saldoverk.operators.local_components import chunk_roots
from saldoverk.scratch import materialize

_NODE_KEY = ["node", "book_id"]


def _local_roots(
    edges: DataFrame, seed: int, batches_per_chunk: int, fits_one_chunk: bool
) -> DataFrame:
    # Add reverse edges to group each node with all its neighbours. New random ranks keep long chains contracting.
    symmetric = edges.selectExpr("book_id", "stack(2, a, b, b, a) AS (a, b)").distinct()
    find_roots = partial(
        chunk_roots, batches_per_chunk=None if fits_one_chunk else batches_per_chunk
    )
    partitioned = (
        symmetric.repartition(1)
        if fits_one_chunk
        else symmetric.repartitionByRange("book_id", "a", "b")
    )
    return (
        partitioned.sortWithinPartitions("book_id", "a", "b")
        .withColumns(
            {f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
        )
        .mapInPandas(find_roots, "book_id string, node string, root string")
    )


def connected_components(edges: DataFrame, batches_per_chunk: int = 50) -> DataFrame:
    """Return (book_id, node, component) for every endpoint of the undirected edges (book_id, a, b).

    `component` is an arbitrary representative node of the component. A task holds at most
    `batches_per_chunk` Arrow batches of edges at a time.
    """
    chunk_rows = batches_per_chunk * int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    levels, fits_one_chunk = [], False
    for seed in count():
        roots = materialize(
            _local_roots(edges, seed, batches_per_chunk, fits_one_chunk)
        )
        if fits_one_chunk:
            levels.append(roots.withColumnRenamed("root", "component"))
            break
        level = materialize(
            roots.groupBy(*_NODE_KEY).agg(
                F.min("root").alias("component"),
                F.max("root").alias("other"),
                F.count("*").alias("chunks"),
            )
        )
        levels.append(level.select(*_NODE_KEY, "component"))
        boundary_nodes = level.where("component <> other")
        remaining_edge_count = boundary_nodes.agg(F.sum(col("chunks") - 1)).first()[0]
        if not remaining_edge_count:
            break
        # Finish a small remaining graph in one task, since partitioning would split its components again.
        fits_one_chunk = 2 * remaining_edge_count <= chunk_rows
        edges = (
            roots.join(boundary_nodes, _NODE_KEY)
            .where("root <> component")
            .selectExpr("book_id", "root AS a", "component AS b")
        )

    components = levels.pop()
    for level in reversed(levels):
        final_labels = components.selectExpr(
            "node AS component", "book_id", "component AS final"
        )
        components = level.join(
            final_labels, ["component", "book_id"], "left"
        ).selectExpr(*_NODE_KEY, "coalesce(final, component) AS component")
    return components
