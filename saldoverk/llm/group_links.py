"""Connected components of similar group members, computed without materializing candidate pairs.

Tasks compare members in bounded-size tiles and emit only a spanning forest. A group too large for one tile
is split into blocks, and its most central member is replicated to each block. Members connected to that
centre form one component and need no further comparison with each other, so a large group of near-duplicates
takes linear work. Only blocks of the remaining members are compared with all other blocks, so no link is lost.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from saldoverk.llm.arrays import run_starts, rebatch_by_key
from saldoverk.llm.corpus import settled
from saldoverk.operators.components import connected_components

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def flood_fill(tiles: np.ndarray, is_linked: PairPredicate) -> np.ndarray:
    """Map each row to the first row of its component within its tile. Tile IDs must ascend from 0.

    Each iteration compares one probe row per tile against that tile's unvisited rows.
    """
    roots, unvisited, frontier = (
        np.arange(len(tiles)),
        np.arange(len(tiles)),
        np.arange(0),
    )
    probes = np.zeros(tiles[-1] + 1, np.int64)
    while len(unvisited):
        frontier = frontier[np.isin(tiles[frontier], tiles[unvisited])]
        queue = np.concatenate([frontier, unvisited])
        active_tiles, first_indices = np.unique(tiles[queue], return_index=True)
        probes[active_tiles] = queue[first_indices]
        frontier, unvisited = (
            rows[probes[tiles[rows]] != rows] for rows in (frontier, unvisited)
        )
        is_match = is_linked(probes[tiles[unvisited]], unvisited)
        discovered, unvisited = unvisited[is_match], unvisited[~is_match]
        roots[discovered] = roots[probes[tiles[discovered]]]
        frontier = np.concatenate([frontier, discovered])
    return roots


def _tile_spanning_links(
    members: DataFrame,
    tiles: Column,
    make_predicate: Callable[[pa.RecordBatch], PairPredicate],
) -> DataFrame:
    """Return each tile's spanning forest as (group, node, root) links. Rows of the same node are always linked."""

    def build_spanning_forest(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            nodes, is_similar = batch["node"].to_numpy(), make_predicate(batch)

            def is_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
                result = nodes[left] == nodes[right]
                result[~result] = is_similar(left[~result], right[~result])
                return result

            roots = nodes[
                flood_fill(
                    np.cumsum(run_starts(batch["tile"].to_numpy())) - 1, is_linked
                )
            ]
            links = (
                batch.select(["group", "node"])
                .append_column("root", pa.array(roots))
                .filter(nodes != roots)
            )
            yield from pa.table(links).group_by(
                links.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        members.withColumn("tile", explode(tiles))
        .repartition("tile")
        .sortWithinPartitions("tile", desc("centrality"), desc("node"))
        .mapInArrow(build_spanning_forest, "group long, node long, root long")
    )


def _block_count(load: Column) -> Column:
    return ceil(F.sum(load)).cast("int")


def _build_tile_array(
    count_col: str, make_tile_id: Callable[[Column], Column]
) -> Column:
    return transform(sequence(lit(0), col(count_col) - 1), make_tile_id)


def _links_across_blocks(
    members: DataFrame, make_predicate: Callable[[pa.RecordBatch], PairPredicate]
) -> DataFrame:
    """Compare outliers (members not rooted at the group centre) with every block. Their blocks are numbered first."""
    is_outlier = col("root") != col("centre")
    block_counts = members.groupBy("group").agg(
        _block_count(when(is_outlier, col("load"))).alias("stray_blocks"),
        _block_count(when(~is_outlier, col("load"))).alias("core_blocks"),
    )
    node_hash = xxhash64("node")
    core_block = col("stray_blocks") + pmod(node_hash, "core_blocks")
    block = when(is_outlier, pmod(node_hash, "stray_blocks")).otherwise(core_block)
    paired_block_count = col("stray_blocks") + when(
        is_outlier, col("core_blocks")
    ).otherwise(0)
    assigned_members = members.join(
        settled(block_counts.filter("stray_blocks > 0")), "group"
    ).withColumns({"block": block, "partners": paired_block_count, "node": col("root")})
    tiles = _build_tile_array(
        "partners",
        lambda other: xxhash64(
            "group", least("block", other), greatest("block", other)
        ),
    )
    return settled(_tile_spanning_links(assigned_members, tiles, make_predicate))


def find_group_components(
    members: DataFrame, make_predicate: Callable[[pa.RecordBatch], PairPredicate]
) -> DataFrame:
    """Return (node, component) for each node that is similar to another node in one of its groups.

    `members` needs the long columns `group`, `node` and `centrality`, a `load` column (the fraction of a block
    the row fills), and any columns `make_predicate` reads. `make_predicate` takes a record batch and returns a
    similarity predicate over pairs of row indices. Centrality and load affect performance, never the result.
    """
    group_stats = members.groupBy("group").agg(
        _block_count(col("load")).alias("blocks"),
        F.max(struct("centrality", "node"))["node"].alias("centre"),
    )
    large_groups = settled(group_stats.filter("blocks > 1"))
    assigned_block = pmod(xxhash64("node"), coalesce("blocks", lit(1))).cast("int")
    all_tiles = _build_tile_array("blocks", lambda block: xxhash64("group", block))
    tiles = when(col("node") == col("centre"), all_tiles).otherwise(
        array(xxhash64("group", assigned_block))
    )
    links = settled(
        _tile_spanning_links(
            members.join(large_groups, "group", "left"), tiles, make_predicate
        )
    )
    if not large_groups.isEmpty():
        with_roots = members.join(large_groups, "group").join(
            links, ["group", "node"], "left"
        )
        links = links.union(
            _links_across_blocks(
                settled(with_roots.withColumn("root", coalesce("root", "node"))),
                make_predicate,
            )
        )

    components = connected_components(
        links.selectExpr("'' AS book_id", "string(node) AS a", "string(root) AS b"), 20
    )
    return settled(
        components.selectExpr("bigint(node) AS node", "bigint(component) AS component")
    )
