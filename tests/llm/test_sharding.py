"""Test shard balance, contiguous positions, and minimal data movement during rebalancing."""

import re
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from saldoverk.llm.queries import shard_assignment
from saldoverk.llm.sharding import assign_shards, read_slot_map, rebalance, write_shards
from tests.llm.support import (
    EDGE_CASE_DOCS,
    Doc,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    create_docs_df,
    sort_rows,
    make_docs,
    generate_prose,
    load_shared_table,
)
from tests.support.comparing import data_folder, rows_of


def compute_shard_sizes(rows: list[tuple[int, int, int]]) -> list[int]:
    """Sum sizes per shard from (shard, position, size) rows, asserting that positions are contiguous from zero."""
    positions_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, position, size in sorted(rows):
        positions_by_shard[shard].append(position)
        sizes[shard] += size
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return list(sizes.values())


def test_resharding_updates_slot_map_with_minimal_data_movement(spark, output):
    docs_df = create_docs_df(
        spark,
        make_docs(
            [generate_prose(seed, seed % 50) for seed in range(2000)]
            + ["a copy"] * 1000
        ),
    )

    def collect_assignments(n_shards: int) -> list[tuple]:
        return rows_of(
            assign_shards(docs_df, output, n_shards),
            "doc_id",
            "map_version",
            "shard",
            "position",
            "size",
        )

    initial = collect_assignments(4)
    rerun = collect_assignments(4)
    scaled_up = collect_assignments(5)
    scaled_down = collect_assignments(3)
    assert initial == rerun and [
        rows[0][1] for rows in (initial, scaled_up, scaled_down)
    ] == [1, 2, 3]
    for rows, n_shards in [(initial, 4), (scaled_up, 5), (scaled_down, 3)]:
        sizes = compute_shard_sizes([row[2:] for row in rows])
        assert (
            len(sizes) == n_shards
            and max(sizes) - min(sizes) <= 0.01 * sum(sizes) / n_shards
        )
    assert {new[2] for old, new in zip(initial, scaled_up) if old[2] != new[2]} == {4}
    assert {old[2] for old, new in zip(scaled_up, scaled_down) if old[2] != new[2]} == {
        3,
        4,
    }
    assert set(read_slot_map(spark, output).owners) == {0, 1, 2}
    with pytest.raises(ValueError, match="4096 slots"):
        assign_shards(docs_df, output, 3, n_slots=64)


def test_rebalance_isolates_oversized_slot():
    assert rebalance(
        [0, 0, 0, 1, 2, 2], [100, 3, 3, 1, 1, 0], n_shards=3, tolerance=0
    ) == (0, 1, 2, 1, 2, 2)


def test_assigns_shard_and_position_to_edge_case_rows(spark, output):
    assert assign_shards(create_docs_df(spark, []), output, 3).isEmpty()
    assigned_df = assign_shards(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS)), output, 3
    )
    expected = [
        (doc.doc_id, len((doc.text or "").encode()) + 1) for doc in EDGE_CASE_DOCS
    ]
    assert rows_of(assigned_df, "doc_id", "size") == sort_rows(expected)
    assert (
        len(compute_shard_sizes(rows_of(assigned_df, "shard", "position", "size"))) == 3
    )
    assert_conflicting_columns_preserved(
        assigned_df, "size", "virtual_slot", "shard", "position"
    )


def test_rows_with_null_ids_are_evenly_distributed_and_written_in_order(
    spark, tmp_path
):
    docs_df = create_docs_df(
        spark, [Doc(None, generate_prose(seed, 9)) for seed in range(200)]
    )
    write_shards(
        assign_shards(docs_df, str(tmp_path / "map"), 2), str(tmp_path / "shards")
    )
    for shard in (0, 1):
        part_files = sorted(Path(tmp_path).glob(f"shards/v*/rows/shard={shard}/part-*"))
        positions = [
            position
            for path in part_files
            for position in pq.read_table(path)["position"].to_pylist()
        ]
        assert positions == list(range(len(positions))) and 90 < len(positions) < 110


def test_query_balances_sixteen_shards_without_python_udfs(spark, capsys):
    result_df = shard_assignment(spark, data_folder("sf0.01"))
    texts = {doc["doc_id"]: doc["text"].encode() for doc in load_shared_table("sf0.01")}
    assert rows_of(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sorted(
        (doc_id, len(text) + 1, crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    sizes = compute_shard_sizes(rows_of(result_df, "shard", "slot", "size"))
    assert len(sizes) == 16 and max(sizes) <= 1.01 * min(sizes)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD|Join", capsys.readouterr().out)
