"""Tests for versioned folders, upserts and temporary storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from saldoverk import scratch
from saldoverk.sinks import versions
from saldoverk.sinks.append_table import AppendTable
from saldoverk.sinks.keyed_table import KeyedTable
from saldoverk.sinks.versions import VersionedFolder
from tests.support.comparing import rows_of
from tests.support.failures import stopped_before_publishing
from tests.support.files import find_unpublished_versions


def test_full_version_supersedes_earlier_versions(spark, output):
    folder = VersionedFolder(spark, output)
    with pytest.raises(FileNotFoundError):
        folder.latest()
    for label, full in [("a", True), ("b", False), ("c-d/é*", True), ("e", False)]:
        with folder.publish(label, full=full) as version:
            spark.range(version.number, version.number + 1).write.parquet(
                f"{version.draft}/rows"
            )
    assert [version.label for version in folder.current()] == ["c-d/é*", "e"]
    assert [version.label for version in folder.superseded()] == ["a", "b"]
    assert rows_of(folder.read("rows", "id long")) == [(3,), (4,)]


def test_concurrent_publish_rejects_slower_writer(spark, output):
    folder = VersionedFolder(spark, output)
    with pytest.raises(RuntimeError, match="Another run"):
        with folder.publish("slow", full=True), folder.publish("fast", full=True):
            pass
    assert folder.labels() == ["fast"] and not find_unpublished_versions(output)


def test_draft_is_deleted_on_interrupt_and_stays_unpublished_on_kill(spark, output):
    folder = VersionedFolder(spark, output)
    with pytest.raises(KeyboardInterrupt), folder.publish("interrupted") as version:
        Path(version.draft, "half").touch()
        raise KeyboardInterrupt
    assert not find_unpublished_versions(output)

    unfinished_publish = folder.publish("killed")
    draft = unfinished_publish.__enter__().draft
    with folder.publish("restarted") as version:
        pass
    assert [path.name for path in Path(output).glob("v*")] == [version.name]
    assert folder.abandoned() == [draft]


def test_appends_are_compacted_and_idempotent(spark, output):
    table = AppendTable(spark, output, "id long")
    for batch_id in range(50):
        if batch_id == 15:
            with stopped_before_publishing():
                table.append(
                    spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
                )
        assert table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert not AppendTable(spark, output, "id long").append(spark.range(49, 50), 49)
    assert [version.first for version in table.folder.current()] == [1, 17, 33, 49, 50]
    assert len(table.folder.superseded()) == 45
    assert rows_of(table.read()) == [(batch_id,) for batch_id in range(50)]


def test_finds_latest_batch_without_listing_all_markers(spark, output, monkeypatch):
    for number in range(1, 1206):
        name = f"v{number:08d}-{'part' if number % 16 else 'full'}-{number - 1}-0"
        marker = Path(output, "_published", name[1:5], name[5:7], name)
        marker.parent.mkdir(parents=True, exist_ok=True)
        marker.touch()
    listed_names, list_names = [], versions.list_names
    monkeypatch.setattr(
        versions,
        "list_names",
        lambda *args: listed_names.extend(names := list_names(*args)) or names,
    )
    folder = VersionedFolder(spark, output)
    assert folder.has_applied(1204) and not folder.has_applied(1205)
    assert [version.number for version in folder.current()] == list(range(1200, 1206))
    assert len(listed_names) < 100


def test_iteration_store_deletes_previous_iteration(spark):
    iteration_store = scratch.IterationStore()
    first_df = iteration_store.store(spark.range(3))
    second_df = iteration_store.store(first_df.filter("id > 0"))
    assert (
        not any(Path(urlparse(file).path).exists() for file in first_df.inputFiles())
        and second_df.count() == 2
    )


def test_upsert_updates_and_deletes_rows_across_compaction(spark, output):
    table = KeyedTable(
        spark,
        output,
        "key int, amount long",
        ["key"],
        keep="amount <> 0",
        compact_after=2,
    )
    expected = {}
    for step, changes in enumerate(
        [{1: 5, 2: 6, 3: 7}, {1: 0}, {2: 8, 3: 0}, {1: 9}, {}]
    ):
        assert table.upsert(
            spark.createDataFrame(list(changes.items()), "key int, amount long"),
            f"step{step}",
        )
        expected |= changes
        assert rows_of(table.read()) == [row for row in expected.items() if row[1]]
    assert not table.upsert(
        spark.createDataFrame([(1, 1)], "key int, amount long"), "step0"
    )
    assert len(table.folder.current()) == 1


def test_scratch_data_is_written_under_checkpoint_dir(spark):
    df = scratch.materialize(spark.range(3))
    checkpoint_dir = urlparse(spark.sparkContext.getCheckpointDir()).path
    assert all(
        urlparse(file).path.startswith(checkpoint_dir) for file in df.inputFiles()
    )
    with scratch.short_lived_folder(spark, "test") as folder:
        assert Path(urlparse(folder).path).is_dir()
    assert not Path(urlparse(folder).path).exists()
    assert df.count() == 3


def test_temp_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.create_temp_folder(
            SimpleNamespace(sparkContext=context, conf={}), "test"
        )
