"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from saldoverk.filesystem import get_fs_and_path
from saldoverk.session import is_local


def _register_exit_cleanup(spark: SparkSession, new: str) -> str:
    fs, path = get_fs_and_path(spark, new)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return new


def _get_app_folder(spark: SparkSession) -> str:
    """The application's own folder under `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir
            or _register_exit_cleanup(spark, tempfile.mkdtemp(prefix="saldoverk-"))
        )
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    return _register_exit_cleanup(
        spark, f"{_get_app_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


def _remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by `create_temp_folder` in this run."""
    fs, path = get_fs_and_path(spark, folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


@contextmanager
def short_lived_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder and delete it on context exit, so streams do not accumulate scratch data."""
    folder = create_temp_folder(spark, purpose)
    try:
        yield folder
    finally:
        _remove_temp_folder(spark, folder)


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a zstd writer for posting tables. They are mostly hex GUIDs, which zstd halves and Snappy cannot compress."""
    return rows.write.option("compression", "zstd")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    (compressed_writer(rows) if compact else rows.write).partitionBy(
        *partition_by
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Materialize rows as a temporary table, enabling column pruning and accurate planner size estimates.

    Also useful for aggregates that are joined back on their grouping keys. Spark splits skewed
    partitions in a join between two tables, but not in a join that reads directly from an aggregate.
    Use `compact` for tables with one row per posting; see `compressed_writer`.
    """
    return write_table(
        rows,
        f"{create_temp_folder(rows.sparkSession, 'table')}/rows",
        partition_by,
        compact,
    )


class IterationStore:
    """Persists iteration state. Each iteration's output is deleted once the next is written; the last is retained."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, create_temp_folder(
            rows.sparkSession, "pass"
        )
        stored_df = write_table(rows, f"{self._folder}/rows")
        if previous_folder:
            _remove_temp_folder(rows.sparkSession, previous_folder)
        return stored_df


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. This is cheaper than writing a table when all columns are read."""
    _get_app_folder(rows.sparkSession)
    return rows.checkpoint()
