"""Spark session configuration, tuning defaults and concurrent execution of independent actions."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Performance tuning only; these settings do not affect results.
RUNTIME_DEFAULTS = {
    # Data can be heavily skewed toward one book, account or transaction. Split skewed join partitions
    # even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Most aggregations here group by GUIDs, which nearly always miss the small first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Reports share their initial stages. Omitting the stage ID from class names lets them reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}

STREAM_DEFAULTS = {
    # Duplicates can arrive at any time, so streams retain state for every key. That state must be off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site per column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession configured for the jobs. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("saldoverk").config(
        map={**STARTUP_SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in _filter_unset_defaults(spark, _get_local_defaults(spark)).items():
        spark.conf.set(key, value)
    return apply_defaults(spark)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the defaults that apply only in local mode: one shuffle partition per core."""
    return (
        {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def _filter_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply tuning defaults to a running session without overriding explicitly set values."""
    defaults = {
        **RUNTIME_DEFAULTS,
        # Exports have one folder per book, so list them with one task per core instead of one per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_task_count(spark)
        ),
    }
    for key, value in _filter_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)
    return spark


def get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return streaming defaults for config keys that are not already set on the session."""
    # A stream permanently keeps one state store per shuffle partition; Spark's default of 200 overloads one machine.
    return _filter_unset_defaults(spark, STREAM_DEFAULTS | _get_local_defaults(spark))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for work whose cost does not scale with data size, such as opening many files."""
    return max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )


def get_target_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    size = (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) or "64m"
    )
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return max(1, int(number) * 1024 ** "bkmgtp".index(unit or "b"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Wait for all actions to finish, then return their results in order or raise the first failure.
    """
    actions = list(actions)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
