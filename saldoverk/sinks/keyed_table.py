"""A Parquet table with idempotent upserts whose write cost is proportional to the size of the update."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from saldoverk.sinks.versions import VersionLabel, VersionedFolder


class KeyedTable:
    """A merge-on-read table that exposes the most recently upserted row for each key.

    To delete a key, upsert a tombstone: a row for which the SQL predicate `keep` is false. The table is
    compacted every `compact_after` upserts to limit the number of versions readers have to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        keep: str = "true",
        compact_after: int = 16,
    ):
        self.folder = VersionedFolder(spark, root)
        self._schema = StructType.fromDDL(f"{schema}, _version int")
        self._keys = list(keys)
        self._keep = keep
        self._compact_after = compact_after

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the given keys."""
        history = self._history()
        if keys is not None:
            history = history.join(keys, self._keys, "left_semi")
        return self._latest(history).drop("_version")

    def has_applied(self, label: VersionLabel) -> bool:
        return self.folder.has_applied(label)

    def upsert(self, df: DataFrame, label: VersionLabel) -> bool:
        """Upsert rows with unique keys. Skip the write and return False if `label` was already applied."""
        if self.has_applied(label):
            return False
        should_compact = len(self.folder.current()) >= self._compact_after
        with self.folder.publish(label, full=should_compact) as version:
            changes = df.withColumn("_version", lit(version.number)).to(self._schema)
            if should_compact:
                changes = self._latest(self._history().unionByName(changes))
            changes.write.parquet(f"{version.draft}/rows")
        return True

    def add(self, increments: DataFrame, label: VersionLabel) -> bool:
        """Add `increments` to the stored totals per key and upsert the result. Reads `increments` twice."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self._keys
        ]
        return self.upsert(
            self.read(keys=increments)
            .unionByName(increments)
            .groupBy(*self._keys)
            .agg(*sum_exprs),
            label,
        )

    def _history(self) -> DataFrame:
        return self.folder.read("rows", self._schema)

    def _latest(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            max_by(name, "_version").alias(name)
            for name in self._schema.names
            if name not in self._keys
        ]
        return (
            df.groupBy(*self._keys)
            .agg(*agg_exprs)
            .filter(self._keep)
            .select(self._schema.names)
        )
