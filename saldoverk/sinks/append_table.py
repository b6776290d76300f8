"""An append-only Parquet table that uses compaction to keep its folder count low."""

from pyspark.sql import DataFrame, SparkSession

from saldoverk.scratch import compressed_writer
from saldoverk.sinks.versions import VersionLabel, Version, VersionedFolder


class AppendTable:
    """An append-only table with tiered compaction: `fan_in` versions with equal append counts merge into one.

    After n appends, there is one tier per digit of n in base `fan_in`. Readers open fewer than `fan_in`
    folders per tier, and each row is written at most once per tier.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, fan_in: int = 4):
        self.folder = VersionedFolder(spark, root)
        self._schema = schema
        self._fan_in = fan_in

    def read(self) -> DataFrame:
        return self.folder.read("rows", self._schema)

    def append(self, df: DataFrame, label: VersionLabel) -> bool:
        """Append rows idempotently. Return False without writing if `label` has already been applied."""
        if self.folder.has_applied(label):
            return False
        if to_compact := self._carried():
            df = self.folder.read_versions(
                to_compact, "rows", self._schema
            ).unionByName(df)
        with self.folder.publish(label, replacing=to_compact) as version:
            compressed_writer(df).parquet(f"{version.draft}/rows")
        return True

    def _carried(self) -> list[Version]:
        """Return the trailing versions to compact: those in tiers that the next append would fill."""
        versions, to_compact, append_count = self.folder.current(), [], 1
        while (
            len(tier := [v for v in versions if v.number - v.first + 1 == append_count])
            >= self._fan_in - 1
        ):
            to_compact, append_count = (
                versions[versions.index(tier[0]) :],
                append_count * self._fan_in,
            )
        return to_compact
