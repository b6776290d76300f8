"""A table that stores each book's rows from a single saved file and replaces them one whole book at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from saldoverk.scratch import compressed_writer
from saldoverk.sinks.versions import VersionLabel, VersionedFolder
from saldoverk.sources.saves import SAVE_COLUMNS, recency_sort_key
from saldoverk.sources.schemas import TABLE_SCHEMAS

_SOURCES_SCHEMA = StructType([TABLE_SCHEMAS["files"][name] for name in SAVE_COLUMNS])


class SaveTable:
    """Rows tagged with `book_id` and `file_id`, plus metadata that tracks each book's current source file.

    Replacing a book appends its new rows and updates the metadata in one version. Readers filter to the
    current source file, so they never see a mix of two saves, and other books are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: tuple[str, ...] = (),
        compact_after: int = 16,
    ):
        self.folder = VersionedFolder(spark, root)
        self._schema = schema
        self._partition_by = partition_by
        self._compact_after = compact_after

    def sources(self) -> DataFrame:
        """Return each book's current save. Books that are not listed still have the rows written by `reset`."""
        return self.folder.read_latest("sources", _SOURCES_SCHEMA)

    def read(self) -> DataFrame:
        current_saves = self.sources().selectExpr("book_id", "file_id AS reflected_id")
        df = self.folder.read(
            "rows", self._schema, partitioned=bool(self._partition_by)
        )
        return (
            df.join(current_saves, "book_id", "left")
            .filter("file_id <=> reflected_id")
            .drop("reflected_id")
        )

    def newer(self, saves: DataFrame) -> DataFrame:
        """Filter `saves` (one per book) to those newer than the book's current save."""
        current_saves = self.sources().select(
            "book_id", recency_sort_key().alias("reflected")
        )
        is_newer = isnull("reflected") | (recency_sort_key() > col("reflected"))
        return (
            saves.join(current_saves, "book_id", "left")
            .filter(is_newer)
            .select(SAVE_COLUMNS)
        )

    def reset(self, df: DataFrame, label: VersionLabel) -> None:
        """Overwrite the table with rows that have no source file."""
        self._write(
            df.withColumn("file_id", lit(None).cast("bigint")),
            self.sources().limit(0),
            label,
            full=True,
        )

    def replace(self, saves: DataFrame, df: DataFrame, label: VersionLabel) -> None:
        """Replace each book in `saves` with that save's rows from `df`. A save may have no rows."""
        unchanged_sources = self.sources().join(saves, "book_id", "left_anti")
        self._write(df, unchanged_sources.unionByName(saves), label, full=False)
        if len(self.folder.current()) > self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a full snapshot so that readers no longer scan superseded rows."""
        # Reuse the label, since the latest version must still identify the last applied update.
        self._write(self.read(), self.sources(), self.folder.latest().label, full=True)

    def _write(
        self, df: DataFrame, sources: DataFrame, label: VersionLabel, *, full: bool
    ) -> None:
        with self.folder.publish(label, full=full) as version:
            compressed_writer(df).partitionBy(*self._partition_by).parquet(
                f"{version.draft}/rows"
            )
            sources.write.parquet(f"{version.draft}/sources")
