"""Ingest saved book files: archive every upload and merge the latest snapshots into the stored books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from saldoverk.jobs.notices import UNREADABLE_FILE, log_row_warnings
from saldoverk.scratch import materialize
from saldoverk.sinks.save_table import SaveTable
from saldoverk.sinks.versions import VersionedFolder
from saldoverk.sources.books import Books
from saldoverk.sources.saves import UNPACKED_SCHEMA, Saves
from saldoverk.sources.schemas import UNION_SCHEMA, TABLE_SCHEMAS


class SaveArchive:
    """Archive of all uploads, unpacked into six tables. Unreadable files are quarantined."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = VersionedFolder(spark, root)

    def saves(self) -> Saves:
        return Saves(self.folder.read("tables", UNPACKED_SCHEMA, partitioned=True))

    def ingest(self, files: DataFrame) -> Saves:
        """Append uploads with a new `file_id` and return the full archive."""
        existing_saves = self.saves()
        ingested_ids = existing_saves.readable.select("file_id").union(
            existing_saves.quarantined.select("file_id")
        )
        with self.folder.publish("ingest") as version:
            new_saves = Saves.unpack(
                files.join(ingested_ids, "file_id", "left_anti"),
                f"{version.draft}/tables",
            )
            log_row_warnings(
                new_saves.quarantined,
                f"{version.path}/tables/table_name=quarantine",
                UNREADABLE_FILE,
            )
        return self.saves()


class BookStore:
    """The six book tables, kept in sync with each company's latest readable snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType([*UNION_SCHEMA, TABLE_SCHEMAS["files"]["file_id"]])
        self.table = SaveTable(spark, root, schema, partition_by=("table_name",))

    def books(self) -> Books:
        """Read the current tables. Each row has its source `file_id`, or null if it came from a landed table."""
        return Books.from_stacked(self.table.read())

    def seed(self, landed_books: Books) -> None:
        """Initialize the store from a copy of the landed tables. Does nothing if it is already initialized."""
        if not self.table.folder.current():
            self.table.reset(landed_books.stacked(), "landed")

    def merge(self, saves: Saves) -> DataFrame:
        """Update every book to its latest readable snapshot and return the snapshots that were merged.

        Each file is a full snapshot, so replacing the book's rows covers inserts, updates and deletes.
        All six tables are updated atomically. Older and unreadable files are ignored.
        """
        newer_saves = materialize(self.table.newer(saves.newest()))
        if not newer_saves.isEmpty():
            self.table.replace(newer_saves, saves.rows_of(newer_saves), "merge")
        return newer_saves
