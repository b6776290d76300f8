"""Incrementally refresh a folder of SIE documents, rewriting only those that changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from saldoverk.frames import union_all
from saldoverk.functions.fingerprints import fingerprint
from saldoverk.jobs.closing import DEFAULT_OPTIONS, Closing, ExportOptions
from saldoverk.scratch import materialize
from saldoverk.sinks.sie_files import (
    in_pieces,
    numbered,
    read_documents,
    without_books,
    write_pieces,
)
from saldoverk.sinks.versions import VersionedFolder
from saldoverk.sources.books import Books

_MANIFEST_SCHEMA = (
    "book_id string, line_count bigint, fingerprint string, folder string"
)


class DocumentFolder:
    """Versioned SIE output. Each refresh publishes the changed documents and a manifest of all document locations."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def record(self) -> DataFrame:
        """Read the manifest: each exported book's `line_count`, `fingerprint` and `folder` relative to the root."""
        return self.folder.read_latest("record", _MANIFEST_SCHEMA)

    def documents(self) -> DataFrame:
        """Read every book's current document as (book_id, line_no, line) rows."""
        # Collects only one folder name per refresh that still has a current document.
        active_folders = [
            row.folder for row in self.record().select("folder").distinct().collect()
        ]
        document_dfs = [
            read_documents(self.spark, f"{self.folder.root}/{folder}").withColumn(
                "folder", lit(folder)
            )
            for folder in active_folders or [f"{self.folder.latest().name}/sie"]
        ]
        current_lines = union_all(document_dfs).join(
            self.record(), ["book_id", "folder"], "left_semi"
        )
        return current_lines.drop("folder")

    def seed(self, books: Books, options: ExportOptions = DEFAULT_OPTIONS) -> None:
        """Run the initial export. Does nothing if the folder already has a published version."""
        if not self.folder.current():
            self.refresh(books, options=options)

    def refresh(
        self,
        books: Books,
        only: DataFrame | None = None,
        options: ExportOptions = DEFAULT_OPTIONS,
    ) -> DataFrame:
        """Sync the folder with `books`. The first refresh exports all of them.

        `only` limits rendering to the books that may have changed. Books that no longer have a header
        or a year 0 are removed. Returns one row per book now in the folder, with a `rewritten` flag
        and the `lines_before` and `lines_after` counts.
        """
        old_manifest = self.record()
        closing = Closing.of(books if only is None else books.only(only), options)
        chunks = in_pieces(closing.document_lines())
        fingerprints = (
            numbered(chunks)
            .groupBy("book_id")
            .agg(
                count("*").alias("line_count"),
                fingerprint("line_no", "line").alias("fingerprint"),
            )
        )
        # Unchanged documents match the manifest and keep their folder. New or changed ones get a null folder.
        refreshed_entries = materialize(
            fingerprints.join(
                old_manifest, ["book_id", "line_count", "fingerprint"], "left"
            )
        )
        skipped_entries = (
            old_manifest.limit(0)
            if only is None
            else old_manifest.join(only, "book_id", "left_anti")
        )
        with self.folder.publish("refresh") as version:
            unchanged_ids = refreshed_entries.filter("folder IS NOT NULL").select(
                "book_id"
            )
            write_pieces(without_books(chunks, unchanged_ids), f"{version.draft}/sie")
            new_manifest = refreshed_entries.fillna(
                {"folder": f"{version.name}/sie"}
            ).unionByName(skipped_entries)
            new_manifest.write.parquet(f"{version.draft}/record")
        return (
            self.record()
            .join(
                old_manifest.selectExpr(
                    "book_id", "line_count AS lines_before", "folder AS old_folder"
                ),
                "book_id",
                "left",
            )
            .selectExpr(
                "book_id",
                "NOT folder <=> old_folder AS rewritten",
                "lines_before",
                "line_count AS lines_after",
            )
        )
