"""Archive postings from closed years so that statements do not need to scan the full history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from saldoverk.frames import union_all
from saldoverk.functions.guids import pack_guids, unpack_guids
from saldoverk.operators.carrying import (
    book_cutoffs,
    carry_forward_rows,
    carry_forward_date,
    is_carried_forward,
    is_closed,
)
from saldoverk.scratch import compressed_writer, materialize
from saldoverk.session import run_concurrently
from saldoverk.sinks.versions import VersionedFolder

_POSTING_KEY = ["split_guid", "book_id"]


class PostingArchive:
    """A live table and an archive that together store every posting exactly once.

    Each version contains a full snapshot of the live table and the newly archived postings. Both are
    published atomically, so an interrupted run changes neither.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.folder = VersionedFolder(spark, root)

    def live(self) -> DataFrame:
        """Read the postings on or after each book's cutoff, plus carry-forward rows that sum the earlier ones.

        Carry-forward rows have a null `split_guid`. `source_count` is the number of postings a row represents.
        """
        return self.folder.spark.read.parquet(f"{self.folder.latest().path}/live")

    def archived(self) -> DataFrame:
        """Read the postings before each book's cutoff, with all their columns."""
        return self.folder.read("archive", self.live().drop("source_count").schema)

    def update(self, postings: DataFrame, periods: DataFrame) -> bool:
        """Ingest postings not yet in either table, and archive all postings dated before their book's periods.

        Requires the `lot_guid` detail column. Returns False without making changes if there are no new postings
        and no cutoff has moved. As periods advance, existing carry-forward rows are rolled into the new ones.
        Raises ValueError if periods overlap archived dates, since the live table cannot provide their figures.
        """
        new_postings = unpack_guids(materialize(pack_guids(self._unseen(postings))))
        new_rows = new_postings.withColumn("source_count", lit(1).cast("bigint"))
        existing_dfs = [self.live()] if self.folder.current() else []
        combined = union_all([*existing_dfs, new_rows]).join(
            materialize(book_cutoffs(periods)), "book_id", "left"
        )
        if existing_dfs:
            if conflict := combined.filter(
                is_carried_forward() & (col("post_date") >= col("cut"))
            ).first():
                raise ValueError(
                    f"Book {conflict.book_id!r} is archived through {conflict.post_date}"
                )
            pending_rollup = combined.filter(
                is_closed()
                & ~(is_carried_forward() & (col("post_date") == carry_forward_date()))
            )
            if new_rows.isEmpty() and pending_rollup.isEmpty():
                return False

        tables = {
            "live": union_all(
                [
                    combined.filter(~is_closed()).drop("cut"),
                    carry_forward_rows(combined),
                ]
            ),
            "archive": combined.filter(is_closed() & ~is_carried_forward()).drop(
                "cut", "source_count"
            ),
        }
        with self.folder.publish("archive") as version:
            write_tasks = [
                partial(compressed_writer(table).parquet, f"{version.draft}/{name}")
                for name, table in tables.items()
            ]
            run_concurrently(self.folder.spark, write_tasks)
        return True

    def _unseen(self, postings: DataFrame) -> DataFrame:
        if not self.folder.current():
            return postings
        existing_keys = union_all(
            table.select(_POSTING_KEY)
            for table in (self.live().filter(~is_carried_forward()), self.archived())
        )
        return postings.join(existing_keys, _POSTING_KEY, "left_anti")
