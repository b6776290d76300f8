"""Streaming year-end figures computed from each company's latest readable save."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from saldoverk.functions.money import MONEY_SUM
from saldoverk.operators.periods import filter_current_figure_postings
from saldoverk.operators.postings import reported_postings
from saldoverk.scratch import short_lived_folder, write_table
from saldoverk.sinks.append_table import AppendTable
from saldoverk.sinks.save_table import SaveTable
from saldoverk.sources.saves import Saves
from saldoverk.streaming.live_report import StreamingReport


class StreamingSavedFigures(StreamingReport):
    """The year 0 closing balance or result (`value`) per book and account code, with its source `file_id`.

    A newer save atomically replaces all of a book's figures. Older or unreadable saves leave them unchanged.
    """

    @cached_property
    def _table(self) -> SaveTable:
        schema = f"book_id string, code int, file_id bigint, value {MONEY_SUM}, posting_count bigint"
        return SaveTable(self.spark, f"{self.root}/table", schema)

    @cached_property
    def _quarantine(self) -> AppendTable:
        schema = "book_id string, file_id bigint, saved_at timestamp, reason string"
        return AppendTable(self.spark, f"{self.root}/quarantine", schema)

    def follow(self, files: DataFrame, periods: DataFrame) -> StreamingQuery:
        """Ingest a stream of uploads."""

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_folder(self.spark, "batch") as temp_folder:
                saves = Saves.unpack(batch_df, f"{temp_folder}/saves")
                self._quarantine.append(saves.quarantined, batch_id)
                newer_saves = write_table(
                    self._table.newer(saves.newest()), f"{temp_folder}/newer"
                )
                figures = (
                    filter_current_figure_postings(
                        reported_postings(
                            saves.books(newer_saves).replace(periods=periods)
                        )
                    )
                    .groupBy("book_id", "code")
                    .agg(
                        F.sum("value").alias("value"), count("*").alias("posting_count")
                    )
                )
                self._table.replace(
                    newer_saves,
                    figures.join(newer_saves.drop("saved_at"), "book_id"),
                    batch_id,
                )

        return self._once_per_batch(files, self._table.folder, ingest_batch)

    def read(self) -> DataFrame:
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Return all unreadable uploads received so far, each with its rejection `reason`."""
        return self._quarantine.read()
