"""Ingestion of books saved and uploaded as SQLite files. Each file is a full snapshot of one book."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from saldoverk.scratch import write_table
from saldoverk.sources import sqlite_book
from saldoverk.sources.books import Books
from saldoverk.sources.schemas import (
    BOOK_TABLE_SCHEMAS,
    SQLITE_LAYOUT,
    UNION_SCHEMA,
    TABLE_SCHEMAS,
)

SAVE_COLUMNS = ["book_id", "file_id", "saved_at"]

UNPACKED_SCHEMA = StructType(
    [
        *UNION_SCHEMA,
        TABLE_SCHEMAS["files"]["file_id"],
        TABLE_SCHEMAS["files"]["saved_at"],
        StructField("reason", StringType()),
    ]
)


def recency_sort_key() -> Column:
    """Return the sort key for a book's saves: save time, with arrival order as the tiebreaker."""
    return struct("saved_at", "file_id")


class Saves:
    """Unpacked uploads: the six book tables with a `file_id` on every row, plus each file's validation status."""

    def __init__(self, unpacked: DataFrame):
        self._rows = unpacked

    @classmethod
    def unpack(cls, files: DataFrame, folder: str) -> Saves:
        """Read every upload once, in parallel, and write each table to `<folder>/table_name=<table>`.

        A file is readable if it is an intact database whose six tables have all required columns, correctly
        typed values and unique GUIDs. Any other file is quarantined and all of its rows are dropped.
        """
        unpack_fn = partial(
            sqlite_book.unpack_uploads,
            layout=SQLITE_LAYOUT,
            schema=to_arrow_schema(UNPACKED_SCHEMA),
        )
        unpacked = files.select(*SAVE_COLUMNS, "content").mapInArrow(
            unpack_fn, UNPACKED_SCHEMA
        )
        return cls(write_table(unpacked, folder, partition_by=["table_name"]))

    @property
    def readable(self) -> DataFrame:
        return self._rows.where("table_name = 'files'").select(SAVE_COLUMNS)

    @property
    def quarantined(self) -> DataFrame:
        """The unreadable uploads, each with its rejection `reason`."""
        return self._rows.where("table_name = 'quarantine'").select(
            *SAVE_COLUMNS, "reason"
        )

    def newest(self) -> DataFrame:
        """Return the latest readable save for each book."""
        latest_saves = self.readable.groupBy("book_id").agg(
            F.max(recency_sort_key()).alias("save")
        )
        return latest_saves.select("book_id", "save.file_id", "save.saved_at")

    def rows_of(self, saves: DataFrame) -> DataFrame:
        """Return the rows of the given saves, with the `schemas.UNION_SCHEMA` columns plus `file_id`."""
        book_rows = self._rows.where(col("table_name").isin(*BOOK_TABLE_SCHEMAS))
        return book_rows.join(saves, "file_id", "left_semi").select(
            *UNION_SCHEMA.names, "file_id"
        )

    def books(self, saves: DataFrame) -> Books:
        """Return the books contained in the given saves. Requires at most one save per book."""
        return Books.from_stacked(self.rows_of(saves).drop("file_id"))

    def summary(self) -> DataFrame:
        """Return each upload's `readable` flag and, for readable uploads, control totals of the stored rows."""
        metrics = {
            f"{table.removesuffix('s')}_rows": f"count_if(table_name = '{table}')"
            for table in BOOK_TABLE_SCHEMAS
        }
        metrics["debit_num"] = "try_sum(greatest(value_num, 0))"
        metrics["description_chars"] = "sum(coalesce(length(description), 0))"
        is_readable = "bool_or(table_name = 'files')"
        return self._rows.groupBy("file_id", "book_id").agg(
            expr(f"{is_readable} AS readable"),
            *(
                expr(f"if({is_readable}, {agg_expr}, NULL) AS {name}")
                for name, agg_expr in metrics.items()
            ),
        )
