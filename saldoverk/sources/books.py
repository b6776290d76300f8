"""A container for the tables of multiple companies' books, used as the input to jobs and operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from saldoverk.frames import union_all
from saldoverk.functions.guids import SPLIT_REFERENCES, pack_guids, unpack_guids
from saldoverk.session import apply_defaults
from saldoverk.sources.schemas import (
    BOOK_TABLE_SCHEMAS,
    UNION_SCHEMA,
    TABLE_SCHEMAS,
    TABLES_WITH_DUPLICATES,
)

# GUID columns that are shuffled with or joined to splits. An invoice's own GUID is ranked, so it stays a string.
_PACKED_GUID_COLUMNS = {
    "transactions": ("guid",),
    "splits": ("guid", *SPLIT_REFERENCES),
    "accounts": ("guid", "parent_guid"),
    "invoices": ("post_txn", "post_lot"),
}


class Books:
    """A collection of books keyed by `book_id`. Tables are loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Books:
        """Create books from DataFrames with the columns defined in `schemas.TABLE_SCHEMAS`."""

        def load_table(name: str) -> DataFrame:
            if name not in tables:
                raise ValueError(f"These books have no {name} table")
            return tables[name]

        return cls(load_table)

    @classmethod
    def from_stacked(cls, df: DataFrame) -> Books:
        """Split a `schemas.UNION_SCHEMA` DataFrame into the six book tables, preserving extra columns."""
        extra_columns = [name for name in df.columns if name not in UNION_SCHEMA.names]
        return cls.of(
            **{
                name: df.filter(col("table_name") == name).select(
                    *schema.names, *extra_columns
                )
                for name, schema in BOOK_TABLE_SCHEMAS.items()
            }
        )

    @property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @property
    def splits(self) -> DataFrame:
        return self.table("splits")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def vendors(self) -> DataFrame:
        return self.table("vendors")

    @property
    def periods(self) -> DataFrame:
        """The fiscal years to report: `year_code` 0 is the current year, -1 the previous year, and so on."""
        return self.table("periods")

    @property
    def headers(self) -> DataFrame:
        """The manually edited header of each book's SIE document."""
        return self.table("headers")

    @property
    def files(self) -> DataFrame:
        """Uploaded files, each a full snapshot of a book as saved by its owner."""
        return self.table("files")

    def require(self, *names: str) -> None:
        """Resolve tables eagerly so that a missing table fails the job before it writes any output."""
        for name in names:
            self.table(name)

    def without_copies(self, name: str) -> DataFrame:
        """Return the named table, deduplicated."""
        if name not in TABLES_WITH_DUPLICATES:
            return self.table(name)
        return unpack_guids(
            self.packed().table(name).distinct(), _PACKED_GUID_COLUMNS[name]
        )

    def packed(self) -> Books:
        """Return the books with packed GUIDs to reduce shuffle size. Derived postings need `guids.unpack_guids`."""
        return Books(
            lambda name: pack_guids(
                self.table(name), _PACKED_GUID_COLUMNS.get(name, ())
            )
        )

    def stacked(self) -> DataFrame:
        """Union the six deduplicated book tables into one `schemas.UNION_SCHEMA` DataFrame."""
        tables = [
            self.without_copies(name).withColumn("table_name", lit(name))
            for name in BOOK_TABLE_SCHEMAS
        ]
        return union_all(tables).select(UNION_SCHEMA.names)

    def replace(self, **tables: DataFrame) -> Books:
        """Return a copy with the given tables added or replaced."""
        return Books(lambda name: tables[name] if name in tables else self.table(name))

    def only(self, book_ids: DataFrame | Iterable[str]) -> Books:
        """Filter to the given books, passed as a DataFrame with one row per `book_id` or an iterable of IDs."""
        if isinstance(book_ids, DataFrame):
            return Books(
                lambda name: self.table(name).join(book_ids, "book_id", "left_semi")
            )
        book_filter = col("book_id").isin(list(book_ids))
        return Books(lambda name: self.table(name).filter(book_filter))

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run a Spark SQL statement, binding `:name` markers to `parameters`.

        The six book tables are deduplicated and registered as temporary views under their own names,
        with raw values. Join keys must include `book_id` as well as the GUID.
        """
        for name in BOOK_TABLE_SCHEMAS:
            self.without_copies(name).createOrReplaceTempView(name)
        return self.splits.sparkSession.sql(statement, args=parameters)


def landed_path(folder: str, table: str) -> str:
    return f"{folder}/book_{table}.parquet"


def read_books(spark: SparkSession, folder: str) -> Books:
    """Read books from `<folder>/book_<table>.parquet`. Accessing a missing table raises an error.

    Also applies the tuning defaults from `session.apply_defaults` to the session.
    """
    apply_defaults(spark)
    return Books(
        lambda name: spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            landed_path(folder, name)
        )
    )
