"""Builders for small test books. All companies, names and amounts in the tests are fictional."""

import sqlite3
from collections import defaultdict
from contextlib import closing
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from saldoverk.sources.books import landed_path
from saldoverk.sources.schemas import SQLITE_LAYOUT, TABLE_SCHEMAS

# Rows keyed by table name. Columns omitted from a row are null.
Tables = dict[str, list[dict]]


def write_rows(table: str, rows: list[dict], path: str | Path) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(tables: Tables, folder: Path) -> str:
    for table in TABLE_SCHEMAS:
        write_rows(table, tables.get(table, []), landed_path(str(folder), table))
    return str(folder)


def load_tables(folder: str) -> Tables:
    return {
        table: pq.read_table(landed_path(folder, table)).to_pylist()
        for table in TABLE_SCHEMAS
    }


def merged(*datasets: Tables) -> Tables:
    return {
        table: [row for dataset in datasets for row in dataset.get(table, [])]
        for table in TABLE_SCHEMAS
    }


def build_sqlite_file(tables: Tables, *post_load_sql: str) -> bytes:
    """Load a book's six tables into SQLite, run any `post_load_sql` statements and return the serialized database."""
    with closing(sqlite3.connect(":memory:")) as connection:
        for table, columns in SQLITE_LAYOUT.items():
            connection.execute(
                f"CREATE TABLE {table} (unused, {', '.join(map(' '.join, columns.items()))})"
            )
            values = [
                [row.get(name) for name in columns] for row in tables.get(table, [])
            ]
            connection.executemany(
                f"INSERT INTO {table} VALUES (0{', ?' * len(columns)})", values
            )
        for statement in post_load_sql:
            connection.execute(statement)
        connection.commit()
        return connection.serialize()


def make_upload(file_id: int, book_id: str, day: int, content: bytes | None) -> dict:
    """Build a row for the files table, with `saved_at` set to the given day of May 2025."""
    return {
        "file_id": file_id,
        "book_id": book_id,
        "saved_at": datetime(2025, 5, day, tzinfo=UTC),
        "content": content,
    }


class Book(defaultdict):
    """Builder for one book's `Tables`. By default it has a header and periods for calendar years 2024 and 2023."""

    def __init__(
        self,
        book_id: str = "ab",
        header: str | None = "#FLAGGA 0\n",
        years: tuple[int, ...] = (2024, 2023),
    ):
        super().__init__(list)
        self.book_id = book_id
        if header is not None:
            self.add("headers", content=header)
        for offset, year in enumerate(years):
            self.add(
                "periods",
                year_code=-offset,
                start_date=date(year, 1, 1),
                end_date=date(year, 12, 31),
            )

    def add(self, table: str, **columns: object) -> dict:
        row = {"book_id": self.book_id, **columns}
        self[table].append(row)
        return row

    def row(self, table: str, guid: str) -> dict | None:
        return next((row for row in self[table] if row["guid"] == guid), None)

    def post(self, guid: str, day: str, *splits: tuple, **columns: object) -> None:
        """Add a transaction. Each split is (code, amount) or (code, amount, lot) and gets the GUID `<guid>-<n>`."""
        timestamp = day if " " in day else f"{day} 10:59:00"
        self.add(
            "transactions",
            **{
                "guid": guid,
                "num": "",
                "post_date": timestamp,
                "enter_date": timestamp,
                "description": "",
            }
            | columns,
        )
        for split_number, (code, amount, *lot) in enumerate(splits, start=1):
            if not self.row("accounts", f"a{code}"):
                self.add(
                    "accounts", guid=f"a{code}", name=f"Konto {code}", code=str(code)
                )
            value = Decimal(str(amount))
            denominator = 10 ** max(2, -value.as_tuple().exponent)
            self.add(
                "splits",
                guid=f"{guid}-{split_number}",
                tx_guid=guid,
                account_guid=f"a{code}",
                lot_guid=lot[0] if lot else None,
                memo="",
                value_num=int(value * denominator),
                quantity_denom=denominator,
                value_denom=denominator,
            )
