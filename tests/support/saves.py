"""Reference implementation of upload ingestion that reads one SQLite file at a time without Spark."""

import sqlite3
from contextlib import closing

from saldoverk.sources.schemas import BOOK_TABLE_SCHEMAS, SQLITE_LAYOUT
from tests.support.books import Tables


def read_upload_tables(upload: dict) -> Tables | None:
    """Return the six tables of an upload, or None if SQLite cannot read them."""
    if not upload["content"]:
        return None
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.row_factory = sqlite3.Row
        connection.deserialize(upload["content"])
        source_ids = {"book_id": upload["book_id"], "file_id": upload["file_id"]}
        try:
            return {
                table: [
                    source_ids | dict(row)
                    for row in connection.execute(
                        f"SELECT {', '.join(columns)} FROM {table}"
                    )
                ]
                for table, columns in SQLITE_LAYOUT.items()
            }
        except sqlite3.DatabaseError:
            return None


def get_latest_readable_uploads(tables: Tables) -> dict[str, dict]:
    sorted_uploads = sorted(
        tables["files"], key=lambda upload: (upload["saved_at"], upload["file_id"])
    )
    return {
        upload["book_id"]: upload
        for upload in sorted_uploads
        if read_upload_tables(upload)
    }


def apply_latest_uploads(tables: Tables) -> Tables:
    """Return the tables with each book's rows replaced by its latest readable upload, if it has one."""
    uploaded_books = {
        book_id: read_upload_tables(upload)
        for book_id, upload in get_latest_readable_uploads(tables).items()
    }
    return tables | {
        table: [row for row in tables[table] if row["book_id"] not in uploaded_books]
        + [row for book in uploaded_books.values() for row in book[table]]
        for table in BOOK_TABLE_SCHEMAS
    }
