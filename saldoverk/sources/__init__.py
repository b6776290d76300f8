"""Data sources for books: landed Parquet tables, SQLite files and manually edited headers."""
