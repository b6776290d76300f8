"""Incremental maintenance of stored books, totals and documents."""
