"""Double-entry bookkeeping reports and SIE exports on Spark, for any number of companies at once."""

from saldoverk.jobs.closing import ExportOptions
from saldoverk.jobs.year_end import (
    Export,
    export_book_folder,
    export_documents,
    export_saved_books,
    export_year_end,
)
from saldoverk.operators.ledger import build_ledger
from saldoverk.operators.periods import fiscal_years
from saldoverk.operators.postings import all_postings, reported_postings
from saldoverk.session import build_session
from saldoverk.sources.books import Books, read_books

__all__ = [
    "Books",
    "Export",
    "ExportOptions",
    "all_postings",
    "build_ledger",
    "build_session",
    "export_book_folder",
    "export_documents",
    "export_saved_books",
    "export_year_end",
    "fiscal_years",
    "read_books",
    "reported_postings",
]
