"""Materialize postings and the ledger as tables so that downstream reports do not repeat the joins.

Use `sinks.versions.read_table` to read them in a later session.
"""

from pyspark.sql import DataFrame

from saldoverk.operators.ledger import LEDGER_DETAILS, MatchMode, build_ledger
from saldoverk.operators.postings import (
    Denominator,
    build_joined_rows,
    rejected_rows,
    with_outcome,
)
from saldoverk.sinks.versions import replace_table
from saldoverk.sources.books import Books


def write_postings(
    books: Books, output_path: str, denominator: Denominator = "quantity_denom"
) -> DataFrame:
    """Write all joined rows in one pass, partitioned by `outcome`: 'posted', or 'rejected' with a `reason`."""
    joined_df = with_outcome(
        build_joined_rows(books, *LEDGER_DETAILS, denominator=denominator)
    )
    return replace_table(joined_df, output_path, "postings", partition_by=["outcome"])


def quarantine_rejected_rows(books: Books, output_path: str) -> DataFrame:
    """Write only the rejected rows to a quarantine table for bookkeepers to review."""
    return replace_table(rejected_rows(books), output_path, "quarantine")


def write_ledger(
    books: Books,
    output_path: str,
    match: MatchMode = "best",
    denominator: Denominator = "quantity_denom",
) -> DataFrame:
    """Write the ledger with exact values, for use as input to the statement, VAT and journal operators."""
    return replace_table(build_ledger(books, match, denominator), output_path, "ledger")
