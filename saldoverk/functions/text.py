"""Clean and parse manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    replace,
    rlike,
    trim,
    when,
)

from saldoverk.functions.columns import ColumnOrName


def strip_newlines(text: ColumnOrName) -> Column:
    """Remove line feeds, which would terminate a record in an exported file. Carriage returns are preserved."""
    return replace(text, lit("\n"))


def one_line(text: ColumnOrName) -> Column:
    """Format a description or memo for export by removing line feeds and replacing null with an empty string."""
    return coalesce(strip_newlines(text), lit(""))


def extract_integer(
    text: ColumnOrName, pattern: str, integer_type: str = "int"
) -> Column:
    """Extract the pattern's first capture group as an integer, or return null if the text does not match."""
    # Cast only matching values, because even `try_cast` incurs the cost of an exception on failure.
    return when(
        rlike(text, lit(pattern)),
        regexp_extract(text, pattern, 1).try_cast(integer_type),
    )


def label(text: ColumnOrName) -> Column:
    """Normalize a description for comparison: remove line feeds, trim spaces and convert to lowercase."""
    return lower(trim(one_line(text)))
