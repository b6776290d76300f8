"""Column expressions for posting dates, calendar months and fiscal year labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    date_from_unix_date,
    last_day,
    lit,
    month,
    replace,
    substring,
    try_to_date,
    when,
    year,
)

from saldoverk.functions.columns import ColumnOrName, as_column
from saldoverk.functions.text import strip_newlines

COMPACT_DATE_FORMAT = "yyyyMMdd"


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse exactly eight digits as a `yyyyMMdd` date. Returns null for invalid input, including year 0000."""
    return when(
        as_column(text).rlike(r"^(?!0000)[0-9]{8}\z"),
        try_to_date(text, COMPACT_DATE_FORMAT),
    )


def posting_date(text: ColumnOrName) -> Column:
    """Parse the date from `yyyy-MM-dd HH:mm:ss` or `yyyyMMddHHmmss` text, or return null if invalid.

    Uses the first eight characters after removing hyphens and line feeds. No time zone is applied.
    """
    date_prefix = substring(replace(strip_newlines(text), lit("-")), 1, 8)
    # Fast path: casting the common ISO format is several times faster than parsing with a date pattern.
    is_iso_date = as_column(text).rlike("^[12][0-9]{3}-[0-9]{2}-[0-9]{2}")
    return when(is_iso_date, substring(text, 1, 10).try_cast("date")).otherwise(
        parse_compact_date(date_prefix)
    )


def format_compact_date(date: ColumnOrName) -> Column:
    """Format a date as `yyyyMMdd` for export."""
    return date_format(date, COMPACT_DATE_FORMAT)


def month_end(date: ColumnOrName) -> Column:
    """Return the last day of the month, which reports use as the month label."""
    return last_day(date)


def month_number(date: ColumnOrName) -> Column:
    """Return the number of months since January 1970, so consecutive months map to consecutive integers."""
    return (year(date) - 1970) * 12 + month(date) - 1


def month_from_number(month_index: ColumnOrName) -> Column:
    """Convert a `month_number` index to its month-end date."""
    return month_end(add_months(date_from_unix_date(lit(0)), month_index))


def fiscal_year_label(end_date: ColumnOrName) -> Column:
    """Label a fiscal year with the calendar year in which it ends."""
    return year(end_date)
