"""Log warnings about stored rows that need attention."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("saldoverk")

UNREADABLE_FILE = "File {file_id} of book {book_id} is unreadable: {reason}"
UNREADABLE_PATH = "File {path} of book {book_id} is unreadable: {reason}"

_MAX_LOGGED_ROWS = 25


def log_row_warnings(df: DataFrame, location: str, template: str) -> None:
    """Log `template` formatted with each row's columns, up to a limit, then point to `location` for the rest."""
    rows = df.take(_MAX_LOGGED_ROWS + 1)
    for row in rows[:_MAX_LOGGED_ROWS]:
        log.warning(template.format(**row.asDict()))
    if len(rows) > _MAX_LOGGED_ROWS:
        log.warning("There are more of these; %s lists them all", location)
