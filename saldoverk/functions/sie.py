"""Format and parse record fields in SIE, the Swedish accounting interchange format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from saldoverk.functions.columns import ColumnOrName

# Dimensions used to tag postings, identified by their reserved SIE numbers.
CUSTOMER_DIM, VENDOR_DIM, INVOICE_DIM = 8, 9, 10
DIMENSION_NAMES = {
    CUSTOMER_DIM: "Kund",
    VENDOR_DIM: "Leverantör",
    INVOICE_DIM: "Faktura",
}
DIMENSION_COLUMNS = {
    CUSTOMER_DIM: "customer_id",
    VENDOR_DIM: "vendor_id",
    INVOICE_DIM: "invoice_id",
}

# A quoted field ends at the next quote not preceded by a backslash, or at the end of the line if unterminated.
QUOTED_FIELD = r'"(?s:.*?)(?:(?<!\\)"|\z)'
PLAIN_FIELD = r"[^ \t]+"


def quote_field(text: ColumnOrName) -> Column:
    """Quote a text field, escaping embedded quotes with a backslash. SIE escapes no other characters."""
    quote = lit('"')
    return concat(quote, replace(text, quote, lit('\\"')), quote)


def record(tag: str, *fields: ColumnOrName) -> Column:
    """Build a record line by joining the tag and its fields with single spaces."""
    return concat_ws(" ", lit(tag), *fields)


def object_list() -> Column:
    """Format a ledger row's dimension objects, e.g. `"8" "000012" "10" "345"`, omitting null and empty IDs."""
    pairs = [
        when(col(column) != "", concat(lit(f'"{dim}" '), quote_field(column)))
        for dim, column in DIMENSION_COLUMNS.items()
    ]
    return concat_ws(" ", *pairs)


def split_lines(content: ColumnOrName) -> Column:
    """Split a manually edited file on LF, CRLF or CR. A trailing line break produces an empty last line."""
    return split(content, r"\r\n|\r|\n", -1)


def field_value(field: Column) -> Column:
    """Unquote and unescape a quoted field. Unquoted fields are returned unchanged."""
    unquoted = regexp_replace(field, r'^"|(?<!\\)"\z', "")
    return when(
        field.startswith('"'), replace(unquoted, lit('\\"'), lit('"'))
    ).otherwise(field)


def field_values(line: ColumnOrName) -> Column:
    """Parse a line into an array of field values, starting with the tag."""
    return transform(
        regexp_extract_all(line, lit(f"{QUOTED_FIELD}|{PLAIN_FIELD}"), 0), field_value
    )
