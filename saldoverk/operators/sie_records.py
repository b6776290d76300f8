"""Render SIE 4 documents line by line on the executors.

Each renderer converts a report into rows with `book_id`, `section`, `line` and the `DOCUMENT_ORDER` columns
its section is sorted by. A document is never held in memory whole; it is represented by its rows in that order.
"""

from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
)

from saldoverk.frames import union_all
from saldoverk.functions.accounts import is_balance_code
from saldoverk.functions.cp437 import fits_cp437, outside_cp437
from saldoverk.functions.dates import format_compact_date
from saldoverk.functions.guids import guid_sort_key
from saldoverk.functions.money import format_amount
from saldoverk.functions.sie import (
    DIMENSION_COLUMNS,
    DIMENSION_NAMES,
    object_list,
    quote_field,
    record,
)
from saldoverk.operators.headers import header_lines
from saldoverk.operators.journal import LINE_ORDER, VOUCHER_ORDER, voucher_lines
from saldoverk.operators.line_numbers import sorted_lines, with_line_numbers
from saldoverk.operators.objects import OBJECT_ORDER


class Section(IntEnum):
    HEADER = 1
    ACCOUNTS = 2
    OPENING_BALANCES = 3
    CLOSING_BALANCES = 4
    RESULTS = 5
    DIMENSIONS = 6
    OBJECTS = 7
    VOUCHERS = 8

    def column(self) -> Column:
        return lit(self.value).alias("section")


VOUCHER_SERIES = "A"

# Values of the `step` sort key, which orders the lines within a voucher.
_HEADING, _OPEN, _POSTING, _CLOSE = 1, 2, 3, 4

# The `part` value that sorts the blank separator line last in its section.
_LAST_PART = 2**63 - 1

DOCUMENT_ORDER = ["section", *OBJECT_ORDER, *VOUCHER_ORDER, "step", *LINE_ORDER]
_ORDERING_GUIDS = ("tx_guid", "split_guid", "invoice_guid")

# Ledger columns required by `build_posting_records`.
POSTING_COLUMNS = [
    "book_id",
    *VOUCHER_ORDER,
    *LINE_ORDER,
    *DIMENSION_COLUMNS.values(),
    "value",
    "memo",
]


def build_header_section(headers: DataFrame) -> DataFrame:
    """Return the header lines verbatim. The header's trailing newline provides the blank separator line."""
    return header_lines(headers).select(
        "book_id", Section.HEADER.column(), col("line_no").alias("part"), "line"
    )


def build_chart_records(chart: DataFrame) -> DataFrame:
    """Build a #KONTO record for each row of `statements.build_chart_of_accounts`."""
    line = record("#KONTO", "code", quote_field("name"))
    return chart.select(
        "book_id", Section.ACCOUNTS.column(), "code", line.alias("line")
    )


def build_figure_records(figures: DataFrame) -> DataFrame:
    """Build #IB and #UB, or #RES, for each row of `statements.compute_account_figures`, latest year first."""

    def build_line_struct(section: Section, tag: str, amount_col: str) -> Column:
        return struct(
            section.column(),
            record(tag, "year_code", "code", format_amount(amount_col)).alias("line"),
        )

    line_structs = when(
        is_balance_code(),
        array(
            build_line_struct(Section.OPENING_BALANCES, "#IB", "opening"),
            build_line_struct(Section.CLOSING_BALANCES, "#UB", "value"),
        ),
    ).otherwise(array(build_line_struct(Section.RESULTS, "#RES", "value")))
    return figures.select(
        "book_id", expr("-bigint(year_code) AS part"), "code", inline(line_structs)
    )


def build_dimension_records(book_ids: DataFrame) -> DataFrame:
    """Build the three #DIM records included in every document."""
    line_structs = [
        struct(lit(dim).alias("part"), lit(f"#DIM {dim} {name}").alias("line"))
        for dim, name in DIMENSION_NAMES.items()
    ]
    return book_ids.select(
        "book_id", Section.DIMENSIONS.column(), inline(array(*line_structs))
    )


def object_line() -> Column:
    return record(
        "#OBJEKT", "dim", quote_field("object_id"), quote_field("label")
    ).alias("line")


def build_object_records(objects: DataFrame) -> DataFrame:
    """Build an #OBJEKT record for each row of `objects.dimension_objects`."""
    return objects.select(
        "book_id", Section.OBJECTS.column(), *OBJECT_ORDER, object_line()
    )


def _voucher_header_line() -> Column:
    return record(
        "#VER",
        lit(VOUCHER_SERIES),
        "voucher_no",
        format_compact_date("post_date"),
        quote_field("description"),
    )


def _posting_line() -> Column:
    objects = concat(lit("{"), object_list(), lit("}"))
    return record(
        "#TRANS",
        "code",
        objects,
        format_amount("value"),
        format_compact_date("post_date"),
        quote_field("memo"),
    )


def build_voucher_header_records(register: DataFrame) -> DataFrame:
    """Build the #VER record and the braces enclosing the postings for each numbered voucher."""
    lines_by_step = {
        _HEADING: _voucher_header_line(),
        _OPEN: lit("{"),
        _CLOSE: lit("}"),
    }
    line_structs = [
        struct(lit(step).alias("step"), line.alias("line"))
        for step, line in lines_by_step.items()
    ]
    return register.select(
        "book_id",
        Section.VOUCHERS.column(),
        *VOUCHER_ORDER,
        inline(array(*line_structs)),
    )


def build_posting_records(ledger: DataFrame) -> DataFrame:
    """Build a #TRANS record for each ledger row of the current year.

    The rows carry the sort keys used to number vouchers, so they sort under their voucher without a join.
    """
    return ledger.select(
        "book_id",
        Section.VOUCHERS.column(),
        *VOUCHER_ORDER,
        lit(_POSTING).alias("step"),
        *LINE_ORDER,
        _posting_line().alias("line"),
    )


def _build_section_separators(book_ids: DataFrame) -> DataFrame:
    sections = explode(
        sequence(lit(Section.ACCOUNTS.value), lit(Section.OBJECTS.value))
    )
    return book_ids.select(
        "book_id",
        sections.alias("section"),
        lit(_LAST_PART).alias("part"),
        lit("").alias("line"),
    )


def document_lines(
    *,
    headers: DataFrame,
    chart: DataFrame,
    figures: DataFrame,
    objects: DataFrame,
    register: DataFrame,
    current_ledger: DataFrame,
) -> DataFrame:
    """Build all eight sections, separated by blank lines. All inputs must cover the same books.

    GUIDs never appear in a document, so each GUID column is replaced with its `guid_sort_key`.
    """
    sections = [
        build_header_section(headers),
        build_chart_records(chart),
        build_figure_records(figures),
        build_dimension_records(headers),
        build_object_records(objects),
        build_voucher_header_records(register),
        build_posting_records(current_ledger),
        _build_section_separators(headers),
    ]
    return union_all(sections).withColumns(
        {name: guid_sort_key(name) for name in _ORDERING_GUIDS}
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the rows of `document_lines` in written order, returning (book_id, line_no, line)."""
    return with_line_numbers(sorted_lines(lines, DOCUMENT_ORDER))


def build_account_records(chart: DataFrame, figures: DataFrame) -> DataFrame:
    """Build only the four account sections, numbered by `seq`. Each has at most one line per code and year."""
    row_number = F.row_number().over(
        Window.partitionBy("book_id", "section").orderBy("part", "code")
    )
    lines = union_all([build_chart_records(chart), build_figure_records(figures)])
    return lines.select(
        "book_id", "section", row_number.cast("bigint").alias("seq"), "line"
    )


def build_voucher_records(ledger: DataFrame) -> DataFrame:
    """Build only the voucher section from the current year's ledger, numbered by `seq` within each voucher."""
    is_first_posting = expr("line_no = 1")

    def build_line_struct(seq_expr: str, line: Column) -> Column:
        return struct(expr(f"int({seq_expr}) AS seq"), line.alias("line"))

    posting = build_line_struct("line_no + 2", _posting_line())
    header_and_braces = [
        build_line_struct("1", _voucher_header_line()),
        build_line_struct("2", lit("{")),
        build_line_struct("line_count + 3", lit("}")),
    ]
    line_structs = when(is_first_posting, array(*header_and_braces, posting)).otherwise(
        array(posting)
    )
    return voucher_lines(ledger.select(POSTING_COLUMNS)).select(
        "book_id", "voucher_no", inline(line_structs)
    )


def unencodable_books(lines: DataFrame) -> DataFrame:
    """Return the books with lines that cannot be encoded in CP437, with the count in `bad_lines`."""
    return (
        lines.filter(~fits_cp437("line"))
        .groupBy("book_id")
        .agg(count("*").alias("bad_lines"))
    )


def cp437_audit(lines: DataFrame) -> DataFrame:
    """Return the rows of `document_lines` that cannot be encoded in CP437, with the offending characters."""
    # Valid lines are only needed for line numbering, so null out their text to keep it out of the shuffle.
    numbered_lines = number_lines(
        lines.withColumn("line", when(~fits_cp437("line"), col("line")))
    )
    return (
        numbered_lines.filter("line IS NOT NULL")
        .withColumn("bad_chars", outside_cp437("line"))
        .withColumn("bad_count", length("bad_chars"))
    )
