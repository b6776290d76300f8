"""Parses, validates and corrects the manually edited header of each book's SIE document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    expr,
    get,
    isnull,
    min_by,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from saldoverk.functions.dates import format_compact_date, parse_compact_date
from saldoverk.functions.sie import field_values, record, split_lines
from saldoverk.functions.text import extract_integer


def header_lines(headers: DataFrame) -> DataFrame:
    """Split each header into (book_id, line_no, line) rows, with a 1-based `line_no`."""
    lines = headers.select(
        "book_id", posexplode(split_lines("content")).alias("position", "line")
    )
    return lines.selectExpr("book_id", "position + 1 AS line_no", "line")


def header_records(headers: DataFrame) -> DataFrame:
    """Return one row per header field. `tag` is the line's first field if it starts with '#'."""
    lines = header_lines(headers).withColumn("fields", field_values("line"))
    tagged = lines.withColumn(
        "tag", expr("if(startswith(get(fields, 0), '#'), get(fields, 0), NULL)")
    )
    fields = tagged.select("*", posexplode("fields").alias("field_no", "value"))
    return fields.select("book_id", "line_no", "field_no", "tag", "value")


def parse_fiscal_years(lines: DataFrame) -> DataFrame:
    """Parse fiscal years from well-formed #RAR lines, keeping the first line for each book and year."""
    years = (
        lines.filter(col("line").contains("#RAR"))
        .withColumn("fields", field_values("line"))
        .filter("get(fields, 0) = '#RAR'")
        .select(
            "book_id",
            "line_no",
            extract_integer(get("fields", 1), r"^(-?[0-9]{1,9})\z").alias("year_code"),
            parse_compact_date(get("fields", 2)).alias("header_start"),
            parse_compact_date(get("fields", 3)).alias("header_end"),
        )
        .dropna()
    )
    return years.groupBy("book_id", "year_code").agg(
        *(
            min_by(name, "line_no").alias(name)
            for name in ("header_start", "header_end")
        )
    )


def check_header_periods(headers: DataFrame, periods: DataFrame) -> DataFrame:
    """Compare the fiscal years declared in each header with the book's reporting periods."""
    status = (
        when(isnull("header_start"), "not_in_header")
        .when(isnull("start_date"), "not_in_periods")
        .when(expr("header_start = start_date AND header_end = end_date"), "ok")
        .otherwise("differs")
    )
    joined = parse_fiscal_years(header_lines(headers)).join(
        periods, ["book_id", "year_code"], "full"
    )
    return joined.withColumn("status", status)


def corrected_headers(headers: DataFrame, periods: DataFrame) -> DataFrame:
    """Regenerate each header's #RAR lines from `periods`, so that importers do not read stale fiscal years.

    The new lines are inserted at the first existing #RAR line, or appended if there is none. Other lines are
    preserved, and every line ends in a line feed. Headers of books without periods are returned unchanged.
    """
    rar_line = record(
        "#RAR",
        "year_code",
        format_compact_date("start_date"),
        format_compact_date("end_date"),
    )
    # collect_list is bounded: a book has one period per year.
    latest_first = sort_array(
        collect_list(struct("year_code", rar_line.alias("line"))), asc=False
    )
    rar_lines = periods.groupBy("book_id").agg(latest_first["line"].alias("years"))

    def is_rar_line(line: Column) -> Column:
        return get(field_values(line), 0).eqNullSafe("#RAR")

    lines = when(
        col("content") != "",
        split_lines(regexp_replace("content", r"(?:\r\n|\r|\n)\z", "")),
    )
    new_lines_sql = "concat(slice(kept, 1, position - 1), years, slice(kept, position, size(kept)), array(''))"
    return (
        headers.join(rar_lines, "book_id", "left")
        .withColumn("lines", lines.otherwise(array()))
        .withColumn("kept", F.filter("lines", lambda line: ~is_rar_line(line)))
        .withColumn("first", array_position(transform("lines", is_rar_line), True))
        .withColumn("position", expr("int(if(first > 0, first, size(lines) + 1))"))
        .selectExpr(
            "book_id",
            rf"coalesce(array_join({new_lines_sql}, '\n'), content) AS content",
        )
    )
