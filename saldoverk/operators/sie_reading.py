"""Parse exported SIE documents as an importer would."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, regexp_extract, size, split, when

from saldoverk.broadcasts import broadcast_if_small
from saldoverk.functions.money import MONEY_SUM, to_cents, sum_if
from saldoverk.functions.sie import split_lines

_AMOUNT_PATTERN = r"(-?[0-9]+\.[0-9]+)"

# Quotes inside a memo are escaped, so the last match for the start of a memo is the actual start.
_POSTING_AMOUNT_PATTERN = rf'(?s)^.*\}} {_AMOUNT_PATTERN} [0-9]{{8}} ".*"\z'


def drop_header_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Drop header lines by line number, since a hand-edited header can contain anything, including #KONTO."""
    header_lengths = headers.select(
        "book_id", size(split_lines("content")).alias("header_length")
    )
    return (
        lines.join(broadcast_if_small(header_lengths), "book_id")
        .filter("line_no > header_length")
        .drop("header_length")
    )


def parse_account_records(lines: DataFrame) -> DataFrame:
    """Parse #KONTO, #IB, #UB, #RES and #TRANS lines into `tag`, `year_code`, `code` and `value`."""
    value = when(
        expr("tag = '#TRANS'"), regexp_extract("line", _POSTING_AMOUNT_PATTERN, 1)
    )
    return (
        lines.withColumn("words", split("line", " ", 4))
        .withColumn("tag", get("words", 0))
        .withColumn("has_year", expr("tag IN ('#IB', '#UB', '#RES')"))
        .filter("has_year OR tag IN ('#KONTO', '#TRANS')")
        .select(
            "book_id",
            "line_no",
            "tag",
            expr("if(has_year, try_cast(get(words, 1) AS int), NULL) AS year_code"),
            expr("try_cast(get(words, if(has_year, 2, 1)) AS int) AS code"),
            value.when(col("has_year"), get("words", 3))
            .try_cast(MONEY_SUM)
            .alias("value"),
        )
    )


def reconcile_balances(records: DataFrame) -> DataFrame:
    """For each declared account, compare year 0's opening balance plus exported postings with its closing balance."""
    return (
        records.groupBy("book_id", "code")
        .agg(
            expr("bool_or(tag = '#KONTO') AS declared"),
            to_cents(sum_if(expr("tag = '#IB' AND year_code = 0"))).alias(
                "opening_cents"
            ),
            expr("count_if(tag = '#TRANS') AS trans_count"),
            to_cents(sum_if(expr("tag = '#TRANS'"))).alias("trans_cents"),
            to_cents(sum_if(expr("tag IN ('#UB', '#RES') AND year_code = 0"))).alias(
                "stated_cents"
            ),
        )
        .filter("declared")
        .drop("declared")
        .withColumn(
            "difference_cents", expr("stated_cents - opening_cents - trans_cents")
        )
    )
