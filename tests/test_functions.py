"""Unit tests for column expressions. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from saldoverk.functions import accounts, dates, money, sie, text
from saldoverk.functions.fingerprints import fingerprint


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over columns a, b, c maps each input to its expected value."""

    def assert_expression(expression, expected: dict):
        inputs = [key if isinstance(key, tuple) else (key,) for key in expected]
        df = spark.createDataFrame(pa.table(dict(zip("abc", map(list, zip(*inputs))))))
        assert (
            dict(zip(expected, (row[0] for row in df.select(expression).collect())))
            == expected
        )

    return assert_expression


def test_account_codes_parse_leniently_and_are_null_when_invalid(check):
    valid = {
        "1930": 1930,
        " 1930 ": 1930,
        "01930.7": 1930,
        "1930.": 1930,
        "19\n30": 1930,
        "+5": 5,
        "-5.9": -5,
    }
    invalid = [
        None,
        "",
        " ",
        "abc",
        "1930-2",
        "1930\r",
        "\t1930",
        "1e3",
        ".5",
        "1234567890",
        "١٩٣٠",
    ]
    check(accounts.parse_account_code("a"), valid | dict.fromkeys(invalid))


def test_posting_dates_parse_from_iso_and_compact_formats(check):
    valid = [
        "2024-02-29 23:59:59",
        "20240229000000",
        "2024-02-29",
        "2024-\n02-29",
        "20-24-02-29x",
    ]
    invalid = [
        None,
        "",
        "junk",
        "2023-02-29 10:59:00",
        "20231301",
        "29/02/2024",
        "2024-2-9",
        "2024",
        "0000-01-01",
    ]
    check(
        dates.posting_date("a"),
        dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid),
    )


def test_posting_dates_ignore_the_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    check(
        dates.format_compact_date(dates.posting_date("a")),
        {"2024-12-31 23:59:59": "20241231", "20240101000000": "20240101"},
    )


def test_month_numbers_convert_to_month_end_dates(check):
    expected = {
        date(2024, 2, 1): date(2024, 2, 29),
        date(1969, 12, 31): date(1969, 12, 31),
    }
    check(dates.month_from_number(dates.month_number("a")), expected)


def test_amounts_round_half_away_from_zero_to_six_decimals(check):
    expected = {
        (12345, 100): Decimal("123.45"),
        (2, 3): Decimal("0.666667"),
        (5, 10**7): Decimal("0.000001"),
        (5, -(10**7)): Decimal("-0.000001"),
        (4 * 10**12, 8 * 10**18 + 1): Decimal(0),
        (-(2**63), -1): Decimal(2**63),
    }
    check(
        money.amount("a", "b"),
        expected | dict.fromkeys([(1, 0), (1, None), (None, 100)]),
    )


def test_output_rounds_half_even_and_has_no_negative_zero(check):
    amount = money.amount("a", lit(1000))
    check(money.to_cents(amount), {2675: 268, 125: 12, -125: -12, -1: 0})
    check(
        money.format_amount(amount),
        {2675: "2.68", 125: "0.12", -1: "0.00", -1234500: "-1234.50"},
    )
    check(
        money.format_amount(amount, grouped=True), {-1234500: "-1,234.50", -1: "0.00"}
    )


def test_to_cents_returns_null_on_overflow(check):
    check(money.to_cents(money.amount("a", lit(1))), {2**63 - 1: None})


def test_labels_ignore_case_line_feeds_and_surrounding_spaces(check):
    check(text.label("a"), {" HY\nRA Å ": "hyra å", "\thyra\r": "\thyra\r", None: ""})


def test_only_quotes_are_escaped(check):
    check(sie.quote_field("a"), {'5" disk': '"5\\" disk"', "a\\b": '"a\\b"', "": '""'})


def test_object_lists_omit_null_and_empty_ids(spark):
    ids = [("1", "2", 'K"3'), ("", None, "3"), (None, "", None)]
    df = spark.createDataFrame(
        ids, "customer_id string, vendor_id string, invoice_id string"
    )
    object_lists = [row[0] for row in df.select(sie.object_list()).collect()]
    assert object_lists == ['"8" "1" "9" "2" "10" "K\\"3"', '"10" "3"', ""]


def test_fields_are_split_on_whitespace_outside_quotes(check):
    expected = {
        ' #A\t"b c"  d ': ["#A", "b c", "d"],
        '"a \\"b\\""c "" "': ['a "b"', "c", "", ""],
        'a\\"b "open \\"': ['a\\"b', 'open "'],
        f'"{"x" * 50_000}"': ["x" * 50_000],
        " \t": [],
    }
    check(sie.field_values("a"), expected)


def test_fingerprints_depend_on_duplicate_counts_but_not_row_order(spark):
    groups = {
        "one": [1, 2, 2],
        "reordered": [2, 1, 2],
        "fewer": [1, 2],
        "more": [1, 2, 2, 2, 2],
        "other": [1, 1, 2],
    }
    df = spark.createDataFrame(
        [(name, value) for name, values in groups.items() for value in values],
        "name string, v int",
    )
    fingerprints = dict(df.groupBy("name").agg(fingerprint("v")).collect())
    assert fingerprints["one"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == 4
