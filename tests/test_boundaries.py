"""Boundary-value tests for reports, with hand-computed expected values."""

from collections.abc import Callable
from datetime import date, timedelta

import pytest

from saldoverk.plans.catalog import discover_queries
from tests.support.books import Book
from tests.support.comparing import rows_of

YEAR_END = date(2024, 12, 31)


@pytest.fixture
def report(spark, landed) -> Callable[..., list[tuple]]:
    return lambda name, book, *columns: rows_of(
        discover_queries()[name](spark, landed(book)), *columns
    )


def days_before_year_end(days: int) -> str:
    return str(YEAR_END - timedelta(days))


def add_customer_invoice(
    book: Book, guid: str, post_date: str, amount: int, customer: str = "c"
) -> None:
    """Add a customer invoice, using the same GUID for the invoice, its transaction and its lot."""
    if not book.row("customers", customer):
        book.add("customers", guid=customer, id=customer, name=customer)
    book.post(guid, post_date, (1510, amount, guid), (3010, -amount))
    book.add(
        "invoices",
        guid=guid,
        id=guid,
        post_txn=guid,
        post_lot=guid,
        owner_guid=customer,
    )


def test_previews_are_limited_to_first_100_account_codes(report):
    book = Book(years=(2024,))
    book.post(
        "t",
        "2024-06-01",
        *((code, 1) for code in [*range(900, 1001), *range(3000, 3100)]),
    )
    assert report("report_previews", book, "report", "seq", "code") == [
        (name, seq, first_code + seq - 1)
        for name, first_code in [("balance", 900), ("chart", 900), ("result", 3000)]
        for seq in range(1, 101)
    ]


def test_top_parties_excludes_tied_eleventh_party_but_counts_it_in_share_total(report):
    book = Book()
    sales = {
        "k": 20,
        "j": 15,
        "i": 12,
        "h": 11,
        "g": 10,
        "f": 9,
        "e": 8,
        "d": 6,
        "c": 5,
        "a": 2,
        "B": 2,
        "refund": -7,
    }
    for customer, amount in sales.items():
        add_customer_invoice(book, f"to {customer}", "2024-06-01", amount, customer)
    assert report(
        "top_parties", book, "party_rank", "party_id", "amount_cents", "share"
    ) == [
        (rank, party, 100 * sales[party], sales[party] / 100)
        for rank, party in enumerate("kjihgfedcB", start=1)
    ]


def test_aging_bucket_upper_bounds_are_inclusive(report):
    book = Book()
    for age, amount in {
        0: 1,
        30: 2,
        31: 4,
        60: 8,
        61: 16,
        90: 32,
        91: 64,
        -1: 128,
    }.items():
        add_customer_invoice(book, f"aged {age}", days_before_year_end(age), amount)
    book.post("paid too late to count", "2025-01-01", (1510, -64, "aged 91"))
    assert report("open_invoice_aging", book) == [
        ("ab", "customer", "c", 7, 300, 1200, 4800, 6400, 12700, 91)
    ]


def test_lot_is_settled_only_when_balance_is_exactly_zero(report):
    book = Book()
    for guid, payments in {
        "none": [],
        "over": ["100.01"],
        "short": ["99.99"],
        "twice": [40, 60],
    }.items():
        add_customer_invoice(book, guid, "2024-02-01", 100)
        for payment_number, amount in enumerate(payments, start=1):
            book.post(
                f"{guid} {payment_number}",
                f"2024-03-0{payment_number}",
                (1510, f"-{amount}", guid),
            )
    columns = (
        "invoice_guid",
        "billed_cents",
        "open_cents",
        "payment_count",
        "status",
        "days_to_settle",
    )
    assert report("invoice_settlement", book, *columns) == [
        ("none", 10000, 10000, 0, "unpaid", None),
        ("over", 10000, -1, 1, "partial", None),
        ("short", 10000, 1, 1, "partial", None),
        ("twice", 10000, 0, 2, "settled", 30),
    ]


def test_unapplied_payment_matches_latest_invoice_on_or_before_payment_date(report):
    book = Book()
    for guid, day in {
        "old": "01",
        "same b": "10",
        "same a": "10",
        "later": "11",
    }.items():
        add_customer_invoice(book, guid, f"2024-03-{day}", 100)
    for guid, day, amount in [
        ("early", "02-29", -100),
        ("fits", "03-10", -100),
        ("odd", "03-10", "-100.01"),
    ]:
        book.post(guid, f"2024-{day}", (1510, amount))
    assert report(
        "unapplied_payments", book, "split_guid", "candidate_count", "invoice_guid"
    ) == [("early-1", 0, None), ("fits-1", 3, "same a"), ("odd-1", 0, None)]


def test_reversals_are_matched_within_60_days(report):
    book = Book()
    for days in (0, 60, 61):
        book.post(
            f"a {days}", days_before_year_end(days), (1930, days + 1), (3010, -days - 1)
        )
        book.post(f"b {days}", str(YEAR_END), (3010, days + 1), (1930, -days - 1))
    assert report("reversed_vouchers", book) == [
        ("ab", "b 0", "a 0", 0, 100),
        ("ab", "b 60", "a 60", 60, 6100),
    ]


def test_audit_sample_voucher_intervals_include_upper_bound(report):
    book = Book()
    # The total is 5,000 cents, so the sampling points are at 100, 300, 500 and so on.
    for day, debit in enumerate(["1.00", "0", "1.99", "0.01", "47"], start=1):
        book.post(f"t{day}", f"2024-01-0{day}", (1930, debit), (3010, f"-{debit}"))
    assert report("audit_sample", book, "voucher_no", "cumulative_cents", "hits") == [
        (1, 100, 1),
        (4, 300, 1),
        (5, 5000, 23),
    ]


def test_rolling_minimum_cash_balance_includes_preceding_29_days(report):
    book = Book()
    book.post("opening", "2023-05-05", (1930, 100))
    book.post("out", "2024-03-01", (1930, -70), (4010, 70))
    book.post("in", "2024-03-02", (1900, 20), (1999, 30), (1899, 5), (2000, 7))
    book.post("transfer", "2024-03-02", (1930, -9), (1910, 9))
    positions_by_date = {
        str(day): tuple(metrics)
        for _, day, *metrics in report("daily_cash_position", book)
    }
    assert len(positions_by_date) == 366
    assert [
        positions_by_date[f"2024-{day}"]
        for day in ("01-01", "03-01", "03-02", "03-30", "03-31")
    ] == [
        (0, 0, 10000, 10000),
        (0, -7000, 3000, 3000),
        (5000, 0, 8000, 3000),
        (0, 0, 8000, 3000),
        (0, 0, 8000, 8000),
    ]


def test_recurring_entries_require_three_consecutive_months(report):
    book = Book()
    for index, month in enumerate(
        ["2023-11", "2023-12", "2023-12", "2024-01", "2024-03", "2024-04"]
    ):
        book.post(
            f"t{index}",
            f"{month}-15",
            (5010, 80),
            (1930, -80),
            description=["Hyra", " HYRA"][index % 2],
        )
    assert report("recurring_entries", book) == [
        ("ab", 5010, "hyra", 8000, date(2023, 11, 30), date(2024, 1, 31), 3, 4)
    ]


def test_credits_are_allocated_to_debits_proportionally(report):
    book = Book()
    book.post(
        "mixed",
        "2024-01-01",
        (4010, 75),
        (2641, 25),
        (1930, -60),
        (2440, -40),
        (1910, 5),
        (1910, -5),
    )
    book.post("unbalanced", "2024-01-02", (4010, 1), (1930, -10))
    assert [row[1:] for row in report("account_flows", book)] == [
        (1930, 2641, 15, 1),
        (1930, 4010, 55, 2),
        (2440, 2641, 10, 1),
        (2440, 4010, 30, 1),
    ]
