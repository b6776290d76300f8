"""Test ledger and financial statement rules on small variations of the example book."""

from datetime import date
from decimal import Decimal

import pytest

from saldoverk import all_postings, build_ledger, fiscal_years, reported_postings
from saldoverk.jobs.tables import write_ledger, write_postings
from saldoverk.operators import journal, statements
from saldoverk.operators.invoices import with_match_count
from saldoverk.plans.ledger.queries import invoice_matches
from saldoverk.sinks.versions import read_table
from tests.support.books import Book
from tests.support.comparing import assert_results_equal, rows_of
from tests.support.example_book import example_book


def test_best_invoice_match_is_ranked_by_rule_then_guid(spark, landed):
    book = Book()
    book.post("posted", "2024-01-01", (1510, 1, "lot"), num="7")
    book.post("paid", "2024-01-02", (1510, -1, "lot"), (1930, 1), num="7")
    book.post("plain", "2024-01-03", (1930, 1))
    book.add("invoices", guid="a", id="7")
    book.add("invoices", guid="b", id="7", post_lot="lot")
    book.add("invoices", guid="c", id="07", post_lot="lot", post_txn="posted")
    book.add("invoices", guid="d", id="")
    assert rows_of(
        invoice_matches(spark, landed(book)),
        "split_guid",
        "invoice_guid",
        "match_rule",
        "is_best",
    ) == [
        ("paid-1", "a", 3, False),
        ("paid-1", "b", 2, True),
        ("paid-1", "c", 2, False),
        ("paid-2", "a", 3, True),
        ("paid-2", "b", 3, False),
        ("plain-1", "d", 4, False),
        ("posted-1", "a", 3, False),
        ("posted-1", "b", 2, False),
        ("posted-1", "c", 1, True),
    ]


def test_counts_matches_without_materializing_pairs(books_of):
    row_count = 30_000
    book = Book()
    book.post("t", "2024-01-01", *[(1510, 1, "lot")] * row_count)
    for i in range(row_count):
        book.add(
            "invoices",
            guid=f"i{i}",
            id="",
            post_lot="lot" if i % 2 else None,
            post_txn="t" if i % 3 else None,
        )
    books = books_of(book)
    postings = all_postings(books, "num", "lot_guid").select(
        "book_id", "split_guid", "tx_guid", "lot_guid", "num"
    )
    assert rows_of(
        with_match_count(postings, books.invoices).groupBy("match_count").count()
    ) == [(row_count, row_count)]
    assert rows_of(build_ledger(books).groupBy("invoice_guid").count()) == [
        ("i1", row_count)
    ]


def test_denominator_is_configurable(books_of):
    book = example_book()
    book.row("splits", "t3-2")["quantity_denom"] = 1000
    for denominator, expected in [("quantity_denom", -100), ("value_denom", -1000)]:
        ledger = build_ledger(books_of(book), denominator=denominator)
        assert rows_of(ledger.filter("split_guid = 't3-2'"), "value") == [(expected,)]


def test_supports_non_calendar_fiscal_years(books_of):
    books = books_of(example_book())
    books = books.replace(periods=fiscal_years(books.headers, 2024, end_month=4))
    assert rows_of(books.periods, "year_code", "start_date", "end_date") == [
        (-1, date(2022, 5, 1), date(2023, 4, 30)),
        (0, date(2023, 5, 1), date(2024, 4, 30)),
    ]
    figures = statements.compute_account_figures(
        reported_postings(books), books.periods
    )
    results = statements.get_period_results(figures, dense=False)
    assert rows_of(results, "fiscal_year", "code", "value") == [
        (2024, 3010, -1320),
        (2024, 4010, 200),
    ]


def test_accounts_with_same_code_merge_under_first_name(books_of):
    book = example_book()
    book.add("accounts", guid="second", name="Bank", code="01930")
    book.row("splits", "t4-1")["account_guid"] = "second"
    balance = statements.trial_balance(reported_postings(books_of(book))).filter(
        "code = 1930"
    )
    assert rows_of(balance, "name", "opening", "debit", "credit", "closing") == [
        ("Bank", 25500, 1250, -110, 26640)
    ]


def test_voucher_is_imbalanced_only_beyond_tolerance(books_of):
    book = Book()
    for guid, credit in [
        ("within", "-0.999"),
        ("beyond", "-0.998"),
        ("below", "-1.002"),
    ]:
        book.post(guid, "2024-01-01", (1930, 1), (3010, credit))
    register = journal.vouchers(reported_postings(books_of(book), "description"))
    assert rows_of(journal.imbalanced(register), "tx_guid", "balance") == [
        ("below", Decimal("-0.002")),
        ("beyond", Decimal("0.002")),
    ]


def test_vouchers_are_numbered_by_code_point_not_by_time_of_day(books_of):
    book = Book()
    for hour, description in enumerate(["Ö", "Å", "Ä", "a", "Z", None]):
        book.post(
            f"t{hour}", f"2024-01-01 0{hour}:00:00", (1930, 1), description=description
        )
    numbered_vouchers = journal.voucher_numbers(
        reported_postings(books_of(book), "description")
    )
    assert rows_of(numbered_vouchers, "voucher_no", "description") == list(
        enumerate(["", "Z", "a", "Ä", "Å", "Ö"], start=1)
    )


def test_reports_can_be_computed_from_persisted_ledger(spark, books_of, output):
    books = books_of(example_book())
    write_ledger(books, output)
    assert_results_equal(
        statements.compute_monthly_balances(read_table(spark, output)),
        statements.compute_monthly_balances(reported_postings(books)),
    )


def test_rejected_rows_are_written_with_postings(spark, books_of, output):
    write_postings(books_of(example_book()), output)
    outcome_counts = read_table(spark, output).groupBy("outcome", "reason").count()
    assert rows_of(outcome_counts) == [
        ("posted", None, 19),
        ("rejected", "blank_code", 1),
        ("rejected", "no_splits", 1),
    ]


def test_sql_deduplicates_raw_rows_and_binds_parameters(books_of):
    book = example_book()
    book["transactions"] *= 2
    result = books_of(book).sql(
        "SELECT description FROM transactions WHERE guid = :guid", guid="t5"
    )
    assert rows_of(result) == [("Varu\ninköp",)]


@pytest.mark.parametrize("options", [{"match": "first"}, {"denominator": "value_num"}])
def test_unknown_options_raise_value_error(books_of, options):
    with pytest.raises(ValueError, match="Unknown"):
        build_ledger(books_of(Book()), **options)
