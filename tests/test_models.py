"""Test that models beat their baselines on held-out data, avoid data leakage, and handle empty training sets."""

from datetime import date

import numpy as np
import pytest

from saldoverk import all_postings
from saldoverk.models.account_codes import AccountCodeModel
from saldoverk.plans.predictions import queries
from saldoverk.sinks.versions import read_table
from tests.support.books import Book, merged
from tests.support.comparing import data_folder, run_sql_definition, rows_of

TEST_FROM = date(2024, 1, 1)


@pytest.fixture(scope="module")
def large() -> str:
    return data_folder("sf0.1")


def test_suggested_codes_beat_majority_class_baseline(spark, large, output):
    suggestions = (
        queries.suggest_account_codes(spark, large, output).toArrow().to_pandas()
    )
    costs = (
        run_sql_definition("typed_postings", large)
        .to_pandas()
        .query("4000 <= code <= 6999")
    )
    test_set = suggestions.query("role == 'test'")
    assert sorted(test_set.split_guid) == sorted(
        costs[costs.post_date >= TEST_FROM].split_guid
    )

    is_correct = test_set.suggested_code == test_set.actual_code
    majority_code = costs[costs.post_date < TEST_FROM].code.mode()[0]
    assert is_correct.mean() >= (test_set.actual_code == majority_code).mean() + 0.25
    assert (
        is_correct[test_set.confidence > 0.8].mean()
        > is_correct[test_set.confidence < 0.5].mean()
    )
    assert rows_of(read_table(spark, f"{output}/metrics")) == [
        (len(test_set), pytest.approx(is_correct.mean()))
    ]


def test_saved_model_prefers_per_book_history_and_ignores_test_labels(
    spark, books_of, landed, output
):
    books = {book_id: Book(book_id) for book_id in ("usual", "peculiar", "new")}
    for book_id, code, posting_count in [("usual", 5010, 9), ("peculiar", 5090, 6)]:
        for i in range(posting_count):
            books[book_id].post(
                f"old{i}", "2023-05-01", (code, 100), description="Hyra maj"
            )
    for book in books.values():
        for i in range(30):
            book.post(f"new{i}", "2024-06-01", (6999, 100), description="HYRA juni")
    tables = merged(*books.values())
    expected = [("new", 5010), ("peculiar", 5090), ("usual", 5010)]
    suggestions = queries.suggest_account_codes(spark, landed(tables), output)
    assert (
        rows_of(suggestions.select("book_id", "suggested_code").distinct()) == expected
    )

    reloaded_suggestions = AccountCodeModel.load(spark, f"{output}/model").suggest(
        all_postings(books_of(tables), "description", "memo")
    )
    assert (
        rows_of(reloaded_suggestions.select("book_id", "suggested_code").distinct())
        == expected
    )


def test_predicted_delays_beat_median_baseline(spark, large, output):
    predictions = (
        queries.payment_delay_model(spark, large, output).toArrow().to_pandas()
    )
    invoices = (
        run_sql_definition("invoice_settlement", large)
        .to_pandas()
        .query("side == 'customer'")
    )
    assert sorted(predictions.invoice_guid) == sorted(
        invoices[invoices.invoice_date >= TEST_FROM].invoice_guid
    )
    assert (predictions.predicted_days >= 0).all()

    days_to_cutoff = invoices.invoice_date.map(
        lambda invoice_date: (TEST_FROM - invoice_date).days
    )
    median = invoices.days_to_settle[
        (invoices.days_to_settle <= 365) & (invoices.days_to_settle < days_to_cutoff)
    ].median()
    model_mae, baseline_mae = (
        (predictions.actual_days - predicted).abs().mean()
        for predicted in (predictions.predicted_days, median)
    )
    assert model_mae <= 0.95 * baseline_mae
    [metrics] = rows_of(
        read_table(spark, f"{output}/metrics"), "model_error", "baseline_error"
    )
    assert metrics == pytest.approx((model_mae, baseline_mae))


def test_predicted_delays_ignore_payments_after_cutoff(spark, landed):
    def predict_delays(holdout_payment_date: str) -> list[tuple]:
        book = Book()
        for guid, customer, invoice_date, payment_date in [
            ("known", "old", "2023-03-01", "2023-03-21"),
            ("straddling", "old", "2023-12-01", holdout_payment_date),
            ("later", "old", "2024-01-05", holdout_payment_date),
            ("stranger", "new", "2024-01-05", holdout_payment_date),
        ]:
            book.post(guid, invoice_date, (1510, 100, guid))
            book.post(f"{guid} paid", payment_date, (1510, -100, guid))
            book.add(
                "invoices", guid=guid, post_txn=guid, post_lot=guid, owner_guid=customer
            )
        for customer in ("old", "new"):
            book.add("customers", guid=customer)
        return rows_of(
            queries.payment_delay_model(spark, landed(book)),
            "invoice_guid",
            "round(predicted_days, 6)",
        )

    assert (
        predict_delays("2024-01-06")
        == predict_delays("2024-09-01")
        == [("later", 20), ("stranger", 20)]
    )


def test_forecast_beats_naive_last_month_baseline(spark, large):
    forecast = queries.sales_forecast(spark, large).toArrow().to_pandas()
    sales = (
        run_sql_definition("postings", large).to_pandas().query("3000 <= code <= 3999")
    )
    monthly_micros = sales.groupby(
        ["book_id", sales.post_date.map("{:%Y-%m}".format)]
    ).value.sum()
    monthly_cents = monthly_micros.map(lambda value: round(-value / 10_000))
    active_book_ids = {
        book_id
        for book_id, month in monthly_cents.index
        if "2023-07" <= month <= "2024-06"
    }
    assert sorted(forecast.book_id) == sorted([*active_book_ids] * 6)
    assert list(forecast.actual_cents) == [
        monthly_cents.get((row.book_id, f"{row.month:%Y-%m}"), 0)
        for row in forecast.itertuples()
    ]

    june_cents = forecast.book_id.map(
        lambda book_id: monthly_cents.get((book_id, "2024-06"), 0)
    )
    assert np.isfinite(forecast.forecast_cents).all()
    model_mae, baseline_mae = (
        (forecast.actual_cents - predicted).abs().mean()
        for predicted in (forecast.forecast_cents, june_cents)
    )
    assert model_mae <= 0.95 * baseline_mae


def test_forecast_ignores_postings_after_cutoff(spark, sample, sample_folder, landed):
    transactions = run_sql_definition("dated_transactions", sample_folder).to_pylist()
    holdout_keys = {
        (row["book_id"], row["tx_guid"])
        for row in transactions
        if (row["post_date"] or date.min) > date(2024, 6, 30)
    }
    training_tables = sample | {
        "splits": [
            row
            for row in sample["splits"]
            if (row["book_id"], row["tx_guid"]) not in holdout_keys
        ]
    }
    with_holdout, without_holdout = (
        rows_of(
            queries.sales_forecast(spark, folder), "book_id", "month", "forecast_cents"
        )
        for folder in (sample_folder, landed(training_tables))
    )
    assert with_holdout == without_holdout
    assert np.isfinite([forecast for _, _, forecast in without_holdout]).all()


def test_high_volume_book_is_forecast_with_its_own_seasonality(spark, landed):
    book = Book()
    for months_back in range(24):
        year, month = divmod(2024 * 12 + 5 - months_back, 12)
        book.post(
            f"t{months_back}",
            f"{year}-{month + 1:02}-15",
            *[(3010, -3 if month == 11 else -1)] * 1000,
        )
    forecast = [
        cents
        for _, cents in rows_of(
            queries.sales_forecast(spark, landed(book)), "month", "forecast_cents"
        )
    ]
    assert forecast == pytest.approx([100_000] * 5 + [300_000], rel=0.05)


def test_segments_have_low_inertia_and_books_are_assigned_to_nearest_centroid(
    spark, large
):
    postings = (
        run_sql_definition("reported_postings", large)
        .to_pandas()
        .query("current_year and 3000 <= code <= 7999")
    )
    abs_amounts = postings.value.astype(float).abs()
    turnover = (
        abs_amounts.groupby([postings.book_id, postings.code // 100])
        .sum()
        .unstack(fill_value=0)
    )
    profiles = turnover.div(turnover.sum(axis=1), axis=0).dropna()
    assignments = (
        queries.book_segments(spark, large)
        .toArrow()
        .to_pandas()
        .set_index("book_id")
        .sort_index()
    )
    assert list(assignments.index) == list(profiles.index) and set(
        assignments.segment
    ) <= set(range(5))

    centroids = profiles.groupby(assignments.segment).mean()
    assigned_distances = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[assignments.segment].to_numpy(), axis=1
    )
    nearest_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert assignments.distance.to_numpy() == pytest.approx(assigned_distances)
    assert np.isclose(assigned_distances, nearest_distances).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.65 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_books_with_equal_profiles_share_a_segment(spark, landed):
    books = [Book(f"b{scale}") for scale in (0, 1, 2, 3)]
    for scale, book in enumerate(books):
        book.post("t", "2024-01-01", (3010, -3 * scale), (4010, scale))
    assignments = queries.book_segments(spark, landed(merged(*books)))
    assert rows_of(assignments, "book_id", "segment", "distance") == [
        ("b1", 0, 0),
        ("b2", 0, 0),
        ("b3", 0, 0),
    ]


def test_injected_anomalies_rank_first_with_expected_reasons(spark, landed):
    book = Book()
    for i in range(200):
        post_date = f"{2023 + i % 2}-{i % 12 + 1:02}-15"
        rent = 1000 + i
        book.post(
            f"rent{i}",
            post_date,
            (5010, rent),
            (1930, -rent),
            enter_date=None if i == 1 else post_date,
        )
    book.post("account", "2024-03-15", (2081, 1000), (1930, -1000))
    book.post("amount", "2024-03-15", (5010, 100_000), (1930, -100_000))
    book.post(
        "timing", "2024-03-15", (5010, 1100), (1930, -1100), enter_date="2025-02-01"
    )
    ranked_vouchers = queries.unusual_vouchers(spark, landed(book))
    assert rows_of(ranked_vouchers, "review_rank") == [
        (rank,) for rank in range(1, 104)
    ]
    assert rows_of(
        ranked_vouchers.where("review_rank <= 3"), "tx_guid", "main_reason"
    ) == [(reason, reason) for reason in ("account", "amount", "timing")]


def test_every_voucher_gets_a_finite_score(spark, sample_folder):
    vouchers = run_sql_definition("voucher_register", sample_folder).to_pylist()
    scored_vouchers = queries.unusual_vouchers(spark, sample_folder).where(
        "score BETWEEN 0 AND 1000"
    )
    assert rows_of(scored_vouchers, "book_id", "tx_guid") == sorted(
        (row["book_id"], row["tx_guid"]) for row in vouchers
    )


def test_models_without_training_data_return_no_predictions(spark, landed):
    book = Book(years=())
    book.post("t", "2024-08-01", (4010, 5), (1510, 5, "lot"))
    book.add(
        "invoices",
        guid="i",
        post_txn="t",
        post_lot="lot",
        owner_guid=book.add("customers", guid="c")["guid"],
    )
    folder = landed(book)
    assert rows_of(
        queries.suggest_account_codes(spark, folder), "suggested_code", "confidence"
    ) == [(None, None)]
    assert rows_of(queries.payment_delay_model(spark, folder), "predicted_days") == [
        (None,)
    ]
    assert queries.sales_forecast(spark, folder).isEmpty()
    assert queries.book_segments(spark, folder).isEmpty()
