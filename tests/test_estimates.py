"""Test that sketch-based estimates stay within their error bounds of the exact values."""

from collections import defaultdict
from math import ceil, floor

import pytest

from saldoverk.plans.portfolio.queries import (
    amount_quantiles,
    monthly_activity_estimates,
)
from tests.support.comparing import data_folder, run_sql_definition, rows_of


@pytest.fixture(scope="module", params=["sample", "sf0.1"])
def folder(request, sample_folder) -> str:
    return sample_folder if request.param == "sample" else data_folder(request.param)


@pytest.fixture(scope="module")
def postings(folder) -> list[dict]:
    return run_sql_definition("typed_postings", folder).to_pylist()


def test_quantiles_are_observed_amounts_within_rank_error(spark, folder, postings):
    amounts_by_code = defaultdict(list)
    for posting in postings:
        amounts_by_code[posting["code"]].append(abs(posting["value_cents"]))
    rows = rows_of(amount_quantiles(spark, folder))
    assert [row[0] for row in rows] == sorted(amounts_by_code)
    for code, count, *estimates, max_amount in rows:
        amounts = sorted(amounts_by_code[code])
        assert (count, max_amount) == (len(amounts), amounts[-1])
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            min_rank = max(1, floor((quantile - 0.001) * count))
            max_rank = ceil((quantile + 0.001) * count) + 1
            assert estimate in amounts[min_rank - 1 : max_rank]


def test_activity_estimates_are_within_five_percent(spark, folder, postings):
    postings_by_month = defaultdict(list)
    for posting in postings:
        postings_by_month[
            posting["post_date"].year * 12 + posting["post_date"].month
        ].append(posting)

    def count_distinct(column: str, end_month: int, window_months: int = 1) -> int:
        return len(
            {
                (row["book_id"], row[column])
                for offset in range(window_months)
                for row in postings_by_month.get(end_month - offset, [])
            }
        )

    rows = rows_of(monthly_activity_estimates(spark, folder))
    assert len(rows) == len(postings_by_month)
    for month_end, count, *estimates in rows:
        month = month_end.year * 12 + month_end.month
        exact_counts = [
            *(
                count_distinct(column, month)
                for column in ("book_id", "tx_guid", "account_guid")
            ),
            count_distinct("account_guid", month, 12),
        ]
        assert count == len(postings_by_month[month])
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
