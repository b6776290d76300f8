"""Build the ledger, account figures and vouchers shared by all year-end outputs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from saldoverk.broadcasts import broadcast_if_small
from saldoverk.functions.accounts import VAT_CODES
from saldoverk.operators import journal, statements
from saldoverk.operators.ledger import MatchMode, document_ledger, ledger_and_rejects
from saldoverk.operators.objects import dimension_objects
from saldoverk.operators.periods import filter_current_year, get_current_years
from saldoverk.operators.postings import REJECTED_COLUMNS, Denominator
from saldoverk.operators.sie_records import document_lines
from saldoverk.scratch import materialize
from saldoverk.session import run_concurrently
from saldoverk.sources.books import Books


@dataclass(frozen=True)
class ExportOptions:
    """Export settings. See `ledger.match_invoices` for `match` and `postings.parse_splits` for `denominator`."""

    match: MatchMode = "best"
    denominator: Denominator = "quantity_denom"
    vat_codes: Collection[int] = VAT_CODES


DEFAULT_OPTIONS = ExportOptions()


@dataclass(frozen=True)
class Closing:
    """Year-end data for books with a header and a year 0. Source tables are joined once for all outputs."""

    headers: DataFrame
    periods: DataFrame
    ledger: DataFrame
    figures: DataFrame
    register: DataFrame
    rejected: DataFrame | None

    @classmethod
    def of(
        cls,
        books: Books,
        options: ExportOptions = DEFAULT_OPTIONS,
        whole_ledger: bool = False,
    ) -> Closing:
        """Build the year-end data. By default, the ledger keeps only what documents and statements need.

        With `whole_ledger`, the full ledger is kept and the same join produces the `rejected` rows for all books.
        """
        headers = books.only(get_current_years(books.periods)).headers
        periods = materialize(books.only(headers).periods)
        build_fn = ledger_and_rejects if whole_ledger else document_ledger
        ledger = materialize(
            build_fn(
                books.replace(periods=periods), options.match, options.denominator
            ),
            compact=True,
        )
        rejected = None
        if whole_ledger:
            rejected = (
                ledger.filter("reason IS NOT NULL").select(*REJECTED_COLUMNS).distinct()
            )
            ledger = ledger.filter("reason IS NULL").drop("reason", "raw_code")
        figures, register = run_concurrently(
            ledger.sparkSession,
            [
                lambda: materialize(
                    statements.compute_account_figures(
                        ledger, broadcast_if_small(periods)
                    )
                ),
                lambda: journal.number_vouchers(
                    journal.vouchers(filter_current_year(ledger))
                ),
            ],
        )
        return cls(headers, periods, ledger, figures, register, rejected)

    def document_lines(self) -> DataFrame:
        current_ledger = filter_current_year(self.ledger)
        return document_lines(
            headers=self.headers,
            chart=statements.build_chart_of_accounts(self.ledger),
            figures=self.figures,
            objects=dimension_objects(current_ledger),
            register=self.register,
            current_ledger=current_ledger,
        )
