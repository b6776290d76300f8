"""Maintain a table of monthly account totals incrementally, without rescanning old postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit

from saldoverk.functions.money import MONEY_SUM
from saldoverk.operators.vat import month_totals
from saldoverk.scratch import materialize
from saldoverk.sinks.keyed_table import KeyedTable

_KEYS = ["book_id", "code", "month"]
_SUM_COLUMN_TYPES = {
    "debit": MONEY_SUM,
    "credit": MONEY_SUM,
    "posting_count": "bigint",
    "load_count": "bigint",
}

UNDATED_LOAD = "undated"


class MonthTotals:
    """Exact debit and credit totals per book, code and month. Backdated postings update their posting month."""

    def __init__(self, spark: SparkSession, root: str):
        totals_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _SUM_COLUMN_TYPES.items()
        )
        self._table = KeyedTable(
            spark, root, f"book_id string, code int, month date, {totals_ddl}", _KEYS
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def applied_loads(self) -> list[str]:
        return self._table.folder.labels()

    def apply(self, load_id: str, postings: DataFrame) -> bool:
        """Add a load of postings. Returns False without making changes if `load_id` was already applied."""
        return not self._table.has_applied(load_id) and self._add(
            load_id, materialize(month_totals(postings))
        )

    def catch_up(self, postings: DataFrame) -> None:
        """Backfill historical postings as one load per entry year, in order, with undated postings last.

        Requires the `entered_on` detail column. Postings are scanned once regardless of the number of loads.
        """
        load_col = coalesce(date_format("entered_on", "yyyy"), lit(UNDATED_LOAD))
        totals = materialize(
            month_totals(postings.withColumn("load", load_col), "load"),
            partition_by=["load"],
        )
        # Only the load IDs are collected to the driver: one per calendar year.
        for load_id in sorted(
            row.load for row in totals.select("load").distinct().collect()
        ):
            self._add(load_id, totals.filter(col("load") == load_id).drop("load"))

    def _add(self, load_id: str, totals: DataFrame) -> bool:
        return self._table.add(totals.withColumn("load_count", lit(1)), load_id)
