"""Exact monetary amounts, summed at six decimal places and rounded half-even once on output.

Debit is positive and credit negative throughout.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, format_number, lit, try_divide, when

from saldoverk.functions.columns import ColumnOrName, as_column

MONEY = "decimal(28,6)"
MONEY_SUM = "decimal(38,6)"

# Maximum absolute total of a balanced voucher's postings, in currency units.
TOLERANCE = Decimal("0.001")


def amount(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide to six decimals, rounding half away from zero. Returns null for a null operand or zero denominator."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    # Fast path: nearly all amounts are in cents, and multiplying by 0.01 is much cheaper than decimal division.
    from_cents = (numerator * lit(Decimal("0.01"))).cast(MONEY)
    # These operand types make Spark round the quotient directly to six decimals, avoiding double rounding.
    quotient = try_divide(
        numerator.cast("decimal(38,0)"), denominator.cast("decimal(19,0)")
    )
    return when(denominator == 100, from_cents).otherwise(quotient.cast(MONEY))


def to_cents(value: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding half-even. Returns null on 64-bit overflow."""
    return (bround(value, 2) * 100).try_cast("bigint")


def cents_columns(*names: str) -> list[Column]:
    """Convert each named amount column to cents, aliased as `<name>_cents`."""
    return [to_cents(name).alias(f"{name}_cents") for name in names]


def to_millionths(value: ColumnOrName) -> Column:
    """Convert an amount to exact integer millionths, preserving sub-cent differences."""
    return (as_column(value) * 1_000_000).try_cast("bigint")


def format_amount(value: ColumnOrName, grouped: bool = False) -> Column:
    """Format an amount with two decimals and no negative zero. `grouped` adds commas as thousands separators."""
    rounded = bround(value, 2)
    return format_number(rounded, 2) if grouped else rounded.cast("string")


def is_imbalanced(balance: ColumnOrName, tolerance: Decimal = TOLERANCE) -> Column:
    return F.abs(balance) > lit(tolerance)


def sum_if(condition: ColumnOrName, value: ColumnOrName = "value") -> Column:
    """Sum the values of rows that match the condition, returning 0 if none match."""
    return coalesce(F.sum(when(as_column(condition), as_column(value))), lit(0))


def debit_and_credit(value: ColumnOrName = "value") -> list[Column]:
    """Return aggregates that sum positive values as `debit` and negative values as `credit`."""
    value = as_column(value)
    return [
        sum_if(value > 0, value).alias("debit"),
        sum_if(value < 0, value).alias("credit"),
    ]
