"""Account code parsing and classification for the Swedish chart of accounts.

Reports classify an account by its code alone, never by its type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

from saldoverk.functions.columns import ColumnOrName, as_column
from saldoverk.functions.text import extract_integer, strip_newlines

# Exclusive upper bounds for asset codes and balance sheet codes, respectively.
FIRST_LIABILITY_CODE = 2000
FIRST_RESULT_CODE = 3000

RECEIVABLES_CODE = 1510
PAYABLES_CODE = 2440

# Inclusive account code ranges.
CASH_CODES = (1900, 1999)
SALES_CODES = (3000, 3999)
COST_CODES = (4000, 7999)

# Accounts included in the monthly VAT report.
VAT_CODES = (1650, 2611, 2612, 2614, 2641, 2645, 2650)


def parse_account_code(text: ColumnOrName) -> Column:
    """Parse a manually entered account code, or return null: ' 1930 ', '01930' and '1930.7' all give 1930."""
    return extract_integer(
        strip_newlines(text), r"^ *([+-]?[0-9]{1,9})(?:\.[0-9]*)? *\z"
    )


def is_balance_code(code: ColumnOrName = "code") -> Column:
    """Return whether the code is a balance sheet account, whose balance carries forward between years."""
    return as_column(code) < FIRST_RESULT_CODE


def is_result_code(code: ColumnOrName = "code") -> Column:
    """Return whether the code is a profit and loss account, whose balance resets to zero each year."""
    return as_column(code) >= FIRST_RESULT_CODE


def is_code_in_range(bounds: tuple[int, int], code: ColumnOrName = "code") -> Column:
    return as_column(code).between(*bounds)


def statement_type(code: ColumnOrName = "code") -> Column:
    """Classify an account code as 'balance' or 'result'."""
    return when(is_balance_code(code), "balance").otherwise("result")
