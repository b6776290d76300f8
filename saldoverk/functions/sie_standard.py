"""Record grammar of the SIE 4 standard: tags, fields and record order."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, when

from saldoverk.functions.columns import ColumnOrName, as_column
from saldoverk.functions.sie import PLAIN_FIELD, QUOTED_FIELD

# Regex patterns for each field type.
_CLOSED_QUOTE = r'"(?:\\"|[^"])*+"'
_TEXT = rf'(?:{_CLOSED_QUOTE}|[^ \t"{{}}]++)'
_NUMBER = r'(?:[0-9]++|"[0-9]++")'
_YEAR = r"(?:0|-[0-9]++)"
_DATE = r'(?:[0-9]{8}|"[0-9]{8}")'
_DATE_OR_EMPTY = rf'(?:{_DATE}|"")'
_MONTH = r"[0-9]{6}"
_AMOUNT = r"-?[0-9]++(?:\.[0-9]{1,2})?"
_QUANTITY = r'(?:-?[0-9]++(?:\.[0-9]++)?|"")'
_OBJECT = rf"{_NUMBER}[ \t]++{_TEXT}"
_OBJECTS = rf"\{{(?:[ \t]*+{_OBJECT})*+[ \t]*+\}}"

_POSTING_FIELDS = (
    [_NUMBER, _OBJECTS, _AMOUNT],
    [_DATE_OR_EMPTY, _TEXT, _QUANTITY, _TEXT],
)
_YEAR_BALANCE_FIELDS = ([_YEAR, _NUMBER, _AMOUNT], [_QUANTITY])
_OBJECT_BALANCE_FIELDS = ([_YEAR, _NUMBER, _OBJECTS, _AMOUNT], [_QUANTITY])
_MONTH_BALANCE_FIELDS = ([_YEAR, _MONTH, _NUMBER, _OBJECTS, _AMOUNT], [_QUANTITY])

# Tags for regular postings and for postings later added to or removed from a voucher.
POSTING_TAGS = ("#TRANS", "#RTRANS", "#BTRANS")

# The four record groups in their required order. Each maps a tag to its (required, optional) field patterns.
RECORD_GROUPS = [
    {"#FLAGGA": (["[01]"], [])},
    {
        "#PROGRAM": ([_TEXT, _TEXT], []),
        "#FORMAT": (['"?PC8"?'], []),
        "#GEN": ([_DATE], [_TEXT]),
        "#SIETYP": (["4"], []),
        "#PROSA": ([_TEXT], []),
        "#FTYP": ([_TEXT], []),
        "#FNR": ([_TEXT], []),
        "#ORGNR": (['"?[0-9]{6}-[0-9]{4}"?'], [_TEXT, _TEXT]),
        "#BKOD": ([_NUMBER], []),
        "#ADRESS": ([_TEXT], [_TEXT, _TEXT, _TEXT]),
        "#FNAMN": ([_TEXT], []),
        "#RAR": ([_YEAR, _DATE, _DATE], []),
        "#TAXAR": (["[0-9]{4}"], []),
        "#OMFATTN": ([_DATE], []),
        "#KPTYP": (['"?(?:BAS9[56]|EUBAS97|NE2007|BAS2[0-9]{3})"?'], []),
        "#VALUTA": (['"?[A-Z]{3}"?'], []),
    },
    {
        "#KONTO": ([_NUMBER, _TEXT], []),
        "#KTYP": ([_NUMBER, "[TSKI]"], []),
        "#ENHET": ([_NUMBER, _TEXT], []),
        "#SRU": ([_NUMBER, _NUMBER], []),
        "#DIM": ([_NUMBER, _TEXT], []),
        "#UNDERDIM": ([_NUMBER, _TEXT, _NUMBER], []),
        "#OBJEKT": ([_NUMBER, _TEXT, _TEXT], []),
    },
    {
        **dict.fromkeys(["#IB", "#UB", "#RES"], _YEAR_BALANCE_FIELDS),
        **dict.fromkeys(["#OIB", "#OUB"], _OBJECT_BALANCE_FIELDS),
        **dict.fromkeys(["#PSALDO", "#PBUDGET"], _MONTH_BALANCE_FIELDS),
        "#VER": ([_TEXT, _TEXT, _DATE], [_TEXT, _DATE_OR_EMPTY, _TEXT]),
        **dict.fromkeys(POSTING_TAGS, _POSTING_FIELDS),
        **dict.fromkeys(["{", "}"], ([], [])),
    },
]

# The checksum record appears at the start and end of a file and belongs to no group.
CHECKSUM_TAG = "#KSUMMA"

REQUIRED_TAGS = ("#FLAGGA", "#PROGRAM", "#FORMAT", "#GEN", "#SIETYP", "#FNAMN", "#RAR")

# Date field positions for each tag.
DATE_FIELDS = {
    "#GEN": [1],
    "#RAR": [2, 3],
    "#OMFATTN": [1],
    "#VER": [3, 5],
    "#TRANS": [4],
}


def record_fields(line: ColumnOrName) -> Column:
    """Split a line into raw fields, starting with the tag. An object list in braces counts as one field."""
    return regexp_extract_all(
        line,
        lit(rf'\{{(?:{_CLOSED_QUOTE}|[^"}}])*+\}}|{QUOTED_FIELD}|{PLAIN_FIELD}'),
        0,
    )


def parse_object_list(field: ColumnOrName) -> Column:
    """Extract each dimension and ID pair from an object list as a raw string."""
    return regexp_extract_all(field, lit(_OBJECT), 0)


def record_group(tag: ColumnOrName) -> Column:
    """Return the index of a tag's group in `RECORD_GROUPS`, or null if it has no group."""
    return coalesce(
        *(
            when(as_column(tag).isin(*tags), index)
            for index, tags in enumerate(RECORD_GROUPS)
        )
    )


def is_well_formed(line: ColumnOrName) -> Column:
    """Return whether a line has a known tag and matches that tag's field patterns."""
    record_patterns = []
    for group in [*reversed(RECORD_GROUPS), {CHECKSUM_TAG: ([], [_NUMBER])}]:
        for tag, (required, optional) in group.items():
            required_pattern = "".join(rf"[ \t]++{field}" for field in required)
            optional_pattern = "".join(
                rf"(?:[ \t]++{field}" for field in optional
            ) + ")?" * len(optional)
            record_patterns.append(rf"\Q{tag}\E{required_pattern}{optional_pattern}")
    return as_column(line).rlike(rf"^[ \t]*+(?:{'|'.join(record_patterns)})[ \t]*+\z")
