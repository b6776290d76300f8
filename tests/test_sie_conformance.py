"""Test that each corruption of a valid SIE document is reported on the correct line. The documents are synthetic."""

import pytest

from saldoverk.operators.sie_conformance import SEVERITIES, check_documents
from saldoverk.plans.sie.queries import sie_conformance_check
from tests.support.comparing import run_sql_definition, rows_of

VALID_DOCUMENT = """\
#FLAGGA 0
#PROGRAM "Exempel \\"Bok\\"" 1.0
#FORMAT PC8
#GEN 20250131
#SIETYP 4
#FNAMN "Exempel AB"
  #RAR\t0\t20240101\t20241231
#KPTYP BAS2020

#KONTO 1930 Bank
#KONTO 3010 "Försäljning"
#DIM 8 Kund
#OBJEKT 8 "k} 1" "Kund: Å"
#IB 0 1930 5.00
#UB 0 1930 15.00
#UB -1 1930 5.00
#RES 0 3010 -10
#VER A 1 20240229 "Kassa"
{
#TRANS 1930 {} 10.00
#TRANS 3010 {"8" "k} 1"} -10.00 20240229 "{a} 1.00"
}
#VER A 2 20241231
{
}"""

CHECKSUMMED_DOCUMENT = (
    VALID_DOCUMENT.replace("#FLAGGA 0", "#FLAGGA 0\n#KSUMMA") + "\n#KSUMMA 1234567"
)

# Map each case name to (original text, replacement text, expected violations).
CORRUPTION_CASES = {
    "none": ("", "", []),
    "windows line ends": ("\n", "\r\n", []),
    "note": ("#KPTYP BAS2020", "kom ihåg", [(8, "not_a_record")]),
    "new tag": ("#KPTYP", "#NYHET", [(8, "unknown_tag")]),
    "unknown chart": ("BAS2020", "EGEN", [(8, "malformed_record")]),
    "open quote": ('"Exempel AB"', '"Exempel AB', [(6, "malformed_record")]),
    "final backslash": ('"Kassa"', '"Kassa\\"', [(18, "malformed_record")]),
    "three decimals": ("{} 10.00", "{} 10.000", [(20, "malformed_record")]),
    "no such day": ("20250131", "20250230", [(4, "impossible_date")]),
    "tab in text": ("Kassa", "Kas\tsa", [(18, "control_character")]),
    "euro": ("Kassa", "10 €", [(18, "outside_code_page")]),
    "no format": ("#FORMAT PC8", "", [(0, "missing_record")]),
    "account too early": (
        '#FNAMN "Exempel AB"',
        '#KONTO 1 X\n#FNAMN "Exempel AB"',
        [(7, "record_order")],
    ),
    "no brace": ('"Kassa"\n{', '"Kassa"', [(19, "voucher_structure")]),
    "cut off": ("20241231\n{\n}", "20241231\n{", [(23, "voucher_structure")]),
    "same number": ("#VER A 2", "#VER A 1", [(23, "voucher_numbering")]),
    "other series": ("#VER A 2", "#VER B 1", []),
    "same number after another series": (
        "#VER A 2",
        "#VER B 1 20240301\n{\n}\n#VER A 1",
        [(26, "voucher_numbering")],
    ),
    "subdimension": ("#DIM 8 Kund", "#DIM 1 Område\n#UNDERDIM 8 Kund 1", []),
    "subdimension of nothing": (
        "#DIM 8 Kund",
        "#UNDERDIM 8 Kund 1",
        [(12, "undeclared")],
    ),
    "checksum": (VALID_DOCUMENT, CHECKSUMMED_DOCUMENT, []),
    "junk checksum": (
        VALID_DOCUMENT,
        CHECKSUMMED_DOCUMENT.replace("1234567", "junk"),
        [(27, "malformed_record")],
    ),
    "checksum too early": (
        VALID_DOCUMENT,
        CHECKSUMMED_DOCUMENT.replace("}\n#KSUMMA 1234567", "#KSUMMA 1\n}"),
        [(2, "checksum_place")],
    ),
    "checksum announced late": (
        VALID_DOCUMENT,
        VALID_DOCUMENT.replace("#KPTYP BAS2020", "#KSUMMA") + "\n#KSUMMA 1",
        [(8, "checksum_place")],
    ),
    "checksum not announced": (
        VALID_DOCUMENT,
        f"{VALID_DOCUMENT}\n#KSUMMA 1",
        [(26, "checksum_place")],
    ),
    "checksum not given": ("#FLAGGA 0", "#FLAGGA 0\n#KSUMMA", [(2, "checksum_place")]),
    "unbalanced": (
        "{} 10.00",
        "{} 10.01",
        [(15, "figures_disagree"), (18, "unbalanced_voucher")],
    ),
    "next year": ("A 2 20241231", "A 2 20250101", [(23, "voucher_outside_year")]),
    "no account": (
        '#KONTO 3010 "Försäljning"',
        "",
        [(17, "undeclared"), (21, "undeclared")],
    ),
    "no dimension": ("#DIM 8 Kund", "", [(13, "undeclared")]),
    "no object": ('#OBJEKT 8 "k} 1"', '#OBJEKT 8 "k"', [(21, "undeclared")]),
    "name twice": ("#KPTYP BAS2020", "#FNAMN Annat", [(8, "repeated")]),
    "other closing": (
        "#UB -1 1930 5.00",
        "#UB -1 1930 4.00",
        [(15, "opening_not_carried")],
    ),
}


@pytest.fixture(scope="module")
def violations(spark) -> list[tuple]:
    lines = [
        (name, line_no, line)
        for name, (old, new, _) in CORRUPTION_CASES.items()
        for line_no, line in enumerate(
            VALID_DOCUMENT.replace(old, new).split("\n"), start=1
        )
    ]
    documents = spark.createDataFrame(
        lines, "book_id string, line_no long, line string"
    )
    return rows_of(check_documents(documents), "book_id", "line_no", "rule")


@pytest.mark.parametrize("name", CORRUPTION_CASES)
def test_violations_are_reported_on_expected_lines(violations, name):
    assert [
        (line_no, rule) for book_id, line_no, rule in violations if book_id == name
    ] == CORRUPTION_CASES[name][2]


def test_every_rule_is_exercised(violations):
    assert {rule for _, _, rule in violations} == set(SEVERITIES)


def test_conformance_check_validates_exported_files(spark, sample_folder):
    actual = sie_conformance_check(spark, sample_folder).filter(
        "rule = 'outside_code_page'"
    )
    expected = run_sql_definition("cp437_audit", sample_folder).to_pylist()
    assert rows_of(actual, "book_id", "line_no", "detail") == sorted(
        (row["book_id"], row["line_no"], row["bad_chars"]) for row in expected
    )
