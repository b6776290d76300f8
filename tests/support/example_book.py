"""A synthetic book with nine transactions and its hand-computed expected SIE document."""

from tests.support.books import Book

HEADER = """\
#FLAGGA 0
#FORMAT PC8
#SIETYP 4
#FNAMN "Exempel AB"
#RAR 0 20240101 20241231
#RAR -1 20230101 20231231
"""

EXPECTED_DOCUMENT = HEADER + """
#KONTO 1510 "Kundfordringar"
#KONTO 1930 "Företagskonto"
#KONTO 2081 "Aktiekapital"
#KONTO 2440 "Leverantörsskulder"
#KONTO 2611 "Utgående moms"
#KONTO 2641 "Ingående moms"
#KONTO 3010 "Försäljning"
#KONTO 4010 "Inköp"

#IB 0 1510 0.00
#IB 0 1930 25500.00
#IB 0 2081 -25000.00
#IB 0 2440 0.00
#IB 0 2611 -100.00
#IB 0 2641 0.00
#IB -1 1510 0.00
#IB -1 1930 25000.00
#IB -1 2081 -25000.00
#IB -1 2440 0.00
#IB -1 2611 0.00
#IB -1 2641 0.00

#UB 0 1510 0.00
#UB 0 1930 26640.00
#UB 0 2081 -25000.00
#UB 0 2440 -250.00
#UB 0 2611 -330.00
#UB 0 2641 50.00
#UB -1 1510 0.00
#UB -1 1930 25500.00
#UB -1 2081 -25000.00
#UB -1 2440 0.00
#UB -1 2611 -100.00
#UB -1 2641 0.00

#RES 0 3010 -920.00
#RES 0 4010 200.00
#RES -1 3010 -400.00
#RES -1 4010 0.00

#DIM 8 Kund
#DIM 9 Leverantör
#DIM 10 Faktura

#OBJEKT 8 "000001" "Kund: Åkerlund AB"
#OBJEKT 9 "000007" "Leverantör: Björk & Co"
#OBJEKT 10 "K1" "Kundfaktura: #K1"
#OBJEKT 10 "V1" "Leverantörsfaktura: #V1"

#VER A 1 20240101 "Faktura"
{
#TRANS 1510 {"8" "000001" "10" "K1"} 1250.00 20240101 ""
#TRANS 2611 {"8" "000001" "10" "K1"} -250.00 20240101 ""
#TRANS 3010 {"8" "000001" "10" "K1"} -1000.00 20240101 "Konsult"
}
#VER A 2 20240120 "Retur"
{
#TRANS 1930 {} -100.00 20240120 ""
#TRANS 2611 {} 20.00 20240120 ""
#TRANS 3010 {} 80.00 20240120 ""
}
#VER A 3 20240229 "Betalning"
{
#TRANS 1510 {"8" "000001" "10" "K1"} -1250.00 20240229 ""
#TRANS 1930 {} 1250.00 20240229 ""
}
#VER A 4 20240229 "Varuinköp"
{
#TRANS 2440 {"9" "000007" "10" "V1"} -250.00 20240229 ""
#TRANS 2641 {"9" "000007" "10" "V1"} 50.00 20240229 ""
#TRANS 4010 {"9" "000007" "10" "V1"} 200.00 20240229 ""
}
#VER A 5 20241231 "Okänd"
{
#TRANS 1930 {} -10.00 20241231 ""
}
"""

ACCOUNTS = {
    1510: ("Kundfordringar", "RECEIVABLE"),
    1930: ("Företagskonto", "BANK"),
    2081: ("Aktiekapital", "EQUITY"),
    2440: ("Leverantörsskulder", "PAYABLE"),
    2611: ("Utgående moms", "LIABILITY"),
    2641: ("Ingående moms", "ASSET"),
    3010: ("Försäljning", "INCOME"),
    4010: ("Inköp", "EXPENSE"),
    6570: ("Bankkostnader", "EXPENSE"),
    "": ("Obalans", "BANK"),
}


def example_book(book_id: str = "ex") -> Book:
    book = Book(book_id, HEADER)
    for code, (name, account_type) in ACCOUNTS.items():
        book.add(
            "accounts",
            guid=f"a{code}",
            name=name,
            account_type=account_type,
            code=str(code),
        )
    book.post(
        "t1",
        "2022-06-01",
        (1930, 25000),
        (2081, -25000),
        num="1",
        description="Aktiekapital",
    )
    book.post(
        "t2",
        "2023-12-31",
        (1930, 500),
        (3010, -400),
        (2611, -100),
        description="Kontantförsäljning",
    )
    book.post(
        "t3",
        "2024-01-01",
        (1510, 1250, "lot1"),
        (3010, -1000),
        (2611, -250),
        num="K1",
        description="Faktura",
    )
    book.post(
        "t4", "2024-02-29", (1930, 1250), (1510, -1250, "lot1"), description="Betalning"
    )
    book.post(
        "t5",
        "2024-02-29 08:00:00",
        (4010, 200),
        (2641, 50),
        (2440, -250, "lot2"),
        description="Varu\ninköp",
    )
    book.post(
        "t6", "2024-01-20", (3010, 80), (2611, 20), (1930, -100), description="Retur"
    )
    book.post("t7", "2024-12-31 23:59:59", (1930, -10), ("", 10), description="Okänd")
    book.post("t8", "2025-01-01 00:00:00", (6570, 5), (1930, -5), description="Avgift")
    book.post("t9", "2024-05-05", description="Tom")
    book.row("splits", "t3-2")["memo"] = "Konsult"
    book.add(
        "invoices", guid="i1", id="K1", post_txn="t3", post_lot="lot1", owner_guid="c1"
    )
    book.add(
        "invoices", guid="i2", id="V1", post_txn="t5", post_lot="lot2", owner_guid="v1"
    )
    book.add("customers", guid="c1", id="000001", name="Åkerlund AB")
    book.add("vendors", guid="v1", id="000007", name="Björk & Co")
    return book
