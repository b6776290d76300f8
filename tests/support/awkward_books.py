"""Generate random books from small pools of edge-case values, so that rare cases and collisions occur often.

The malformed strings, dates and codes are synthetic.
"""

from datetime import date
from random import Random

from tests.support.books import Book, Tables, merged, build_sqlite_file, make_upload

BOOK_IDS = [
    "007",
    "",
    "a/b=c %41",
    "Åsa*[x]",
    "_hidden",
    "null",
    "no header",
    "no year",
    "7",
]

TEXTS = [
    *(
        None,
        "",
        " ",
        "Hyra",
        " hyra ",
        "HYRA",
        "Hy\nra",
        "Zeta",
        "alfa",
        "Älg",
        "Åke",
        "Örn",
        "null",
    ),
    *(
        '5" disk',
        '"',
        '""',
        "a,b",
        "back\\slash",
        "ends\\",
        '\\"',
        "\r",
        "a\r\nb",
        "\ttab",
        "#VER",
        "nul\0",
    ),
    *('} 9.99 20240101 "x', "} 1.00 20240101 ", "{}", "%s %d", "long " * 410),
]
UNICODE_TEXTS = [
    "10 €",
    "smør",
    "a\u030a",
    "\U0001f600",
    "\uffff",
    "\u2028",
    "\x85",
    "\ufeffmark",
    "§",
]

DAYS = [
    "2021-03-01",
    "2022-12-31",
    "2023-01-01",
    "2023-06-15",
    "2023-12-31",
    "2024-01-01",
    "2024-01-31",
]
DAYS += [
    "2024-02-29",
    "2024-03-01",
    "2024-03-31",
    "2024-04-30",
    "2024-05-01",
    "2024-12-31",
    "2025-01-01",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "okänt",
        "2024-02-30 10:00:00",
        "01/02/2024",
        "2024-1-5",
        "2024-01-1 ",
        "0000-01-01",
        "2024",
    ),
    *(
        "1970-01-01 00:00:00",
        "1582-10-10",
        "2024-\n03-01",
        "20-24-03-01",
        " 2024-03-01",
        "9999-12-31",
        "٢٠٢٤٠١٠١",
    ),
]

CODES = [
    "1510",
    "1650",
    "1910",
    "1930",
    "1999",
    "2000",
    "2440",
    "2611",
    "2612",
    "2613",
    "2641",
    "2650",
    "2999",
]
CODES += ["3000", "3010", "3999", "4010", "5010", "7999", "8999"]
EDGE_CASE_CODES = [
    *(
        None,
        "",
        " \n",
        "abc",
        "1930-2",
        "1930\r",
        "\t1930",
        "1e3",
        ".5",
        "1234567890",
        "19 30",
    ),
    *(
        " 1930 ",
        "01930",
        "1930.7",
        "1930.",
        "19\n30",
        "+1510",
        "-150",
        "-0",
        "19301",
        "999999999",
    ),
]

NUMBERS = [
    None,
    "",
    "",
    "1",
    "001",
    "2",
    " 2 ",
    "5",
    "9\n",
    "9",
    'K"1',
    "k\\",
    "999999999999999999",
    "1" * 19,
]
NAMES = [
    None,
    "",
    " ",
    "A",
    "b",
    "Ab",
    "Åke AB",
    "åkeab",
    "Ake AB",
    "Åke\tAB\r\n",
    "Åkee AB",
    "Åke HB",
    "kÅe AB",
]

PERIODS = [
    [
        (0, date(2024, 1, 1), date(2024, 12, 31)),
        (-1, date(2023, 1, 1), date(2023, 12, 31)),
    ],
    [
        (0, date(2023, 5, 1), date(2024, 4, 30)),
        (-2, date(2021, 1, 1), date(2021, 12, 31)),
    ],
    [
        (0, date(2024, 1, 15), date(2024, 3, 15)),
        (-1, date(2023, 1, 1), date(2024, 1, 31)),
    ],
    [
        (1, date(2024, 1, 1), date(2024, 12, 31)),
        (0, date(2023, 1, 1), date(2023, 12, 31)),
    ],
    [
        (0, date(2024, 3, 20), date(2024, 3, 10)),
        (-1, date(2023, 12, 31), date(2023, 1, 1)),
    ],
    [(0, date(2022, 7, 1), date(2024, 12, 31))],
]

HEADERS = [
    "",
    "#FLAGGA 0\r\n#RAR 0 20240101 20241231\r#RAR 0 20230101 20231231\n\n",
    '#FNAMN "A \\"B\\" C"x  y\t""\n  "#RAR" "-1" 20230101\t20231231 more\n#PROSA "open \\"\nnote a\\"b "',
    '#KONTO 1 "in the header"\n#TRANS 1930 {} 5.00 20240101 ""\n#RAR -0 20240230 20241231\n#RAR 00 20240115 20240315',
    "\ufeff#FLAGGA 0\n#rar 0 20240101 20241231\n \t\n",
]


def _random_timestamp(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_DATES)
    day = rng.choice(DAYS)
    hour = rng.choice(["00", "10", "23"])
    return rng.choice([f"{day} {hour}:59:00", f"{day.replace('-', '')}{hour}5900", day])


def _populate_book(book: Book, rng: Random, texts: list) -> None:
    def random_foreign_key(prefix: str, count: int) -> str | None:
        return (
            rng.choice([None, "", "gone"])
            if rng.random() < 0.08
            else f"{prefix}{rng.randrange(count)}"
        )

    codes = CODES + rng.sample(EDGE_CASE_CODES, 8)
    for index, code in enumerate(codes):
        account_type = rng.choice([None, "", "ASSET", "INCOME", "EXPENSE", "income"])
        parent_guid = rng.choice([random_foreign_key("a", len(codes)), f"a{index + 1}"])
        book.add(
            "accounts",
            guid=f"a{index}",
            name=rng.choice(texts),
            account_type=account_type,
            code=code,
            parent_guid=parent_guid,
        )
    for table, indices in [("customers", range(6)), ("vendors", range(5, 11))]:
        for index in indices:
            book.add(
                table,
                guid=f"p{index}",
                id=rng.choice(NUMBERS),
                name=rng.choice(NAMES + texts[-2:]),
            )
    for index in range(60):
        tx_guid = f"t{index}"
        book.add(
            "transactions",
            guid=tx_guid,
            num=rng.choice([None, "x", *NUMBERS]),
            post_date=_random_timestamp(rng),
            enter_date=_random_timestamp(rng),
            description=rng.choice(texts),
        )
        # Generate splits from a small set of seeded templates so that duplicates and reversals are likely.
        template_rng = Random(rng.randrange(25))
        sign = rng.choice([1, 1, -1])
        lot_guid = random_foreign_key("lot", 20)
        value = template_rng.choice([0, 1, 2, 5, 125, 2675, 10000, 10000, 3 * 10**9])
        for split_index in range(template_rng.choice([0, 1, 2, 2, 2, 2, 3, 6])):
            denominator = template_rng.choice(
                [100] * 8 + [1000, 1000, 3, -100, 10**7, 0, None]
            )
            account_guid = f"a{template_rng.choice([0, 6, *range(len(codes))])}"
            book.add(
                "splits",
                guid=f"s{rng.randrange(10**6)}-{index}",
                tx_guid=tx_guid if rng.random() < 0.97 else random_foreign_key("t", 60),
                account_guid=(
                    account_guid
                    if rng.random() < 0.8
                    else random_foreign_key("a", len(codes))
                ),
                lot_guid=(
                    lot_guid
                    if split_index == 0
                    else rng.choice([None, None, None, random_foreign_key("lot", 20)])
                ),
                memo=rng.choice(texts),
                value_num=(
                    None if rng.random() < 0.02 else sign * value * (-1) ** split_index
                ),
                quantity_denom=denominator,
                value_denom=rng.choice([denominator] * 4 + [100, 0, None]),
            )
        if rng.random() < 0.35:
            post_txn = rng.choice([tx_guid] * 4 + [random_foreign_key("t", 60)])
            book.add(
                "invoices",
                guid=f"i{index}",
                id=rng.choice(NUMBERS),
                post_txn=post_txn,
                post_lot=lot_guid,
                owner_guid=random_foreign_key("p", 11),
            )


def generate_edge_case_books(seed: int) -> Tables:
    """Generate books with overlapping GUIDs. Some also have an uploaded SQLite file with different content."""
    rng, books = Random(seed), []
    for index, book_id in enumerate(BOOK_IDS):
        texts = TEXTS + UNICODE_TEXTS if index % 3 == 0 else TEXTS
        book = Book(
            book_id,
            None if book_id == "no header" else HEADERS[(index + seed) % len(HEADERS)],
            years=(),
        )
        for year_code, start, end in PERIODS[index % len(PERIODS)]:
            if book_id != "no year" or year_code:
                book.add("periods", year_code=year_code, start_date=start, end_date=end)
        _populate_book(book, rng, texts)
        for table in ("transactions", "splits"):
            book[table] += rng.choices(book[table], k=10)
        if index % 2:
            uploaded_book = Book(book_id)
            _populate_book(uploaded_book, rng, texts)
            book["files"].append(
                make_upload(-index, book_id, 1, build_sqlite_file(uploaded_book))
            )
        books.append(book)
    return merged(*books, Book("empty"))
