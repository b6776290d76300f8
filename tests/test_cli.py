"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from saldoverk.cli import main
from tests.support.books import build_sqlite_file
from tests.support.comparing import rows_of
from tests.support.example_book import EXPECTED_DOCUMENT, HEADER, example_book
from tests.support.files import read_file_bytes


def test_exports_sqlite_files_for_selected_company_and_year(
    spark, tmp_path, output, capsys
):
    for book_id in ("aa", "bb"):
        (tmp_path / f"{book_id}.sqlite").write_bytes(build_sqlite_file(example_book()))
        (tmp_path / f"{book_id}_header.se").write_bytes(
            HEADER.replace("2024", "2019").encode()
        )
    source_args = [
        "--sqlite",
        f"{tmp_path}/*.sqlite",
        "--headers",
        str(tmp_path),
        "--correct-headers",
    ]
    main(
        ["export", *source_args, "--year", "2024", "--books", "aa", "--output", output]
    )
    export_path = Path(capsys.readouterr().out.splitlines()[-1])
    assert read_file_bytes(
        export_path / "sie_cp437/book_id=aa"
    ) == EXPECTED_DOCUMENT.encode("cp437")
    assert not list(export_path.glob("*/book_id=bb"))


def test_folder_export_logs_and_skips_unreadable_files(
    spark, tmp_path, output, capsys, caplog
):
    (tmp_path / "aa.sqlite").write_bytes(build_sqlite_file(example_book()))
    (tmp_path / "aa_header.se").write_bytes(HEADER.encode())
    (tmp_path / "letter.txt").write_text("Not a book. " * 20)
    main(["export", "--folder", str(tmp_path), "--year", "2024", "--output", output])
    export_path = Path(capsys.readouterr().out.splitlines()[-1])
    assert read_file_bytes(export_path / "sie/book_id=aa").decode() == EXPECTED_DOCUMENT
    assert "letter.txt of book letter is unreadable" in caplog.text


def test_query_result_is_written_as_parquet(spark, landed, output):
    main(
        ["query", "net_result", "--landed", landed(example_book()), "--output", output]
    )
    assert rows_of(spark.read.parquet(output)) == [
        ("ex", -1, -40000),
        ("ex", 0, -72000),
    ]


def test_lists_queries_with_descriptions(capsys):
    main(["list"])
    assert (
        "trial_balance: Opening, debit, credit and closing" in capsys.readouterr().out
    )


def test_sqlite_export_requires_headers_and_year(output):
    with pytest.raises(SystemExit):
        main(["export", "--sqlite", "aa.sqlite", "--output", output])
