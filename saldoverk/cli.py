"""Run the year-end export or a ready-made query from a shell or with spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from saldoverk.functions.accounts import VAT_CODES
from saldoverk.functions.money import format_amount
from saldoverk.jobs.closing import ExportOptions
from saldoverk.jobs.year_end import (
    Export,
    export_book_folder,
    export_saved_books,
    export_year_end,
)
from saldoverk.operators.headers import corrected_headers
from saldoverk.operators.periods import fiscal_years
from saldoverk.plans.catalog import discover_queries
from saldoverk.session import build_session
from saldoverk.sources.books import Books, read_books
from saldoverk.sources.loose_files import scan_book_files, scan_headers


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="saldoverk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    export = subparsers.add_parser(
        "export", help="write every book's CSV reports and SIE documents"
    )
    source = export.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--landed", metavar="FOLDER", help="books landed as book_<table>.parquet"
    )
    source.add_argument(
        "--uploads",
        metavar="FOLDER",
        help="the same folder, taking books from its book_files table",
    )
    source.add_argument(
        "--sqlite",
        metavar="PATH",
        nargs="+",
        help="SQLite files named <book>.<extension>",
    )
    source.add_argument(
        "--folder",
        metavar="FOLDER",
        help="SQLite files and headers; unreadable ones are reported",
    )
    export.add_argument("--output", metavar="FOLDER", required=True)
    export.add_argument(
        "--headers",
        metavar="PATH",
        nargs="+",
        help="<book>_header.se files, in place of book_headers",
    )
    export.add_argument(
        "--year",
        type=int,
        help="the year in which the fiscal year ends, in place of book_periods",
    )
    export.add_argument(
        "--end-month",
        type=int,
        choices=range(1, 13),
        default=12,
        metavar="MONTH",
        help="with --year",
    )
    export.add_argument(
        "--correct-headers",
        action="store_true",
        help="write the #RAR lines from the years exported",
    )
    export.add_argument(
        "--books", metavar="ID", nargs="+", help="export only these companies"
    )
    export.add_argument(
        "--match", choices=["best", "all"], default="best", help="invoices per split"
    )
    export.add_argument(
        "--denominator",
        choices=["quantity_denom", "value_denom"],
        default="quantity_denom",
    )
    export.add_argument(
        "--vat-codes", metavar="CODE", type=int, nargs="+", default=VAT_CODES
    )

    query = subparsers.add_parser(
        "query", help="run a ready-made query over landed books"
    )
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--landed", metavar="FOLDER", required=True)
    query.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing its start",
    )

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def _load_books_to_export(spark: SparkSession, args: argparse.Namespace) -> Books:
    books = (
        scan_book_files(spark, args.sqlite)
        if args.sqlite
        else read_books(spark, args.landed or args.uploads)
    )
    if args.headers:
        books = books.replace(headers=scan_headers(spark, args.headers))
    if args.year:
        books = books.replace(
            periods=fiscal_years(books.headers, args.year, args.end_month)
        )
    if args.correct_headers:
        books = books.replace(headers=corrected_headers(books.headers, books.periods))
    return books.only(args.books) if args.books else books


def _write_export(spark: SparkSession, args: argparse.Namespace) -> Export:
    options = ExportOptions(args.match, args.denominator, args.vat_codes)
    if args.folder:
        periods = fiscal_years(
            scan_headers(spark, args.folder), args.year, args.end_month
        )
        return export_book_folder(args.folder, periods, args.output, options)
    books = _load_books_to_export(spark, args)
    if args.uploads:
        return export_saved_books(
            books.files, books.headers, books.periods, args.output, options
        )
    return export_year_end(books, args.output, options)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    export = _write_export(spark, args)
    amount_cols = ("assets", "equity_liabilities", "computed_result", "net_result")
    totals = export.findings("year_totals").withColumns(
        {name: format_amount(name, grouped=True) for name in amount_cols}
    )
    totals.orderBy("book_id", "year_code").show()
    print(export.path)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = discover_queries()[args.name](spark, args.landed)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "export" and args.sqlite and not (args.headers and args.year):
        parser.error("--sqlite needs --headers and --year")
    if args.command == "export" and args.folder:
        if not args.year or args.headers or args.correct_headers or args.books:
            parser.error(
                "--folder needs --year, and takes all its books and headers as they are"
            )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("saldoverk").setLevel(logging.INFO)
    handler = _run_export if args.command == "export" else _run_query
    handler(build_session(), args)
