"""Helpers for comparing results regardless of row order."""

import os
from collections import Counter
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from saldoverk.plans.definitions import build_definition_sql
from saldoverk.sources.books import landed_path
from saldoverk.sources.schemas import TABLE_SCHEMAS


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def open_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each landed table in the folder."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        if Path(landed_path(folder, table)).exists():
            connection.read_parquet(landed_path(folder, table)).create_view(
                f"book_{table}"
            )
    return connection


def run_sql_definition(name: str, folder: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in the folder."""
    with open_duckdb(folder) as connection:
        return connection.sql(build_definition_sql(name)).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(a: tuple, b: tuple) -> bool:
    return all(
        (
            isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(x, float) and isinstance(y, float)
            else x == y
        )
        for x, y in zip(a, b)
    )


def describe_differences(actual: pa.Table, expected: pa.Table) -> str:
    """Summarize differences in columns or rows, including duplicate counts. Return an empty string if they match."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    actual_counts = Counter(_to_tuples(actual))
    expected_counts = Counter(_to_tuples(expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_non_float_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_non_float_key)
    if len(extra) == len(missing) and all(map(_rows_approx_equal, extra, missing)):
        return ""
    return f"{len(extra)} unexpected rows, such as {extra[:2]}; {len(missing)} missing, such as {missing[:2]}"


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    differences = describe_differences(*tables)
    assert not differences, differences


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = _to_tuples((df.selectExpr(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
