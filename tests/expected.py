"""Helpers for computing expected results in DuckDB and comparing them with DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from doorplate.jobs import sql

CHUNK_PATTERN = "flatfile.chunk_*.parquet"


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    conn = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return conn


def run_named_query(conn: duckdb.DuckDBPyConnection, name: str) -> pa.Table:
    """Run one of the library's SQL statements by name and return the result."""
    return pa.table(conn.sql(sql.build_statement(name)))


def read_all_parquet(folder: str | Path) -> pa.Table:
    """Read all Parquet files under ``folder``, including hidden ones, as an external reader would."""
    return pa.table(
        duckdb.connect().read_parquet(f"{folder}/**/*.parquet", hive_partitioning=False)
    )


def read_chunk_files(folder: str | Path) -> pa.Table:
    """Read the chunk files using only their filename pattern, as an external reader would."""
    return pa.table(duckdb.connect().read_parquet(f"{folder}/{CHUNK_PATTERN}"))


def assert_tables_equal(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles are compared with a tolerance."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    assert [_normalise_type(field.type) for field in actual_table.schema] == [
        _normalise_type(field.type) for field in expected_table.schema
    ]
    assert_rows_equal(to_tuples(actual_table), to_tuples(expected_table))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both sides contain the same rows, including duplicates, in any order."""
    rows = to_tuples(actual.toArrow()) if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(rows, key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or _rows_close(left, right), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalise_type(data_type: pa.DataType) -> str:
    return (
        "list"
        if pa.types.is_nested(data_type)
        else str(data_type).removeprefix("large_")
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = repr(
        [float if isinstance(value, float) else value for value in row]
    )
    return non_float_key, [value for value in row if isinstance(value, float)]


def _rows_close(left: tuple, right: tuple) -> bool:
    def values_close(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8)
                or math.isnan(a)
                and math.isnan(b)
            )
        return a == b

    return len(left) == len(right) and all(map(values_close, left, right))
