"""Test helpers for comparing results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tierlake.sources.tables import TABLE_SCHEMAS, table_path


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(tables_dir, name)
        connection.read_parquet(
            f"{path}/*.parquet" if Path(path).is_dir() else path
        ).create_view(name)
    return connection


def rows_of(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding error."""
    got, wanted = (
        sorted(
            rows_of(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for got_row, wanted_row in zip(got, wanted):
        is_equal = got_row == wanted_row or (
            len(got_row) == len(wanted_row)
            and all(map(_values_equal, got_row, wanted_row))
        )
        assert is_equal, f"got {got_row}\nexpected {wanted_row}"
    assert len(got) == len(wanted), f"got {len(got)} rows, expected {len(wanted)}"


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the result of running ``sql`` in DuckDB."""
    actual = df.toArrow()
    expected = connect(tables_dir).sql(sql).to_arrow_table()
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}\nexpected {expected_schema}"
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def _to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return repr(non_float_values), [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (math.isnan(got) and math.isnan(wanted)) or math.isclose(
            got, wanted, rel_tol=1e-9, abs_tol=1e-9
        )
    return got == wanted
