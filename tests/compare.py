"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedgauge.queries.snapshot import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'"
                )
        return pa.table(connection.sql(sql))


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    return value


def _row_sort_key(row: tuple) -> list:
    """Sort by non-float values first, so that floating-point error can't misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [exact_values, [value for value in row if isinstance(value, float)]]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps normalized to UTC."""
    table = _as_arrow(result)
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_row_sort_key)


def _values_match(name: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        if name == "p_value":
            return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-300)
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: list[tuple] | DataFrame
) -> None:
    """Assert that the result has exactly the expected rows, in any order, within float tolerance."""
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sorted(expected, key=_row_sort_key)
    )
    actual_rows = collect_sorted_rows(result)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:20]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, result.schema.names, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{result.schema.names}: got {actual_row}, expected {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type).split("[")[0].removeprefix("large_")) for f in table.schema
    ]


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query output."""
    actual = _as_arrow(result)
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(actual, collect_sorted_rows(expected))
