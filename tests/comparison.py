"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from swipeguard.sources.datasets import INPUT_SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            if Path(table_path(data_dir, table_name)).exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
                )
        return pa.table(connection.sql(query))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and float error from summation order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(map(_same_value, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
