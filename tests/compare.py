"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import json
import math
import os
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from viewtide.schemas import INPUT_SCHEMAS

UUID_PATTERN = re.compile("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timezone-aware UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        _cast_to_utc(table[name]).to_pylist() for name in columns or table.column_names
    ]
    return in_order(zip(*values))


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=_row_sort_key)


def _row_sort_key(row: tuple) -> list:
    key_values = [value for value in row if not isinstance(value, float | list | dict)]
    return [
        (type(value).__name__, value if value is not None else 0)
        for value in key_values
    ]


def assert_rows_equal(result, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual_rows = result if isinstance(result, list) else collect_sorted_rows(result)
    expected_rows = (
        in_order(expected)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for got, want in zip(actual_rows, expected_rows):
        assert _close(got, want), f"{got} != {want}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = os.path.join(data_dir, f"{name}.parquet")
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            if os.path.exists(path):
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, json_columns=()
) -> None:
    """Assert that columns, numeric types and rows match the query, parsing JSON columns first."""
    tables = [result.toArrow(), run_sql(sql, data_dir)]
    assert tables[0].column_names == tables[1].column_names
    for spark_column, duckdb_column in zip(*(table.columns for table in tables)):
        if pa.types.is_integer(spark_column.type) or pa.types.is_floating(
            spark_column.type
        ):
            assert spark_column.type == duckdb_column.type
    json_indices = [tables[0].column_names.index(name) for name in json_columns]

    def parse_json_columns(row: tuple) -> list:
        return [
            [json.loads(value)] if i in json_indices else value
            for i, value in enumerate(row)
        ]

    actual_rows, expected_rows = (
        list(map(parse_json_columns, collect_sorted_rows(table))) for table in tables
    )
    assert_rows_equal(in_order(actual_rows), expected_rows)


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, int | float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, list | tuple) and isinstance(want, list | tuple):
        return len(got) == len(want) and all(map(_close, got, want))
    return got == want
