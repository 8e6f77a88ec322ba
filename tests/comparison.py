"""Helpers for comparing job output with reference SQL or expected rows."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run DuckDB SQL with each Parquet file or directory in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_to_naive_utc, row))
        for row in zip(*(c.to_pylist() for c in table.columns))
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding errors."""
    actual_rows = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, sql: str, folder: Path | str) -> None:
    expected = run_sql(sql, folder)
    assert result.columns == expected.column_names
    assert_rows_equal(result, to_tuples(expected))


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        "float" if isinstance(value, float) else repr(value) for value in row
    ]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact_values, rounded_floats


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-9)
    return one == other
