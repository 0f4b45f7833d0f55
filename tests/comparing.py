"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


@cache
def table(folder: str, name: str) -> list[dict]:
    """Read an input table as dicts. The result is shared across tests and must not be mutated."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps normalized to UTC."""
    return [
        {k: _normalize_value(v) for k, v in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in records(selected_df)), key=_row_sort_key
    )


def run_sql(folder: str, statement: str):
    """Run a DuckDB statement over the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, within floating-point tolerance."""
    actual_rows = rows(df)
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_row_sort_key
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL statement's result."""
    expected = run_sql(folder, statement)
    assert df.columns == expected.column_names
    assert_rows(df, (row.values() for row in expected.to_pylist()))


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return float(value) if isinstance(value, Decimal | Fraction) else value


def _row_sort_key(row: tuple):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-10, abs_tol=1e-12)
    return type(got) is type(want) and got == want
