"""Helpers for comparing Spark results with equivalent DuckDB SQL queries."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(snapshot_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a snapshot's Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(snapshot_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in sort_columns])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_tables_equal(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in (
        name for name in actual.column_names if not actual[name].equals(expected[name])
    ):
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_equal(actual_value, expected_value), (
                name,
                actual.take([index]).to_pylist(),
                expected.take([index]).to_pylist(),
            )


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Return a Counter of row tuples, optionally selecting ``columns`` if the input is a DataFrame."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def assert_rows(result_df: DataFrame, *expected: tuple) -> None:
    """Assert that rows match exactly, ignoring order. Pass dates as strings and decimals as ints or floats."""

    def normalize_value(value):
        return (
            float(value)
            if isinstance(value, Decimal)
            else str(value) if isinstance(value, date) else value
        )

    assert to_multiset(
        map(normalize_value, row) for row in result_df.collect()
    ) == to_multiset(expected)
