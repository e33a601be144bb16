"""Column-level profiling of raw staging values. All rows are included, even duplicates and invalid rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.sql import explode_rows, is_in, literal, quote
from farehouse.operators.casting import ColumnTypes, columns_by_type
from farehouse.rides import CAST_TYPES, LENGTH_LIMITS, MISSING_TOKENS, RIDE_COLUMNS
from farehouse.sources.scratch import create_local_df


def _value_counts(staged: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count rows (``copies``) per ``column_name`` and ``value``, so each distinct value is evaluated only once.

    A zero-count null row is added per column so that every column is reported even when the table is empty.
    """
    columns = list(columns)
    unpivoted = staged.select(*columns).unpivot([], columns, "column_name", "value")
    counts = unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("copies"))
    return counts.union(
        create_local_df(
            staged.sparkSession,
            [(name, None, 0) for name in columns],
            dict(counts.dtypes),
        )
    )


def _count_rows_where(condition: str, alias: str):
    return F.expr(f"sum(IF({condition}, copies, 0)) AS {alias}")


def profile_columns(
    staged: DataFrame, columns: Iterable[str] = RIDE_COLUMNS
) -> DataFrame:
    """Return each column's missing and padded value counts, exact distinct count and most frequent value."""
    most_frequent = "min(IF(value IS NULL, NULL, struct(-copies, value)))"
    return (
        _value_counts(staged, columns)
        .groupBy("column_name")
        .agg(
            _count_rows_where("value IS NULL", "null_values"),
            _count_rows_where("value = ''", "empty_values"),
            _count_rows_where(is_in("value", MISSING_TOKENS), "token_values"),
            _count_rows_where(
                "startswith(value, ' ') OR endswith(value, ' ')", "padded_values"
            ),
            F.expr("count(value) AS distinct_values"),
            F.expr(f"{most_frequent}.value AS top_value"),
            F.expr("max(IF(value IS NULL, 0, copies)) AS top_count"),
        )
    )


def report_cast_failures(
    staged: DataFrame, types: ColumnTypes = CAST_TYPES
) -> DataFrame:
    """Count the values in each date, time and numeric column that would fail a strict cast or lose precision."""
    names_by_type = columns_by_type(types)

    def build_case_expr(check) -> str:
        cases = (
            f"WHEN {is_in('column_name', names)} THEN {check(dtype)}"
            for dtype, names in names_by_type.items()
        )
        return f"CASE {' '.join(cases)} END"

    flagged = _value_counts(staged, types).selectExpr(
        "*",
        f"{build_case_expr(lambda dtype: dtype.readable('value'))} AS is_readable",
        f"{build_case_expr(lambda dtype: dtype.loses_digits('value'))} AS loses_digits",
    )
    return flagged.groupBy("column_name").agg(
        _count_rows_where("value IS NULL", "null_values"),
        _count_rows_where("value = ''", "empty_values"),
        _count_rows_where("is_readable AND value <> ''", "readable_values"),
        _count_rows_where("NOT is_readable", "unreadable_values"),
        _count_rows_where("is_readable AND loses_digits", "rounded_values"),
        F.expr("min(IF(is_readable, NULL, value)) AS first_unreadable"),
    )


def check_lengths(
    staged: DataFrame, limits: Mapping[str, int] = LENGTH_LIMITS
) -> DataFrame:
    """Report each text column's max length in code points and how many values exceed the typed table's limit."""
    lengths = staged.selectExpr(
        *(f"length({column}) AS {column}" for column in map(quote, limits))
    )
    report_expr = explode_rows(
        {
            "column_name": literal(name),
            "max_allowed": str(limit),
            "failures": f"count_if({quote(name)} > {limit})",
            "longest": f"max({quote(name)})",
        }
        for name, limit in limits.items()
    )
    return lengths.agg(F.expr(report_expr)).selectExpr("*", "failures = 0 AS passed")
