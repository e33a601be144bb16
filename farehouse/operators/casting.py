"""Cast string columns to their declared types and identify rows that fail validation.

A row is *readable* if all of its values can be cast. It is *bad* if it is unreadable or any string
exceeds its length limit. Columns without a declared type pass through unchanged.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from farehouse.functions.sql import (
    all_of,
    any_of,
    count_true,
    is_in,
    literal,
    concat_matching_names,
    quote,
)
from farehouse.functions.text_types import TextType

ColumnTypes = Mapping[str, TextType]


def columns_by_type(schema: ColumnTypes) -> dict[TextType, list[str]]:
    """Group column names by their declared type."""
    return {
        dtype: [name for name in schema if schema[name] == dtype]
        for dtype in schema.values()
    }


def is_readable(schema: ColumnTypes) -> str:
    """Return a SQL predicate that is true if every value in the row can be cast. It never evaluates to null."""
    return all_of(
        dtype.all_readable([*map(quote, names)])
        for dtype, names in columns_by_type(schema).items()
    )


def is_bad(schema: ColumnTypes) -> str:
    """Return a SQL predicate that is true if the row fails a type or length check. It never evaluates to null."""
    return any_of(
        [
            f"NOT {is_readable(schema)}",
            *(dtype.too_long(quote(name)) for name, dtype in schema.items()),
        ]
    )


def unreadable_count(schema: ColumnTypes) -> str:
    """Return a SQL expression counting the values in a row that cannot be cast."""
    return f"({len(schema)} - {count_true(dtype.readable(quote(name)) for name, dtype in schema.items())})"


def _projection(
    columns: Iterable[str], schema: ColumnTypes, cast_fn: Callable[[TextType, str], str]
) -> list[str]:
    return [
        (
            f"{cast_fn(schema[name], quote(name))} AS {quote(name)}"
            if name in schema
            else quote(name)
        )
        for name in columns
    ]


def _cast_columns(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    return df.selectExpr(
        *_projection(df.columns, schema, lambda dtype, col: dtype.convert(col))
    )


def cast_or_null_columns(columns: Iterable[str], schema: ColumnTypes) -> list[str]:
    """Return select expressions that cast the columns, yielding null for values that cannot be cast."""
    return _projection(columns, schema, lambda dtype, col: dtype.convert_or_null(col))


def cast_or_fail(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Cast every row. An action that hits an unreadable value fails with an error naming the column and value."""

    def build_strict_cast(dtype: TextType, col: str) -> str:
        message = f"concat({literal(f'unreadable value in {col}: ')}, {col})"
        return (
            f"IF({dtype.readable(col)}, {dtype.convert(col)}, raise_error({message}))"
        )

    return df.selectExpr(*_projection(df.columns, schema, build_strict_cast))


def readable_rows(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Filter to readable rows and cast them. Length limits are not enforced."""
    return _cast_columns(df.filter(is_readable(schema)), schema)


def accepted_rows(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Filter to rows that pass both type and length checks and cast them."""
    return _cast_columns(df.filter(f"NOT {is_bad(schema)}"), schema)


def rejected_rows(df: DataFrame, schema: ColumnTypes, condition: str) -> DataFrame:
    """Return the raw rows matching ``condition``, with the names of their ``unreadable_columns`` and ``long_columns``.

    Rejected rows are few and spread across all input splits, so they are rebalanced to avoid writing small files.
    """
    unreadable_expr = concat_matching_names(
        {name: f"NOT {dtype.readable(quote(name))}" for name, dtype in schema.items()}
    )
    too_long_expr = concat_matching_names(
        {name: dtype.too_long(quote(name)) for name, dtype in schema.items()}
    )
    rejected_df = df.filter(condition).hint("rebalance")
    return rejected_df.selectExpr(
        "*",
        f"{unreadable_expr} AS unreadable_columns",
        f"{too_long_expr} AS long_columns",
    )


def nullify_missing(
    df: DataFrame, columns: Iterable[str], null_tokens: Iterable[str]
) -> DataFrame:
    """Replace empty strings and exact matches of ``null_tokens`` with null in the given columns."""
    target_cols = set(columns)
    null_values = ("", *null_tokens)
    return df.selectExpr(
        *(
            (
                f"IF({is_in(col, null_values)}, NULL, {col}) AS {col}"
                if name in target_cols
                else col
            )
            for name, col in zip(df.columns, map(quote, df.columns))
        )
    )
