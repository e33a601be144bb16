"""Deduplication and top-N selection by key.

Spark applies the rank limit both before and after the shuffle, so each task emits at most ``limit``
rows per key. Even a hot key covering a third of the table costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farehouse.functions.sql import quote_identifiers, quote


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key by the SQL ordering ``order_by``, numbered from 1 in ``rank_col``."""
    row_number_expr = f"row_number() OVER (PARTITION BY {quote_identifiers(keys)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{row_number_expr} AS {quote(rank_col)}").filter(
        f"{quote(rank_col)} <= {limit}"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row when sorted by the ``order_by`` columns descending.

    Null keys form their own group, and nulls rank above all other values. Include all remaining columns
    in ``order_by`` to make the result deterministic.
    """
    descending_order = ", ".join(f"{quote(name)} DESC NULLS FIRST" for name in order_by)
    return first_per_key(df, keys, descending_order, 1, "version_rank").drop(
        "version_rank"
    )
