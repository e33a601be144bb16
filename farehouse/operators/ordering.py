"""Row numbers, running totals and exact quantiles without a window over an entire table or group.

Rows are range-partitioned, sorted and materialized once, which fixes each row's partition. Only one total per
partition is then collected to the driver to compute the partition offsets.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.sql import quote_identifiers, quote
from farehouse.operators.joins import lookup_join
from farehouse.sources.scratch import materialize


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # The lower 33 bits of monotonically_increasing_id() hold the zero-based row index within the partition.
    position_expr = (
        "monotonically_increasing_id() % shiftleft(1L, 33) AS slice_position"
    )
    return materialize(
        df.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS slice_no", position_expr
        )
    )


def _partition_offset(sorted_df: DataFrame, weight_expr: str) -> str:
    totals = dict(
        sorted_df.groupBy("slice_no").agg(F.expr(f"sum({weight_expr})")).collect()
    )
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return f"array({', '.join(f'{offset}L' for offset in offsets)})[slice_no]"


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Prepend a gapless bigint row number column, ordered by ``order_by`` and starting at ``after`` + 1."""
    sorted_df = _sort_into_partitions(df, order_by)
    row_number_expr = (
        f"{_partition_offset(sorted_df, '1')} + slice_position + {after + 1}"
    )
    return sorted_df.selectExpr(
        f"{row_number_expr} AS {quote(output_col)}", *map(quote, df.columns)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight_col``, which must contain non-null integers."""
    sorted_df = _sort_into_partitions(df, order_by)
    local_total_expr = (
        f"sum({quote(weight_col)}) OVER (PARTITION BY slice_no ORDER BY slice_position)"
    )
    total_expr = (
        f"{_partition_offset(sorted_df, quote(weight_col))} + {local_total_expr}"
    )
    return sorted_df.selectExpr(
        *map(quote, df.columns), f"{total_expr} AS {quote(output_col)}"
    )


def with_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Add exact per-group quantiles of ``value_col``, dropping rows where it is null. Null keys form their own group.

    Uses the nearest-rank method: quantile q of n values is the value at rank ceil(q * n) in ascending order.
    """
    keyed_df = df.filter(f"{quote(value_col)} IS NOT NULL").selectExpr(
        "*", f"struct({quote_identifiers(group_cols)}) AS group_key"
    )
    counts_df = keyed_df.groupBy("group_key", value_col).agg(
        F.count("*").alias("copies")
    )
    cumulative_df = with_running_total(
        counts_df, ["group_key", value_col], "copies", "reached"
    )
    group_ranges_df = cumulative_df.groupBy("group_key").agg(
        F.expr("min(reached - copies) AS start"), F.expr("sum(copies) AS size")
    )
    rank_conditions = {
        name: f"(reached - start) * {q.denominator} >= size * {q.numerator}"
        for name, q in quantiles.items()
    }
    quantile_aggs = [
        F.expr(f"min(IF({condition}, {quote(value_col)}, NULL))").alias(name)
        for name, condition in rank_conditions.items()
    ]
    quantiles_df = (
        lookup_join(cumulative_df, materialize(group_ranges_df), ["group_key"], "inner")
        .groupBy("group_key")
        .agg(*quantile_aggs)
    )
    return lookup_join(
        keyed_df, materialize(quantiles_df), ["group_key"], "inner"
    ).drop("group_key")
