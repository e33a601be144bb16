"""Low-cost approximate statistics on staging, for drift detection and job sizing. Staged data is not shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.sketches import distinct_sketch
from farehouse.functions.sql import explode_rows, literal, quote
from farehouse.operators.joins import lookup_join
from farehouse.rides import RIDE_COLUMNS

KEY_COLUMNS = ("booking_id", "customer_id", "vehicle_type", "driver_ratings")


def estimate_cardinality(
    staged: DataFrame, columns: Sequence[str] = RIDE_COLUMNS
) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each load and column."""
    report_expr = explode_rows(
        {
            "column_name": literal(name),
            "filled_values": f"count({quote(name)})",
            "approx_distinct": f"hll_sketch_estimate({distinct_sketch(quote(name))})",
        }
        for name in columns
    )
    return staged.groupBy("load_id").agg(F.expr(report_expr))


def find_hot_keys(
    staged: DataFrame, columns: Sequence[str] = KEY_COLUMNS, one_in: int = 100
) -> DataFrame:
    """Return the deduplication or join key values, including null, with a frequency of at least ``1 / one_in``.

    A frequent-items pass yields at most ``2 * one_in`` candidates per column, with no false negatives.
    A second pass counts only those candidates to remove false positives.
    """
    frequent_items = staged.stat.freqItems(
        list(columns), support=1 / (2 * one_in)
    ).toDF(*columns)
    items_by_column = frequent_items.unpivot([], list(columns), "column_name", "items")
    key_expr = "struct(column_name, key_value) AS key"
    candidates = items_by_column.selectExpr(
        "column_name", "explode(items) AS key_value"
    ).selectExpr(key_expr)
    keys = staged.unpivot([], list(columns), "column_name", "key_value").selectExpr(
        key_expr
    )
    counts = (
        lookup_join(keys, candidates, ["key"], "left_semi")
        .groupBy("key")
        .agg(F.count("*").alias("approx_rows"))
    )
    return counts.filter(f"approx_rows * {one_in} >= {staged.count()}").select(
        "key.*", "approx_rows"
    )
