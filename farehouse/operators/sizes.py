"""DataFrame size checks for choosing a join strategy. They affect the execution plan, never the result."""

from pyspark.sql import DataFrame

from farehouse.functions.sql import quote

BYTES_PER_FIELD = 16


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Return True if Spark's size estimate, based on compressed file sizes, is within the broadcast threshold."""
    return int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _get_broadcast_threshold(df)


def _measure_uncompressed_bytes(df: DataFrame) -> int:
    varlen_cols = (
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    )
    size_exprs = [
        f"coalesce(octet_length(string({quote(name)})), 0L)" for name in varlen_cols
    ]
    row_size_expr = " + ".join([f"{BYTES_PER_FIELD * len(df.columns)}L", *size_exprs])
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


def fits_broadcast(df: DataFrame) -> bool:
    """True if the rows, measured uncompressed, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return is_estimated_broadcastable(df) and _measure_uncompressed_bytes(
        df
    ) <= _get_broadcast_threshold(df)


def is_small_batch(keys_df: DataFrame, stored_df: DataFrame) -> bool:
    """Return True if the keys can be broadcast but the stored table cannot, so it is filtered without a shuffle."""
    return not is_estimated_broadcastable(stored_df) and fits_broadcast(keys_df)
