"""Streaming jobs that maintain small aggregate tables by adding each micro-batch's sums to the stored totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators.casting import is_bad, readable_rows
from farehouse.operators.joins import prefilter_by_batch_keys
from farehouse.rides import RIDE_TYPES
from farehouse.sources.namespace import Change, Namespace
from farehouse.sources.table import Table
from farehouse.streaming.runner import deduplicate_stream, start_foreach_batch
from farehouse.tables import DIM_CUSTOMER, LOAD_KEY_SCHEMA

# A load fails the quality check if any row matches one of these predicates.
DEFECT_PREDICATES = {
    "bad_rows": is_bad(RIDE_TYPES),
    "null_ids": "booking_id IS NULL",
    "null_customers": "customer_id IS NULL",
    "missing_dates": "coalesce(booking_date, '') = ''",
    "missing_times": "coalesce(booking_time, '') = ''",
}
QUALITY_COUNT_COLUMNS = ("row_count", *DEFECT_PREDICATES, "unknown_customers")
LOAD_QUALITY = Table(
    "load_quality",
    {
        **LOAD_KEY_SCHEMA,
        **dict.fromkeys(QUALITY_COUNT_COLUMNS, "bigint"),
        "passed": "boolean",
    },
)

EVENT_COLUMNS = (
    "booking_id",
    "booking_date",
    "booking_time",
    "vehicle_type",
    "booking_value",
)
HOURLY_TOTALS = Table(
    "hourly_totals",
    {
        "hour_start": "timestamp_ntz",
        "vehicle_type": "string",
        "event_count": "bigint",
        "total_value": "decimal(28,4)",
    },
)


def _merge_totals(
    stored_df: DataFrame, increments_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in increments_df.columns if name not in keys
    )
    return (
        stored_df.select(*increments_df.columns)
        .unionByName(increments_df)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )


def start_quality_monitor(
    staged: DataFrame, target: Namespace, every: str | None = None
) -> StreamingQuery:
    """Update ``load_quality`` on each micro-batch so that data quality issues surface while a load is in progress.

    Customers missing from the target's dimension are counted but do not fail a load, since new ones arrive daily.
    """
    target.create(LOAD_QUALITY, DIM_CUSTOMER)
    flagged_df = staged.selectExpr(
        "load_id",
        "customer_id",
        *(f"{predicate} AS {name}" for name, predicate in DEFECT_PREDICATES.items()),
    )

    def process_batch(change: Change, batch: DataFrame) -> None:
        customer_counts_df = batch.groupBy("load_id", "customer_id").agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(name) for name in DEFECT_PREDICATES),
        )
        customers_df = prefilter_by_batch_keys(
            batch, target.read(DIM_CUSTOMER), ["customer_id"]
        )
        known_customers_df = customers_df.selectExpr(
            "customer_id", "true AS is_known"
        ).distinct()
        unknown_count_expr = "IF(customer_id IS NOT NULL AND is_known IS NULL, row_count, 0) AS unknown_customers"
        increments_df = customer_counts_df.join(
            known_customers_df, "customer_id", "left"
        ).selectExpr("load_id", "row_count", *DEFECT_PREDICATES, unknown_count_expr)
        totals_df = _merge_totals(change.read(LOAD_QUALITY), increments_df, ["load_id"])
        change.replace(
            LOAD_QUALITY,
            totals_df.selectExpr("*", f"{' + '.join(DEFECT_PREDICATES)} = 0 AS passed"),
        )

    return start_foreach_batch(
        flagged_df, target, "quality_monitor", process_batch, every
    )


def start_hourly_totals(
    staged: DataFrame, target: Namespace, every: str | None = None
) -> StreamingQuery:
    """Maintain booking counts and revenue by hour and vehicle type in ``hourly_totals``.

    Duplicate events count once, and late data is always included. No watermark is used because corrections can
    arrive months after the booking.
    """
    target.create(HOURLY_TOTALS)
    events_df = readable_rows(staged, RIDE_TYPES).dropna(
        subset=["booking_id", "booking_date", "booking_time"]
    )

    def process_batch(change: Change, batch: DataFrame) -> None:
        increments_df = batch.selectExpr(
            "CAST(booking_date AS timestamp_ntz) + make_dt_interval(0, int(left(booking_time, 2))) AS hour_start",
            "vehicle_type",
            "1L AS event_count",
            "coalesce(booking_value, 0) AS total_value",
        )
        change.replace(
            HOURLY_TOTALS,
            _merge_totals(
                change.read(HOURLY_TOTALS),
                increments_df,
                ["hour_start", "vehicle_type"],
            ),
        )

    return start_foreach_batch(
        deduplicate_stream(events_df, EVENT_COLUMNS),
        target,
        "hourly_totals",
        process_batch,
        every,
    )
