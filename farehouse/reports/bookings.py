"""Reports on booking volume, revenue and outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.sketches import quantile_sketch, sketch_quantile
from farehouse.functions.sql import explode_rows, literal
from farehouse.rides import BOOKING_MONTH, FLAGS, IS_COMPLETED, RIDE_TYPES, total
from farehouse.sources.scratch import create_local_df

MEASURES = ("avg_vtat", "avg_ctat", "booking_value", "ride_distance")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summary(rides: DataFrame) -> DataFrame:
    """Aggregate volume, outcomes, revenue, mean wait time and rolling 7-day bookings by day and vehicle type."""
    daily_totals = (
        rides.filter("booking_date IS NOT NULL")
        .groupBy("booking_date", "vehicle_type")
        .agg(
            F.expr("count(*) AS bookings"),
            F.expr(f"count_if({IS_COMPLETED}) AS completed"),
            F.expr("count_if(cancelled_rides_by_customer = 1) AS customer_cancelled"),
            F.expr("count_if(cancelled_rides_by_driver = 1) AS driver_cancelled"),
            F.expr("count_if(incomplete_rides = 1) AS incomplete"),
            F.expr(f"{total('booking_value')} AS total_value"),
            F.expr("try_divide(double(sum(avg_vtat)), count(avg_vtat)) AS mean_vtat"),
        )
    )
    window_7d = (
        "PARTITION BY vehicle_type ORDER BY unix_date(booking_date) RANGE 6 PRECEDING"
    )
    return daily_totals.selectExpr(
        "*", f"sum(bookings) OVER ({window_7d}) AS bookings_7d"
    )


def roll_up_revenue(rides: DataFrame) -> DataFrame:
    """Roll up completed rides, distinct customers and revenue by month, vehicle type and payment method.

    ``rollup_level`` is the number of grouping columns, which distinguishes a subtotal from a null in the data.
    """
    group_columns = ["booking_month", "vehicle_type", "payment_method"]
    completed = rides.filter(IS_COMPLETED).withColumn(
        "booking_month", F.expr(BOOKING_MONTH)
    )
    totals = (
        completed.rollup(*group_columns)
        .agg(
            F.expr(f"{len(group_columns)} - bit_count(grouping_id()) AS rollup_level"),
            F.expr("count(*) AS rides"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            F.expr(f"{total('booking_value')} AS total_value"),
        )
        .select("rollup_level", *group_columns, "rides", "customers", "total_value")
    )
    if completed.isEmpty():
        # Spark's rollup omits the grand total row when the input is empty.
        return create_local_df(
            rides.sparkSession, [(0, None, None, None, 0, 0, 0)], dict(totals.dtypes)
        )
    return totals


def count_cancellation_reasons(rides: DataFrame) -> DataFrame:
    """Return each reason's count and share within customer cancellations, driver cancellations and incomplete rides."""
    unpivot_expr = explode_rows(
        {
            "kind": literal(kind),
            "is_set": f"{flag} = 1",
            "reason": f"nullif({reason}, '')",
        }
        for kind, (flag, reason) in FLAGS.items()
    )
    flagged = rides.selectExpr(unpivot_expr).filter("is_set")
    reason_counts = flagged.groupBy("kind", "reason").agg(
        F.count("*").alias("bookings")
    )
    # Reasons are free text, so a window partition per kind is unbounded in size. Broadcast one total per kind instead.
    kind_totals = reason_counts.groupBy("kind").agg(F.sum("bookings").alias("of_kind"))
    return reason_counts.join(F.broadcast(kind_totals), "kind").selectExpr(
        *reason_counts.columns, "bookings / of_kind AS share"
    )


def estimate_quantiles(rides: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of wait time, trip time, fare and distance per vehicle type using sketches."""
    number_type = RIDE_TYPES["booking_value"]
    sketch_expr = explode_rows(
        {
            "measure": literal(name),
            "value_count": f"count({name})",
            "sketch": quantile_sketch(name, number_type.scale),
        }
        for name in MEASURES
    )
    sketches = (
        rides.groupBy("vehicle_type").agg(F.expr(sketch_expr)).filter("value_count > 0")
    )
    quantile_exprs = (
        f"{sketch_quantile('sketch', quantile, number_type.precision, number_type.scale)} AS {name}"
        for name, quantile in QUANTILES.items()
    )
    return sketches.selectExpr(
        "vehicle_type", "measure", "value_count", *quantile_exprs
    )


def report_by_driver(facts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Aggregate rides, revenue and distance by vehicle type and rating, deduplicating facts to undo join fan-out."""
    rides = facts.filter("booking_id IS NOT NULL").select(
        "booking_id", "driver_id", "booking_value", "ride_distance"
    )
    driver_totals = (
        rides.distinct()
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("rides"),
            F.sum("booking_value").alias("value"),
            F.sum("ride_distance").alias("distance"),
        )
    )
    driver_attributes = drivers.selectExpr(
        "driver_id", "vehicle_type", "driver_ratings", "true AS is_matched"
    ).distinct()
    enriched = driver_totals.join(driver_attributes, "driver_id", "left").fillna(
        {"is_matched": False}
    )
    return enriched.groupBy("is_matched", "vehicle_type", "driver_ratings").agg(
        F.expr("sum(rides) AS rides"),
        F.expr(f"{total('value')} AS total_value"),
        F.expr(f"{total('distance')} AS total_distance"),
    )
