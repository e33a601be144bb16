"""Customer retention and activity reports. Bookings may be skewed by customer, so full histories are never collected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.sketches import distinct_sketch
from farehouse.functions.text_types import second_of_day
from farehouse.operators.joins import lookup_join
from farehouse.rides import BOOKING_MONTH, IS_CANCELLED, RIDE_TYPES

SECONDS_PER_DAY = 86_400
HAS_CUSTOMER_AND_DATE = "customer_id IS NOT NULL AND booking_date IS NOT NULL"


def cohort_retention(rides: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first booking month."""
    booking_months = rides.filter(HAS_CUSTOMER_AND_DATE).selectExpr(
        "customer_id", f"{BOOKING_MONTH} AS month"
    )
    monthly_counts = booking_months.groupBy("customer_id", "month").agg(
        F.count("*").alias("bookings")
    )
    with_cohort = monthly_counts.selectExpr(
        "*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month"
    )
    grouped = with_cohort.groupBy(
        "cohort_month",
        F.expr("int(months_between(month, cohort_month))").alias("months_since"),
    )
    cohort_activity = grouped.agg(
        F.count("*").alias("active_customers"), F.sum("bookings").alias("bookings")
    )
    cohort_size = "max(active_customers) OVER (PARTITION BY cohort_month)"
    return cohort_activity.selectExpr(
        "*", f"active_customers / {cohort_size} AS retention"
    )


def link_rebookings(rides: DataFrame, within_seconds: int = 1800) -> DataFrame:
    """Match each cancelled booking to the customer's next booking, if one occurs within ``within_seconds``.

    To limit skew, a customer's bookings are reduced to one per second and partitioned into time buckets of at least
    a day, each overlapping the start of the next. A window partition therefore spans at most two buckets.
    """
    valid_rides = rides.filter(f"{HAS_CUSTOMER_AND_DATE} AND booking_id IS NOT NULL")
    with_time = valid_rides.withColumn(
        "time", F.expr(RIDE_TYPES["booking_time"].convert_or_null("booking_time"))
    )
    bookings = with_time.filter("time IS NOT NULL").selectExpr(
        "*",
        f"unix_date(booking_date) * {SECONDS_PER_DAY}L + {second_of_day('time')} AS moment",
    )
    per_second = bookings.groupBy("customer_id", "moment").agg(
        F.expr("min(struct(moment, booking_id, booking_status)) AS first"),
        F.expr(f"some({IS_CANCELLED}) AS has_cancellation"),
    )
    bucket_seconds = max(SECONDS_PER_DAY, within_seconds)
    current_bucket = f"floor(moment / {bucket_seconds})"
    lookback_bucket = f"floor((moment - {within_seconds}) / {bucket_seconds})"
    bucketed = per_second.selectExpr(
        "*", f"explode(sequence({lookback_bucket}, {current_bucket})) AS period"
    )
    with_next = bucketed.selectExpr(
        "*",
        "lead(first) OVER (PARTITION BY customer_id, period ORDER BY moment) AS next",
    )
    rebookings = with_next.filter(
        f"has_cancellation AND period = {current_bucket} AND next.moment - moment <= {within_seconds}"
    )
    join_keys = ["customer_id", "moment"]
    return lookup_join(
        bookings.filter(IS_CANCELLED), rebookings.select(*join_keys, "next"), join_keys
    ).selectExpr(
        "booking_id",
        "customer_id",
        "next.booking_id AS next_booking_id",
        "next.moment - moment AS gap_seconds",
        "next.booking_status AS next_status",
    )


def estimate_active_customers(rides: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct customers for each day and for the rolling window of ``days`` days ending on it.

    The rides are scanned once to build daily HyperLogLog sketches, which are merged for the rolling window.
    """
    daily_sketches = (
        rides.filter(HAS_CUSTOMER_AND_DATE)
        .groupBy("booking_date")
        .agg(
            F.count("*").alias("bookings"),
            F.expr(distinct_sketch("customer_id")).alias("sketch"),
        )
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {days - 1})) AS age"
    )
    rolling_counts = exploded.groupBy(
        F.expr("date_add(booking_date, age)").alias("booking_date")
    ).agg(
        F.expr("max(IF(age = 0, bookings, NULL)) AS bookings"),
        F.expr("max(IF(age = 0, hll_sketch_estimate(sketch), NULL)) AS customers_1d"),
        F.expr(f"hll_sketch_estimate(hll_union_agg(sketch)) AS customers_{days}d"),
    )
    return rolling_counts.filter("bookings IS NOT NULL")
