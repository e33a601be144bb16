"""DuckDB SQL equivalents of the exact-result queries in ``queries.reports``."""

from farehouse.queries.shared_sql import cast_column_sql
from farehouse.rides import FLAGS

_MONTH = "date_trunc('month', booking_date)::DATE"
_TOTAL_VALUE = "coalesce(sum(booking_value), 0)::DECIMAL(28,4) AS total_value"
_TRIPS = """
    trips AS (
        SELECT * FROM stored_rides
        WHERE booking_status = 'Completed' AND pickup_location <> '' AND drop_location <> '')"""
_FLAGGED = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, nullif({reason}, '') AS reason FROM stored_rides WHERE {flag} = 1"
    for kind, (flag, reason) in FLAGS.items()
)
_PAGERANK_ITERATIONS = ", ".join(f"""step{iteration + 1} AS MATERIALIZED (
        SELECT places.*, 0.15::DOUBLE / place_count + 0.85 * (coalesce(received, 0)
               + (SELECT coalesce(sum(score), 0) FROM step{iteration} WHERE trips_out = 0) / place_count) AS score
        FROM places LEFT JOIN (
            SELECT drop_location, sum(score / trips_out) AS received
            FROM trips JOIN step{iteration} ON pickup_location = location_name GROUP BY drop_location
        ) ON drop_location = location_name)""" for iteration in range(20))

DAILY_SUMMARY = f"""
    WITH days AS (
        SELECT booking_date, vehicle_type, count(*) AS bookings,
               count(*) FILTER (booking_status = 'Completed') AS completed,
               count(*) FILTER (cancelled_rides_by_customer = 1) AS customer_cancelled,
               count(*) FILTER (cancelled_rides_by_driver = 1) AS driver_cancelled,
               count(*) FILTER (incomplete_rides = 1) AS incomplete, {_TOTAL_VALUE}, avg(avg_vtat) AS mean_vtat
        FROM stored_rides WHERE booking_date IS NOT NULL GROUP BY booking_date, vehicle_type)
    SELECT *, (SELECT sum(bookings)::BIGINT FROM days earlier
               WHERE earlier.vehicle_type IS NOT DISTINCT FROM days.vehicle_type
                 AND days.booking_date - earlier.booking_date BETWEEN 0 AND 6) AS bookings_7d
    FROM days"""

REVENUE_ROLLUP = f"""
    SELECT (3 - grouping(booking_month) - grouping(vehicle_type) - grouping(payment_method))::INTEGER AS rollup_level,
           booking_month, vehicle_type, payment_method,
           count(*) AS rides, count(DISTINCT customer_id) AS customers, {_TOTAL_VALUE}
    FROM (SELECT *, {_MONTH} AS booking_month FROM stored_rides WHERE booking_status = 'Completed')
    GROUP BY ROLLUP (booking_month, vehicle_type, payment_method)"""

CANCELLATION_REASONS = f"""
    SELECT kind, reason, count(*) AS bookings, count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share
    FROM ({_FLAGGED}) GROUP BY kind, reason"""

RIDES_BY_RATING_AND_VEHICLE = f"""
    SELECT pairs.driver_id IS NOT NULL AS is_matched, vehicle_type, driver_ratings, count(*) AS rides, {_TOTAL_VALUE},
           coalesce(sum(ride_distance), 0)::DECIMAL(28,4) AS total_distance
    FROM (SELECT DISTINCT booking_id, driver_id, booking_value, ride_distance
          FROM stored_facts WHERE booking_id IS NOT NULL) facts
    LEFT JOIN (SELECT DISTINCT * FROM stored_drivers) pairs ON facts.driver_id = pairs.driver_id
    GROUP BY ALL"""

COHORT_RETENTION = f"""
    WITH bookings AS (
        SELECT customer_id, booking_date, min({_MONTH}) OVER (PARTITION BY customer_id) AS cohort_month
        FROM stored_rides WHERE customer_id IS NOT NULL AND booking_date IS NOT NULL),
    cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS members FROM bookings GROUP BY cohort_month)
    SELECT cohort_month, date_diff('month', cohort_month, booking_date)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS active_customers, count(*) AS bookings,
           active_customers / any_value(members) AS retention
    FROM bookings JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since"""

REBOOKINGS = f"""
    WITH bookings AS (
        SELECT *, epoch(booking_date + ({cast_column_sql("booking_time")})::TIME)::BIGINT AS moment
        FROM stored_rides WHERE booking_id IS NOT NULL AND customer_id IS NOT NULL AND moment IS NOT NULL),
    cancelled AS (SELECT * FROM bookings WHERE 1 IN (cancelled_rides_by_customer, cancelled_rides_by_driver))
    SELECT cancelled.booking_id, cancelled.customer_id, later.booking_id AS next_booking_id,
           later.moment - cancelled.moment AS gap_seconds, later.booking_status AS next_status
    FROM cancelled LEFT JOIN bookings later
      ON later.customer_id = cancelled.customer_id AND later.moment - cancelled.moment BETWEEN 1 AND 1800
    QUALIFY row_number() OVER (PARTITION BY cancelled.booking_id ORDER BY later.moment, later.booking_id) = 1"""

TOP_ROUTES = f"""
    WITH {_TRIPS}
    SELECT booking_month,
           (row_number() OVER (PARTITION BY booking_month
                               ORDER BY count(*) DESC, pickup_location, drop_location))::INTEGER
               AS route_rank,
           pickup_location, drop_location, count(*) AS rides, {_TOTAL_VALUE}
    FROM (SELECT *, {_MONTH} AS booking_month FROM trips WHERE booking_date IS NOT NULL)
    GROUP BY booking_month, pickup_location, drop_location QUALIFY route_rank <= 10"""

PAGERANK_SCORES = f"""
    WITH {_TRIPS},
    ends(location_name, is_start) AS (
        SELECT pickup_location, true FROM trips UNION ALL SELECT drop_location, false FROM trips),
    places AS MATERIALIZED (
        SELECT location_name, count(*) FILTER (is_start) AS trips_out, count(*) FILTER (NOT is_start) AS trips_in,
               count(*) OVER () AS place_count
        FROM ends GROUP BY location_name),
    step0 AS (SELECT *, 1 / place_count AS score FROM places),
    {_PAGERANK_ITERATIONS}
    SELECT * EXCLUDE (place_count) FROM step20"""

SPELLING_MAP = """
    WITH spellings AS (
        SELECT spelling, count(*) AS uses,
               trim(regexp_replace(lower(nfc_normalize(spelling)), ' +', ' ', 'g'), ' ') AS place
        FROM (SELECT unnest([pickup_location, drop_location]) AS spelling FROM stored_rides) GROUP BY spelling)
    SELECT spelling, first(spelling) OVER (PARTITION BY place ORDER BY uses DESC, spelling) AS standard_name,
           uses, (sum(uses) OVER (PARTITION BY place))::BIGINT AS place_uses
    FROM spellings WHERE place <> ''"""
