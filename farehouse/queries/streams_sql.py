"""DuckDB SQL equivalents of the final tables produced by ``queries.streams``."""

from farehouse.queries.shared_sql import (
    COLUMN_LIST,
    IS_INVALID,
    LOADED_CTES,
    STAR_CTES,
    TYPED_CTES,
    LATEST_VERSIONS_CTE,
    each,
    build_fact_sql,
    build_typed_ctes,
)

STAGED_FILES = f"WITH {LOADED_CTES} SELECT * EXCLUDE (record_no) FROM loaded"

CONTINUOUSLY_LOADED_RIDES = f"""
    WITH {LOADED_CTES},
    staging AS (SELECT load_id, {COLUMN_LIST} FROM ride_staging UNION ALL SELECT load_id, {COLUMN_LIST} FROM cleaned),
    {build_typed_ctes("staging")}, {STAR_CTES},
    winners AS (
        SELECT DISTINCT ON (booking_id) {COLUMN_LIST}, load_id FROM accepted WHERE booking_id IS NOT NULL
        ORDER BY {each("@ DESC NULLS FIRST")}, load_id DESC),
    rides AS (FROM winners UNION ALL SELECT {COLUMN_LIST}, NULL FROM stored_rides ANTI JOIN winners USING (booking_id))
    SELECT *, (SELECT count(*) FROM facts WHERE facts.booking_id = rides.booking_id) AS fact_rows FROM rides"""

DISTINCT_ROWS = f"SELECT DISTINCT {COLUMN_LIST} FROM ride_staging"

STREAMED_RIDES = f"""
    WITH {TYPED_CTES}, {LATEST_VERSIONS_CTE}
    SELECT *, true AS from_stream FROM winners WHERE booking_id IS NOT NULL
    UNION ALL SELECT {COLUMN_LIST}, false FROM stored_rides ANTI JOIN winners USING (booking_id)"""

EXTENDED_CUSTOMER_DIMENSION = f"""
    WITH {TYPED_CTES}, {STAR_CTES}
    SELECT *, true AS is_new FROM (SELECT * FROM customers EXCEPT SELECT * FROM stored_customers)
    UNION ALL SELECT *, false FROM stored_customers"""

APPENDED_FACTS = f"WITH {TYPED_CTES} {build_fact_sql('readable', 'stored_customers', 'stored_drivers', ', load_id')}"

LOAD_QUALITY = f"""
    SELECT load_id, count(*) AS row_count, count(*) FILTER ({IS_INVALID}) AS bad_rows,
           count(*) - count(booking_id) AS null_ids, count(*) - count(customer_id) AS null_customers,
           count(*) - count(nullif(booking_date, '')) AS missing_dates,
           count(*) - count(nullif(booking_time, '')) AS missing_times,
           count(customer_id) - count(known) AS unknown_customers,
           greatest(bad_rows, null_ids, null_customers, missing_dates, missing_times) = 0 AS passed
    FROM ride_staging LEFT JOIN (SELECT DISTINCT customer_id AS known FROM stored_customers) ON customer_id = known
    GROUP BY load_id"""

HOURLY_TOTALS = f"""
    WITH {TYPED_CTES},
    events AS (
        SELECT DISTINCT booking_id, booking_date + booking_time::TIME AS moment, vehicle_type, booking_value
        FROM readable WHERE booking_id IS NOT NULL AND moment IS NOT NULL)
    SELECT date_trunc('hour', moment) AS hour_start, vehicle_type, count(*) AS event_count,
           coalesce(sum(booking_value), 0)::DECIMAL(28,4) AS total_value
    FROM events GROUP BY ALL"""
