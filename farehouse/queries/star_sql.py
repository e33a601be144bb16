"""DuckDB SQL equivalents of the queries in ``queries.star``."""

from farehouse.queries.shared_sql import (
    COLUMN_LIST,
    DRIVER_ROW_NUMBER,
    STAR_CTES,
    TYPED_CTES,
    build_fact_sql,
    qualify_latest_by,
)

CUSTOMER_DIMENSION = f"WITH {TYPED_CTES}, {STAR_CTES} SELECT * FROM customers"

DRIVER_DIMENSION = f"WITH {TYPED_CTES}, {STAR_CTES} SELECT * FROM pairs"

BOOKING_FACTS = f"WITH {TYPED_CTES}, {STAR_CTES} SELECT * FROM facts"

FACTS_ON_STORED_DIMENSIONS = f"WITH {TYPED_CTES} {build_fact_sql('readable', 'stored_customers', 'stored_drivers')}"

PUBLISH_REPORT = f"""
    WITH {TYPED_CTES}, {STAR_CTES},
    candidates(table_name, candidate_rows, failures, stored_rows) AS (
        SELECT 'dim_customer', count(*), 0, (SELECT count(*) FROM stored_customers) FROM customers
        UNION ALL
        SELECT 'dim_driver', count(*), count(*) - count(vehicle_type), (SELECT count(*) FROM stored_drivers) FROM pairs
        UNION ALL
        SELECT 'fact_booking', count(*),
               4 * count(*) - count(booking_id) - count(booking_date) - count(booking_time) - count(customer_id),
               (SELECT count(*) FROM stored_facts)
        FROM facts),
    decided AS (SELECT *, max(failures) OVER () = 0 AS published FROM candidates)
    SELECT * EXCLUDE (stored_rows), CASE WHEN published THEN candidate_rows ELSE stored_rows END AS live_rows
    FROM decided"""

EXTENDED_DRIVER_DIMENSION = f"""
    WITH {TYPED_CTES},
    added AS (
        SELECT driver_ratings, vehicle_type FROM readable
        EXCEPT SELECT driver_ratings, vehicle_type FROM stored_drivers)
    SELECT driver_id, driver_ratings, vehicle_type, false AS is_new FROM stored_drivers
    UNION ALL
    SELECT (SELECT coalesce(max(driver_id), 0) FROM stored_drivers) + {DRIVER_ROW_NUMBER}, *, true FROM added"""

MERGED_FACTS = f"""
    WITH {TYPED_CTES},
    newest AS (
        SELECT * FROM readable WHERE booking_id IS NOT NULL
        QUALIFY load_id = max(load_id) OVER (PARTITION BY booking_id))
    {build_fact_sql("newest", "stored_customers", "stored_drivers", ", load_id")}
    UNION ALL BY NAME
    SELECT * FROM stored_facts ANTI JOIN newest USING (booking_id)"""

CUSTOMER_PROFILES = f"""
    WITH {TYPED_CTES}
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
           first(customer_rating ORDER BY booking_date DESC NULLS FIRST, booking_time DESC NULLS FIRST,
                 customer_rating DESC) FILTER (customer_rating IS NOT NULL) AS customer_rating,
           count(DISTINCT customer_rating) AS rating_count
    FROM readable WHERE customer_id IS NOT NULL GROUP BY customer_id"""

FACTS_WITHOUT_FANOUT = f"""
    WITH {TYPED_CTES},
    winners AS (SELECT * FROM readable WHERE booking_id IS NOT NULL {qualify_latest_by("booking_id")})
    SELECT {COLUMN_LIST},
           CASE WHEN customer_id IS NOT NULL
                THEN dense_rank() OVER (ORDER BY customer_id NULLS LAST) END AS customer_key,
           CASE WHEN driver_ratings IS NOT NULL AND vehicle_type IS NOT NULL
                THEN {DRIVER_ROW_NUMBER.replace("row_number", "dense_rank")} END AS driver_id
    FROM winners"""
