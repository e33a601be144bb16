"""DuckDB SQL equivalents of the queries in ``queries.typed``."""

from farehouse.queries.shared_sql import (
    COLUMN_LIST,
    IS_INVALID,
    LENGTH_VIOLATION_PREDICATES,
    CAST_FAILURE_PREDICATES,
    TYPED_CTES,
    UPSERT_SELECT,
    LATEST_VERSIONS_CTE,
    each,
    qualify_latest_by,
)


def _failed_columns_sql(predicates: dict[str, str]) -> str:
    return (
        "concat_ws(',', "
        + ", ".join(
            f"CASE WHEN {predicate} THEN '{name}' END"
            for name, predicate in predicates.items()
        )
        + ")"
    )


LATEST_BOOKINGS = f"WITH {TYPED_CTES}, {LATEST_VERSIONS_CTE} SELECT * FROM winners"

UPSERTED_RIDES = f"WITH {TYPED_CTES}, {LATEST_VERSIONS_CTE} {UPSERT_SELECT}"

SERVED_RIDES = f"SELECT * FROM ({UPSERTED_RIDES}) WHERE booking_id IS NOT NULL"

CONDITIONALLY_UPSERTED_RIDES = f"""
    WITH {TYPED_CTES}, {LATEST_VERSIONS_CTE},
    verdicts AS (
        SELECT booking_id,
               CASE WHEN coalesce(winners.booking_date, 'infinity') < coalesce(stored_rides.booking_date, 'infinity')
                    THEN 'refused' ELSE 'replaced' END AS outcome
        FROM winners JOIN stored_rides USING (booking_id))
    SELECT {COLUMN_LIST}, coalesce(outcome, 'inserted') AS outcome
    FROM winners LEFT JOIN verdicts USING (booking_id) WHERE outcome IS DISTINCT FROM 'refused'
    UNION ALL
    SELECT {COLUMN_LIST}, coalesce(outcome, 'untouched')
    FROM stored_rides LEFT JOIN verdicts USING (booking_id) WHERE outcome IS DISTINCT FROM 'replaced'"""

PLANNED_CHANGES = f"""
    WITH {TYPED_CTES}, {LATEST_VERSIONS_CTE}
    SELECT booking_id, 'update' AS change_type,
           concat_ws(',', {each("CASE WHEN w.@ IS DISTINCT FROM s.@ THEN '@' END")}) AS changed_columns,
           {each("(s.@ IS NOT NULL AND w.@ IS NULL)::INTEGER", separator=" + ")} AS erased_values,
           s.booking_date AS old_date, w.booking_date AS new_date
    FROM winners w JOIN stored_rides s USING (booking_id) WHERE changed_columns <> ''
    UNION ALL
    SELECT booking_id, 'insert', '', 0, NULL, booking_date FROM winners ANTI JOIN stored_rides USING (booking_id)"""

BACKFILLED_RIDES = f"""
    WITH {TYPED_CTES}, {LATEST_VERSIONS_CTE},
    reloaded AS (SELECT * FROM winners WHERE booking_date BETWEEN '2024-10-01' AND '2024-12-31')
    SELECT *, true AS is_reloaded FROM reloaded
    UNION ALL
    SELECT {COLUMN_LIST}, false FROM stored_rides ANTI JOIN reloaded USING (booking_id)
    WHERE (booking_date BETWEEN '2024-10-01' AND '2024-12-31') IS NOT TRUE"""

INCREMENTALLY_LOADED_RIDES = f"""
    WITH {TYPED_CTES},
    writes AS (
        SELECT {COLUMN_LIST}, load_id AS last_load_id FROM accepted {qualify_latest_by("load_id, booking_id")}
        UNION ALL SELECT {COLUMN_LIST}, NULL FROM stored_rides)
    SELECT * FROM writes
    QUALIFY booking_id IS NULL
         OR row_number() OVER (PARTITION BY booking_id ORDER BY last_load_id DESC NULLS LAST) = 1"""

VERSION_HISTORY = f"""
    WITH {TYPED_CTES},
    per_load AS (SELECT * FROM accepted WHERE booking_id IS NOT NULL {qualify_latest_by("load_id, booking_id")}),
    opened AS (
        SELECT * FROM per_load WINDOW loads AS (PARTITION BY booking_id ORDER BY load_id)
        QUALIFY {each("@ IS DISTINCT FROM lag(@) OVER loads", separator=" OR ")})
    SELECT {COLUMN_LIST}, (row_number() OVER later)::INTEGER AS version_no,
           load_id AS from_load_id, lead(load_id) OVER later AS to_load_id
    FROM opened WINDOW later AS (PARTITION BY booking_id ORDER BY load_id)"""

BAD_ROWS = f"""
    SELECT load_id, {COLUMN_LIST},
           {_failed_columns_sql(CAST_FAILURE_PREDICATES)} AS unreadable_columns, {_failed_columns_sql(LENGTH_VIOLATION_PREDICATES)} AS long_columns
    FROM ride_staging WHERE {IS_INVALID}"""
