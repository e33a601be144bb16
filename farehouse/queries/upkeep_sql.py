"""DuckDB SQL equivalents of the queries in ``queries.upkeep``."""

from farehouse.queries.shared_sql import (
    COLUMN_LIST,
    IS_INVALID,
    LENGTH_VIOLATION_PREDICATES,
    CAST_FAILURE_PREDICATES,
    LOADED_CTES,
    STAR_CTES,
    TYPED_CTES,
    LATEST_VERSIONS_CTE,
    each,
    qualify_latest_by,
    cast_column_sql,
)
from farehouse.rides import RIDE_COLUMNS

_INVALID_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {(CAST_FAILURE_PREDICATES | LENGTH_VIOLATION_PREDICATES)[name]} THEN '{name}' END"
    for name in RIDE_COLUMNS
)

RIDES_AFTER_REPLAY = f"""
    WITH repaired AS (
        SELECT {", ".join(f"{cast_column_sql(name)} AS {name}" for name in RIDE_COLUMNS)}, quarantine_id
        FROM stored_quarantine WHERE NOT {IS_INVALID}),
    winners AS (
        SELECT DISTINCT ON (booking_id) * FROM repaired ORDER BY {each("@ DESC NULLS FIRST")}, quarantine_id DESC),
    replayed AS (
        FROM winners ANTI JOIN stored_rides ON winners.booking_id = stored_rides.booking_id
        AND coalesce(stored_rides.booking_date, 'infinity') > coalesce(winners.booking_date, 'infinity'))
    SELECT {COLUMN_LIST}, 'replayed' AS outcome, quarantine_id FROM replayed
    UNION ALL BY NAME SELECT {COLUMN_LIST}, 'stored' AS outcome FROM stored_rides ANTI JOIN replayed USING (booking_id)
    UNION ALL BY NAME
    SELECT 'quarantined' AS outcome, quarantine_id, concat_ws(',', {_INVALID_COLUMN_EXPRS}) AS bad_columns
    FROM stored_quarantine WHERE {IS_INVALID}"""

RIDES_AFTER_ROLLBACK = f"""
    WITH {TYPED_CTES}, {LATEST_VERSIONS_CTE},
    withdrawn AS (SELECT DISTINCT load_id FROM ride_staging ORDER BY load_id DESC LIMIT 1 OFFSET 1),
    remaining AS (SELECT {COLUMN_LIST} FROM accepted ANTI JOIN withdrawn USING (load_id) {qualify_latest_by("booking_id")}),
    keyed AS (SELECT {COLUMN_LIST} FROM stored_rides WHERE booking_id IS NOT NULL),
    earlier AS (FROM winners UNION ALL FROM keyed ANTI JOIN winners USING (booking_id)),
    later AS (FROM remaining UNION ALL FROM keyed ANTI JOIN remaining USING (booking_id))
    SELECT *, 'reverted' AS outcome FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'unchanged' FROM (FROM later INTERSECT FROM earlier)
    UNION ALL SELECT {COLUMN_LIST}, 'unchanged' FROM stored_rides WHERE booking_id IS NULL
    UNION ALL
    SELECT *, 'deleted' FROM earlier ANTI JOIN later ON earlier.booking_id IS NOT DISTINCT FROM later.booking_id"""

STORAGE_AFTER_CLEANUP = f"""
    WITH {TYPED_CTES}, {STAR_CTES}, {LOADED_CTES},
    landings AS (SELECT load_id = (SELECT max(load_id) FROM source_records) AS is_last FROM loaded),
    counts(dataset, live_rows, freed_rows) AS (VALUES
        ('dim_customer', (SELECT count(*) FROM customers), (SELECT count(*) FROM stored_customers)),
        ('dim_driver', (SELECT count(*) FROM pairs), (SELECT count(*) FROM stored_drivers)),
        ('fact_booking', (SELECT count(*) FROM facts), (SELECT count(*) FROM stored_facts)),
        ('landing', (SELECT count(*) FROM landings WHERE is_last), (SELECT count(*) FROM landings WHERE NOT is_last)))
    SELECT dataset, live_rows, live_rows AS held_rows, freed_rows FROM counts"""
