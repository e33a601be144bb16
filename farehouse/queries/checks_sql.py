"""DuckDB SQL equivalents of the exact-result queries in ``queries.checks``."""

from farehouse.queries.shared_sql import (
    COLUMN_LIST,
    IS_INVALID,
    CAST_FAILURE_PREDICATES,
    STAR_CTES,
    MISSING_TOKEN_LITERALS,
    TYPED_CTES,
    each,
    cast_column_sql,
)
from farehouse.rides import FLAGS, LENGTH_LIMITS

_RECONCILED_COLUMNS = (
    "customer_id",
    "booking_date",
    "booking_time",
    "vehicle_type",
    "booking_value",
    "ride_distance",
)


def not_null(table: str, column: str) -> str:
    """Build a test query that counts null values in a column."""
    return f"SELECT '{table}', '{column}', 'not_null', count(*) FROM {table} WHERE {column} IS NULL"


def max_length(table: str, column: str, limit: int) -> str:
    """Build a test query that counts values longer than ``limit``."""
    return f"SELECT '{table}', '{column}', 'max_length', count(*) FROM {table} WHERE length({column}) > {limit}"


def unique(table: str, key: str) -> str:
    """Build a test query that counts duplicate keys, ignoring rows with a null in any key column."""
    key_not_null = each("@ IS NOT NULL", key.split(","), " AND ")
    duplicate_keys_sql = (
        f"SELECT 1 FROM {table} WHERE {key_not_null} GROUP BY {key} HAVING count(*) > 1"
    )
    return f"SELECT '{table}', '{key}', 'unique', count(*) FROM ({duplicate_keys_sql})"


def relationship(table: str, column: str, parent_table: str, parent_column: str) -> str:
    """Build a test query that counts rows whose non-null foreign key is missing from the parent table."""
    return f"""SELECT '{table}', '{column}', 'relationships', count(*)
               FROM {table} child ANTI JOIN {parent_table} parent ON child.{column} = parent.{parent_column}
               WHERE child.{column} IS NOT NULL"""


def union_test_results(*test_queries: str) -> str:
    """Build a query that unions the test results and adds a ``passed`` column."""
    table_alias = "results(table_name, column_name, rule_name, failures)"
    return f"SELECT *, failures = 0 AS passed FROM ({' UNION ALL '.join(test_queries)}) {table_alias}"


def _cast_failures_sql(column: str) -> str:
    # The cast is lossless only if, after applying the exponent, all digits past the fourth decimal place are zero.
    mantissa = f"regexp_extract({column}, '[0-9.]+')"
    exponent = f"coalesce(TRY_CAST(regexp_extract({column}, '[eE]([+-]?[0-9]+)', 1) AS INTEGER), 0)"
    excess_digits = f"replace({mantissa}, '.', '')[greatest(len(split_part({mantissa}, '.', 1)) + {exponent} + 5, 1):]"
    is_rounded = (
        "false"
        if column in ("booking_date", "booking_time")
        else f"regexp_matches({excess_digits}, '[1-9]')"
    )
    return f"""
        SELECT '{column}' AS column_name,
               count(*) FILTER ({column} IS NULL) AS null_values, count(*) FILTER ({column} = '') AS empty_values,
               count({cast_column_sql(column)}) AS readable_values,
               count(*) FILTER ({CAST_FAILURE_PREDICATES[column]}) AS unreadable_values,
               count({cast_column_sql(column)}) FILTER ({is_rounded}) AS rounded_values,
               min({column}) FILTER ({CAST_FAILURE_PREDICATES[column]}) AS first_unreadable
        FROM ride_staging"""


def _render_per_flag(template: str, separator: str = " OR ") -> str:
    return (
        "("
        + separator.join(
            template.format(flag=flag, reason=reason) for flag, reason in FLAGS.values()
        )
        + ")"
    )


CAST_FAILURES = " UNION ALL ".join(map(_cast_failures_sql, CAST_FAILURE_PREDICATES))

LENGTH_CHECKS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {limit} AS max_allowed, count(*) FILTER (length({column}) > {limit}) AS failures,
               max(length({column}))::INTEGER AS longest, failures = 0 AS passed
        FROM ride_staging"""
    for column, limit in LENGTH_LIMITS.items()
)

COLUMN_PROFILES = each(
    f"""SELECT '@' AS column_name, count(*) - count(@) AS null_values, count(*) FILTER (@ = '') AS empty_values,
               count(*) FILTER (@ IN ({MISSING_TOKEN_LITERALS})) AS token_values,
               count(*) FILTER (@ LIKE ' %' OR @ LIKE '% ') AS padded_values, count(DISTINCT @) AS distinct_values,
               any_value(top) AS top_value, count(*) FILTER (@ = top) AS top_count
        FROM (SELECT @, (SELECT @ FROM ride_staging GROUP BY @ ORDER BY count(@) DESC, @ LIMIT 1) AS top
              FROM ride_staging)""",
    separator=" UNION ALL ",
)

DUPLICATE_IDS = """
    WITH ids AS (
        SELECT load_id, booking_id, count(*) AS copies
        FROM ride_staging GROUP BY GROUPING SETS ((load_id, booking_id), (booking_id))),
    scopes AS (SELECT load_id FROM ride_staging UNION SELECT NULL)
    SELECT scopes.load_id, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_ids,
           row_count - distinct_ids AS duplicate_rows, count(booking_id) FILTER (copies > 1) AS repeated_ids
    FROM scopes LEFT JOIN ids ON scopes.load_id IS NOT DISTINCT FROM ids.load_id GROUP BY scopes.load_id"""

CONFLICTING_VERSIONS = f"""
    WITH {TYPED_CTES},
    dated AS (
        SELECT *, dense_rank() OVER (PARTITION BY booking_id ORDER BY {COLUMN_LIST}) AS variant,
               first(booking_date) OVER (PARTITION BY booking_id ORDER BY booking_date DESC NULLS FIRST) AS winning_date
        FROM accepted WHERE booking_id IS NOT NULL)
    SELECT booking_id, count(*) AS row_count, count(DISTINCT variant) AS version_count,
           count(DISTINCT load_id) AS load_count, count(DISTINCT customer_id) AS customer_count, winning_date,
           count(DISTINCT variant) FILTER (booking_date IS NOT DISTINCT FROM winning_date) AS tied_versions,
           tied_versions > 1 AS is_ambiguous
    FROM dated GROUP BY booking_id, winning_date HAVING version_count > 1"""

LOAD_AUDIT = f"""
    WITH judged AS (
        SELECT load_id, started_at, booking_id, {IS_INVALID} AS is_bad,
               dense_rank() OVER (ORDER BY {COLUMN_LIST}) AS content,
               load_id > min(load_id) OVER (PARTITION BY {COLUMN_LIST}) AS is_resent,
               load_id = min(load_id) OVER (PARTITION BY booking_id) AS is_new,
               started_at::DATE - ({cast_column_sql("booking_date")}) > 45 AS is_late
        FROM ride_staging LEFT JOIN load_runs USING (load_id)),
    loads AS (
        SELECT load_id, started_at, count(*) AS row_count, count(*) FILTER (is_bad) AS bad_rows,
               count(*) FILTER (is_resent) AS resent_rows, count(*) FILTER (is_late) AS late_rows,
               count(DISTINCT booking_id) FILTER (is_new) AS new_ids, list(content ORDER BY content) AS contents
        FROM judged GROUP BY load_id, started_at)
    SELECT * EXCLUDE (contents), contents IS NOT DISTINCT FROM lag(contents) OVER (ORDER BY load_id) AS same_as_previous
    FROM loads"""

LINKED_CUSTOMERS = """
    WITH RECURSIVE
    bookings AS (
        SELECT DISTINCT booking_id, customer_id FROM ride_staging WHERE booking_id <> '' AND customer_id <> ''),
    links AS (
        SELECT DISTINCT a.customer_id, b.customer_id AS other
        FROM bookings a JOIN bookings b USING (booking_id) WHERE a.customer_id <> b.customer_id),
    reach AS (
        SELECT * FROM links
        UNION SELECT reach.customer_id, links.other FROM reach JOIN links ON reach.other = links.customer_id),
    members AS (SELECT customer_id, min(other) AS group_id FROM reach GROUP BY customer_id)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM members"""

FANOUT = f"""
    WITH {TYPED_CTES}, {STAR_CTES},
    sides AS (
        SELECT booking_id, true AS in_fact, booking_value FROM facts
        UNION ALL SELECT booking_id, false, -booking_value FROM readable)
    SELECT booking_id, count(*) FILTER (NOT in_fact) AS staged_rows, count(*) FILTER (in_fact) AS fact_rows,
           coalesce(sum(booking_value), 0)::DECIMAL(28,4) AS overstated_value
    FROM sides GROUP BY booking_id HAVING fact_rows > staged_rows"""

STAR_TESTS = union_test_results(
    not_null("stored_customers", "customer_id"),
    *(not_null("stored_drivers", column) for column in ("driver_id", "vehicle_type")),
    *(
        not_null("stored_facts", column)
        for column in ("booking_id", "booking_date", "booking_time", "customer_id")
    ),
    unique("stored_drivers", "driver_id"),
    relationship("stored_facts", "customer_id", "stored_customers", "customer_id"),
    relationship("stored_facts", "driver_id", "stored_drivers", "driver_id"),
)

FAILING_FACTS = """
    WITH facts AS (SELECT booking_id, customer_id, driver_id, booking_date, booking_time FROM stored_facts)
    SELECT 'relationships' AS rule_name, 'customer_id' AS column_name, *
    FROM facts ANTI JOIN stored_customers USING (customer_id) WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'relationships', 'driver_id', *
    FROM facts ANTI JOIN stored_drivers USING (driver_id) WHERE driver_id IS NOT NULL
    """ + each(
    " UNION ALL SELECT 'not_null', '@', * FROM facts WHERE @ IS NULL",
    ("booking_id", "booking_date", "booking_time", "customer_id"),
    separator="",
)

TYPED_TABLE_TESTS = "WITH rides AS (SELECT * FROM stored_rides) " + union_test_results(
    not_null("rides", "booking_id"),
    unique("rides", "booking_id"),
    *(max_length("rides", column, limit) for column, limit in LENGTH_LIMITS.items()),
)

BOOKING_RULE_FAILURES = f"""
    WITH rides AS (SELECT *, {_render_per_flag("(({flag} = 1) IS TRUE)::INTEGER", " + ")} AS flags FROM stored_rides),
    counts AS (
        SELECT count(*) AS checked_rows,
               count(*) FILTER ({_render_per_flag("{flag} <> 1")}) AS flag_value,
               count(*) FILTER (flags > 1) AS several_flags,
               count(*) FILTER ({_render_per_flag("({reason} <> '' AND {flag} IS DISTINCT FROM 1)")}) AS reason_without_flag,
               count(*) FILTER ({_render_per_flag("({flag} = 1 AND ({reason} <> '') IS NOT TRUE)")}) AS flag_without_reason,
               count(*) FILTER (booking_status = 'Completed' AND flags > 0) AS completed_with_flag,
               count(*) FILTER (booking_status = 'Cancelled' AND cancelled_rides_by_customer IS DISTINCT FROM 1
                                AND cancelled_rides_by_driver IS DISTINCT FROM 1) AS cancelled_without_flag,
               count(*) FILTER (least(driver_ratings, customer_rating) < 1
                                OR greatest(driver_ratings, customer_rating) > 5) AS rating_range,
               count(*) FILTER (avg_vtat < 0 OR avg_ctat < 0 OR booking_value < 0 OR ride_distance < 0)
                   AS negative_amount
        FROM rides)
    SELECT rule_name, failures, checked_rows
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE failures)"""

FARE_OUTLIERS = """
    WITH ranked AS (
        SELECT booking_id, vehicle_type, booking_value, count(*) OVER (PARTITION BY vehicle_type) AS fares,
               row_number() OVER (PARTITION BY vehicle_type ORDER BY booking_value) AS place
        FROM stored_rides WHERE booking_value IS NOT NULL),
    compared AS (
        SELECT booking_id, vehicle_type, booking_value,
               max(booking_value) FILTER (place = ceil(fares / 4)) OVER (PARTITION BY vehicle_type) AS lower_quartile,
               max(booking_value) FILTER (place = ceil(3 * fares / 4)) OVER (PARTITION BY vehicle_type)
                   AS upper_quartile
        FROM ranked)
    SELECT * FROM compared
    WHERE greatest(lower_quartile - booking_value::DECIMAL(28,4), booking_value::DECIMAL(28,4) - upper_quartile)
          > 3 * (upper_quartile::DECIMAL(28,4) - lower_quartile)"""

LOAD_PATH_MISMATCHES = f"""
    WITH facts AS (SELECT * FROM stored_facts WHERE booking_id IS NOT NULL)
    SELECT booking_id, 'differs' AS finding, count(*) AS fact_rows,
           concat_ws(',', {each("CASE WHEN bool_or(r.@ IS DISTINCT FROM f.@) THEN '@' END", _RECONCILED_COLUMNS)})
               AS differing_columns
    FROM stored_rides r JOIN facts f USING (booking_id) GROUP BY booking_id HAVING differing_columns <> ''
    UNION ALL
    SELECT booking_id, 'missing_in_typed', count(*), ''
    FROM facts ANTI JOIN stored_rides USING (booking_id) GROUP BY booking_id
    UNION ALL
    SELECT booking_id, 'missing_in_fact', 0, ''
    FROM stored_rides ANTI JOIN facts USING (booking_id) WHERE booking_id IS NOT NULL"""
