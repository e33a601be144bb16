"""Common table expressions (CTEs) and SQL builders shared by the DuckDB queries."""

from collections.abc import Iterable

from farehouse.rides import CAST_TYPES, LENGTH_LIMITS, MISSING_TOKENS, RIDE_COLUMNS


def each(
    template: str, columns: Iterable[str] = RIDE_COLUMNS, separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals. Values are not escaped and must not contain quotes."""
    return each("'@'", values)


def parse_decimal_sql(expr: str) -> str:
    """Build an expression that parses a string as a decimal, yielding null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(trim({expr}) AS DECIMAL(18,4)) END"


def cast_column_sql(column: str) -> str:
    """Build an expression that casts a staging column to its target type, yielding null on failure."""
    if column == "booking_date":
        return """CASE WHEN regexp_full_match(booking_date, ' *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *')
                        AND trim(booking_date) NOT LIKE '0000%' THEN TRY_CAST(trim(booking_date) AS DATE) END"""
    if column == "booking_time":
        return """CASE WHEN regexp_full_match(booking_time, ' *[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} *')
                       THEN strftime(try_strptime(trim(booking_time), '%H:%M:%S'), '%H:%M:%S') END"""
    return parse_decimal_sql(column) if column in CAST_TYPES else column


def build_typed_ctes(staging_table: str) -> str:
    """Build the CTEs that cast and validate a staging table.

    ``typed`` holds every row, with failed casts set to null. ``readable`` excludes rows with cast failures,
    and ``accepted`` also excludes rows that exceed a length limit.
    """
    return f"""
        typed AS (
            SELECT load_id, {", ".join(f"{cast_column_sql(column)} AS {column}" for column in RIDE_COLUMNS)},
                   {CAST_FAILURE_COUNT} AS unreadable_values, {IS_TOO_LONG} AS is_too_long
            FROM {staging_table}),
        readable AS (SELECT load_id, {COLUMN_LIST} FROM typed WHERE unreadable_values = 0),
        accepted AS (SELECT load_id, {COLUMN_LIST} FROM typed WHERE unreadable_values = 0 AND NOT is_too_long)"""


def qualify_latest_by(key: str) -> str:
    """Build a QUALIFY clause that keeps the latest row per key, sorting all ride columns descending, nulls first."""
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {each('@ DESC NULLS FIRST')}) = 1"


def build_fact_sql(
    rides_table: str, customer_dim: str, driver_dim: str, extra_columns: str = ""
) -> str:
    """Build the fact query, which left joins typed rides to the driver and customer dimensions."""
    passthrough_columns = RIDE_COLUMNS[
        RIDE_COLUMNS.index("vehicle_type") : RIDE_COLUMNS.index("driver_ratings")
    ]
    return f"""
        SELECT ride.booking_id, customer.customer_id, pair.driver_id, ride.booking_date, ride.booking_time,
               {each("ride.@", passthrough_columns)}, pair.driver_ratings, customer.customer_rating, ride.payment_method {extra_columns}
        FROM {rides_table} ride
        LEFT JOIN {driver_dim} pair USING (driver_ratings, vehicle_type)
        LEFT JOIN {customer_dim} customer USING (customer_id)"""


COLUMN_LIST = each("@")
MISSING_TOKEN_LITERALS = to_sql_literals(MISSING_TOKENS)
CAST_FAILURE_PREDICATES = {
    column: f"(coalesce({column}, '') <> '' AND ({cast_column_sql(column)}) IS NULL)"
    for column in CAST_TYPES
}
LENGTH_VIOLATION_PREDICATES = {
    column: f"coalesce(length({column}) > {limit}, false)"
    for column, limit in LENGTH_LIMITS.items()
}
CAST_FAILURE_COUNT = (
    "("
    + " + ".join(
        f"{predicate}::INTEGER" for predicate in CAST_FAILURE_PREDICATES.values()
    )
    + ")"
)
IS_TOO_LONG = "(" + " OR ".join(LENGTH_VIOLATION_PREDICATES.values()) + ")"
IS_INVALID = f"({CAST_FAILURE_COUNT} > 0 OR {IS_TOO_LONG})"
DRIVER_ROW_NUMBER = "row_number() OVER (ORDER BY driver_ratings DESC NULLS FIRST, vehicle_type NULLS FIRST)"

TYPED_CTES = build_typed_ctes("ride_staging")
LATEST_VERSIONS_CTE = (
    f"winners AS (SELECT {COLUMN_LIST} FROM accepted {qualify_latest_by('booking_id')})"
)

UPSERT_SELECT = f"""
    SELECT * FROM winners
    UNION ALL SELECT {COLUMN_LIST} FROM stored_rides ANTI JOIN winners USING (booking_id)"""

STAR_CTES = f"""
    customers AS (SELECT customer_id, customer_rating FROM readable WHERE customer_id IS NOT NULL GROUP BY ALL),
    pairs AS (SELECT {DRIVER_ROW_NUMBER} AS driver_id, * FROM (SELECT DISTINCT driver_ratings, vehicle_type FROM readable)),
    facts AS ({build_fact_sql("readable", "customers", "pairs")})"""

RECORDS_CTES = """
    parsed AS (
        SELECT *, record_no = min(record_no) OVER (PARTITION BY load_id, file_name) AS is_header,
               [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
                FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields
        FROM source_records),
    headers AS (
        SELECT load_id, file_name, [coalesce(name, '') FOR name IN fields] AS names FROM parsed WHERE is_header),
    records AS (SELECT * FROM parsed WHERE NOT is_header)"""

LOADED_CTES = f"""{RECORDS_CTES},
    loaded AS (
        SELECT load_id, file_name, record_no,
               {", ".join(f"fields[{position}] AS {column}" for position, column in enumerate(RIDE_COLUMNS, 1))}
        FROM records WHERE len(fields) = {len(RIDE_COLUMNS)}),
    cleaned AS (
        SELECT load_id, file_name, record_no, {each(f"CASE WHEN @ NOT IN ('', {MISSING_TOKEN_LITERALS}) THEN @ END AS @")}
        FROM loaded)"""
