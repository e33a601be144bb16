"""Definitions of the tables written by the batch jobs, grouped by namespace."""

from dataclasses import replace

from farehouse.rides import BOOKING_MONTH, CSV_HEADERS, RIDE_COLUMNS, RIDE_TYPES
from farehouse.sources.csv_files import CLEAN_CSV_OPTIONS
from farehouse.sources.table import Table

RAW_SCHEMA = dict.fromkeys(RIDE_COLUMNS, "string")
TYPED_SCHEMA = {name: column_type.sql_type for name, column_type in RIDE_TYPES.items()}
LOAD_KEY_SCHEMA = {"load_id": "bigint"}
FILE_KEY_SCHEMA = {**LOAD_KEY_SCHEMA, "file_name": "string"}


def _typed(*names: str) -> dict[str, str]:
    return {name: TYPED_SCHEMA[name] for name in names}


# Landing: the latest delivery as cleaned CSV.
LANDED_RIDES = Table(
    "landed_rides",
    dict.fromkeys(CSV_HEADERS.values(), "string"),
    format="csv",
    options=CLEAN_CSV_OPTIONS,
)
UNLANDED_RECORDS = replace(LANDED_RIDES, name="unlanded_records")

# Staging: records rejected during a load for a wrong field count or malformed quoting.
REFUSED_RECORDS = Table("refused_records", {**FILE_KEY_SCHEMA, "record_text": "string"})

# Staging: the full ingestion history, as raw strings.
STAGED_RIDES = Table("staged_rides", {**LOAD_KEY_SCHEMA, **RAW_SCHEMA})
COMPACTED_RIDES = STAGED_RIDES.with_columns(first_load_id="bigint", copies="bigint")
STAGED_FROM_FILES = Table(STAGED_RIDES.name, {**FILE_KEY_SCHEMA, **RAW_SCHEMA})
STAGED_BY_HEADER = Table(
    "staged_by_header",
    {
        **FILE_KEY_SCHEMA,
        "fields": "array<struct<name:string,value:string>>",
        "ride_positions": "array<int>",
    },
)
MALFORMED_RECORDS = Table(
    "malformed_records",
    {
        **FILE_KEY_SCHEMA,
        "record_no": "bigint",
        "field_count": "int",
        "problem": "string",
        "record_text": "string",
    },
)
LOAD_RUNS = Table(
    "load_runs",
    {**LOAD_KEY_SCHEMA, "started_at": "timestamp_ntz", "is_staged": "boolean"},
)
RUN_LOG = Table(
    "run_log",
    {
        **LOAD_KEY_SCHEMA,
        "outcome": "string",
        "used_load_id": "bigint",
        "file_count": "bigint",
        "rows_appended": "bigint",
        "staging_rows": "bigint",
    },
)

# Target, direct load: one typed row per booking.
TYPED_RIDES = Table("rides", TYPED_SCHEMA, bucket_by="booking_id")
ACCEPTED_ROWS = Table("accepted_rows", {**LOAD_KEY_SCHEMA, **TYPED_SCHEMA})
# Jobs that validate all of staging overwrite BAD_ROWS. Incremental jobs append to their own quarantine tables.
BAD_ROWS = Table(
    "bad_rows",
    {
        **LOAD_KEY_SCHEMA,
        **RAW_SCHEMA,
        "unreadable_columns": "string",
        "long_columns": "string",
    },
)
BAD_LOAD_ROWS = replace(BAD_ROWS, name="bad_load_rows")
BAD_STREAM_ROWS = replace(BAD_ROWS, name="bad_stream_rows")
APPLIED_LOADS = Table("applied_loads", {**LOAD_KEY_SCHEMA, "applied_at": "timestamp"})
RIDE_HISTORY = Table(
    "ride_history",
    {
        **TYPED_SCHEMA,
        "version_no": "int",
        "from_load_id": "bigint",
        "to_load_id": "bigint",
    },
)
RIDES_BY_LOAD = TYPED_RIDES.with_columns(last_load_id="bigint")
NUMBERED_BAD_ROWS = BAD_ROWS.with_columns(quarantine_id="bigint")
REPLAYED_RIDES = TYPED_RIDES.with_columns(quarantine_id="bigint")
UNDELIVERED_ROWS = replace(BAD_ROWS, name="undelivered_rows")

# Target, star schema. The grain of the driver dimension is (rating, vehicle type), not an individual driver.
DIM_CUSTOMER = Table("dim_customer", _typed("customer_id", "customer_rating"))
DIM_DRIVER = Table(
    "dim_driver", {"driver_id": "bigint", **_typed("driver_ratings", "vehicle_type")}
)
FACT_BOOKING = Table(
    "fact_booking",
    {
        **_typed("booking_id", "customer_id"),
        "driver_id": "bigint",
        **_typed(*(name for name in RIDE_COLUMNS if name != "booking_status")),
    },
)
FACTS_BY_LOAD = replace(
    FACT_BOOKING.with_columns(**LOAD_KEY_SCHEMA), cluster_by=BOOKING_MONTH
)
UNREADABLE_ROWS = replace(BAD_ROWS, name="unreadable_rows")
FAILING_FACTS = Table(
    "failing_facts",
    {
        "rule_name": "string",
        "column_name": "string",
        **_typed("booking_id", "customer_id"),
        "driver_id": "bigint",
        **_typed("booking_date", "booking_time"),
    },
)

# Target, star schema without join fan-out: one row per customer and one per booking.
CUSTOMER_PROFILES = Table(
    "customer_profiles",
    {"customer_key": "bigint", **DIM_CUSTOMER.columns, "rating_count": "bigint"},
)
GRAIN_CUSTOMER = Table(
    "grain_dim_customer", {"customer_key": "bigint", **_typed("customer_id")}
)
GRAIN_DRIVER = replace(DIM_DRIVER, name="grain_dim_driver")
GRAIN_FACT = Table(
    "grain_fact_booking",
    {**TYPED_SCHEMA, "customer_key": "bigint", "driver_id": "bigint"},
)
