"""Test source file and staging checks against hand-computed results. All input is synthetic.

Headers, missing-value tokens and length limits are hardcoded so that a change to the column dictionary fails a test.
"""

from datetime import datetime

from farehouse.queries import checks, ingest
from farehouse.rides import MISSING_TOKENS
from tests.compare import assert_rows
from tests.made_up import make_ride_record

HEADER = (
    "Date,Time,Booking ID,Booking Status,Customer ID,Vehicle Type,Pickup Location,Drop Location,Avg VTAT,Avg CTAT,"
    "Cancelled Rides by Customer,Reason for Cancelling by Customer,Cancelled Rides by Driver,"
    "Driver Cancellation Reason,Incomplete Rides,Incomplete Rides Reason,Booking Value,Ride Distance,"
    "Driver Ratings,Customer Rating,Payment Method"
)
EXPECTED_MISSING_TOKENS = (
    "null",
    "NULL",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
EXPECTED_LENGTH_LIMITS = {
    "booking_id": 50,
    "booking_status": 50,
    "customer_id": 50,
    "vehicle_type": 50,
    "pickup_location": 100,
    "drop_location": 100,
    "reason_for_cancelling_by_customer": 255,
    "driver_cancellation_reason": 255,
    "incomplete_rides_reason": 255,
    "payment_method": 50,
}


def make_source_records(**files):
    return [
        {
            "load_id": 1,
            "file_name": file_name,
            "record_no": record_no,
            "record_text": text,
        }
        for file_name, records in files.items()
        for record_no, text in enumerate(records, 1)
    ]


def make_single_column_rows(column, *values):
    return [{column: value} for value in values]


def test_source_file_check(run_on):
    drifted_header = HEADER.replace("Date,Time", "Time,Date").replace(
        "Payment Method", "Paid,Tip"
    )
    records = make_source_records(
        good=[HEADER, make_ride_record(drop_location="a,\nb")],
        drifted=[drifted_header, "," * 19, "," * 21, "," * 21],
        bare=[HEADER],
    )
    assert_rows(
        run_on(ingest.source_file_check, source_records=records),
        (1, "good", 21, 0, 0, 0, 1, 0, 0, 1, True),
        (1, "drifted", 22, 1, 2, 2, 3, 1, 2, 0, False),
        (1, "bare", 21, 0, 0, 0, 0, 0, 0, 0, True),
    )


def test_source_file_preview(run_on):
    rows = [
        make_ride_record(booking_id=text)
        for text in ("NA", " NA", 'a"b', "", "fifth", "sixth")
    ]
    preview_df = run_on(
        ingest.source_file_preview,
        source_records=make_source_records(a=[HEADER, "short", *rows], b=[HEADER]),
    )
    assert_rows(
        preview_df.select("record_no", "booking_id"),
        (3, None),
        (4, " NA"),
        (5, 'a"b'),
        (6, None),
        (7, "fifth"),
    )


def test_type_inference(run_on):
    records = make_source_records(
        a=['whole,gaps,"point, too",words', "1,2,3.0,4", '"-5",NA,5E1,four', "short"],
        b=["alone"],
    )
    assert_rows(
        run_on(ingest.source_type_inference, source_records=records).drop("load_id"),
        ("a", 1, "whole", 0, 2, 0, 0, "integer"),
        ("a", 2, "gaps", 1, 1, 0, 0, "float"),
        ("a", 3, "point, too", 0, 0, 2, 0, "float"),
        ("a", 4, "words", 0, 1, 0, 1, "text"),
        ("b", 1, "alone", 0, 0, 0, 0, "text"),
    )


def test_cast_failures(run_on):
    fares = make_single_column_rows(
        "booking_value", "", "1.23456", "1.50000", " 4 ", "tbd", " ", "1e14"
    )
    report_df = run_on(
        checks.cast_failure_report,
        [*fares, {"booking_date": "2023-02-29", "booking_time": "24:00:00"}],
    )
    assert report_df.count() == 11
    assert_rows(
        report_df.filter("null_values < 8"),
        ("booking_value", 1, 1, 3, 3, 1, " "),
        ("booking_date", 0, 0, 7, 1, 0, "2023-02-29"),
        ("booking_time", 0, 0, 7, 1, 0, "24:00:00"),
    )


def test_length_limits(run_on):
    rows = [
        {name: "é" * (limit + extra) for name, limit in EXPECTED_LENGTH_LIMITS.items()}
        for extra in (0, 1)
    ]
    assert_rows(
        run_on(checks.length_limit_check, rows),
        *(
            (name, limit, 1, limit + 1, False)
            for name, limit in EXPECTED_LENGTH_LIMITS.items()
        ),
    )
    assert_rows(
        run_on(
            checks.typed_table_constraints,
            stored=[*rows, rows[0], {"booking_id": None}],
        ).drop("table_name"),
        ("booking_id", "not_null", 1, False),
        ("booking_id", "unique", 1, False),
        *((name, "max_length", 1, False) for name in EXPECTED_LENGTH_LIMITS),
    )


def test_column_profile(run_on):
    assert MISSING_TOKENS == EXPECTED_MISSING_TOKENS
    rows = make_single_column_rows(
        "payment_method",
        *EXPECTED_MISSING_TOKENS,
        None,
        "",
        "none",
        " NA",
        "b",
        "b",
        "a ",
        "a ",
    )
    assert_rows(
        run_on(checks.staging_column_profile, rows).filter(
            "column_name IN ('payment_method', 'avg_vtat')"
        ),
        ("payment_method", 1, 1, 18, 3, 23, "a ", 2),
        ("avg_vtat", 26, 0, 0, 0, 0, None, 0),
    )


def test_duplicate_ids(run_on):
    rows = [
        *make_single_column_rows("booking_id", "a", "a", None, None),
        *({"load_id": 2, "booking_id": text} for text in "aA"),
    ]
    assert_rows(
        run_on(checks.duplicate_booking_count, rows),
        (1, 4, 2, 2, 1),
        (2, 2, 2, 0, 0),
        (None, 6, 3, 3, 1),
    )


def test_conflicting_versions(run_on):
    rows = [
        *(
            {"booking_id": "same", "booking_value": fare}
            for fare in ("4", "4.0", "unreadable")
        ),
        *(
            {"booking_id": "tied", "customer_id": customer_id, "load_id": load_id}
            for customer_id, load_id in zip("aab", (1, 2, 2))
        ),
        *(
            {"booking_id": "undated", "booking_date": date}
            for date in ("2024-05-01", None)
        ),
    ]
    assert_rows(
        run_on(checks.conflicting_booking_versions, rows),
        ("tied", 3, 2, 2, 2, "2024-05-01", 2, True),
        ("undated", 2, 2, 1, 1, None, 1, False),
    )


def test_load_audit(run_on):
    base_rows = [{}, {}, {"booking_id": "B2", "avg_vtat": "soon"}]
    rows = [
        {**row, "load_id": load_id}
        for load_id, load_rows in ((1, base_rows), (2, base_rows), (4, base_rows[1:]))
        for row in load_rows
    ]
    runs = [
        {"load_id": 1, "started_at": datetime(2024, 6, 15, 23)},
        {"load_id": 2, "started_at": datetime(2024, 6, 16)},
    ]
    assert_rows(
        run_on(checks.load_audit, rows, load_runs=runs),
        (1, "2024-06-15 23:00:00", 3, 1, 0, 0, 2, False),
        (2, "2024-06-16 00:00:00", 3, 1, 3, 3, 0, True),
        (4, None, 2, 1, 2, 0, 0, False),
    )


def test_fact_fanout(run_on):
    rows = [
        {"booking_id": "B1", "customer_rating": "4", "booking_value": "10"},
        {"booking_id": "B1", "customer_rating": "4.0", "booking_value": "2.5"},
        {"booking_id": None, "customer_rating": None},
        {"booking_id": "B2", "customer_rating": "5", "booking_value": "1"},
        {"booking_id": "B3", "customer_id": None, "booking_value": "9"},
    ]
    assert_rows(
        run_on(checks.fact_fanout_check, rows),
        ("B1", 2, 6, 25),
        (None, 1, 3, 0),
        ("B2", 1, 3, 2),
    )
