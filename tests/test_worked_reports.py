"""Test typed table and star schema checks and reports against hand-computed results. All rides are synthetic."""

from farehouse.queries import checks
from tests.compare import assert_rows
from tests.made_up import make_typed_row


def test_booking_rules(run_on):
    stored_rows = [
        {
            "booking_status": "Cancelled",
            "cancelled_rides_by_customer": 1,
            "reason_for_cancelling_by_customer": "late",
        },
        {
            "booking_status": "Cancelled",
            "cancelled_rides_by_driver": 1,
            "driver_cancellation_reason": "far",
        },
        {
            "booking_status": "Cancelled",
            "incomplete_rides": 1,
            "incomplete_rides_reason": "tyre",
        },
        {
            "cancelled_rides_by_customer": 1,
            "cancelled_rides_by_driver": 1,
            "driver_cancellation_reason": "",
        },
        {"incomplete_rides": 2, "incomplete_rides_reason": "tyre"},
        {
            "cancelled_rides_by_driver": 0,
            "driver_ratings": 1,
            "customer_rating": 5,
            "booking_value": 0,
        },
        {
            "driver_ratings": 0.9999,
            "customer_rating": 7.5,
            "avg_vtat": -1,
            "ride_distance": -1,
        },
    ]
    assert_rows(
        run_on(checks.booking_rule_checks, stored=stored_rows),
        ("flag_value", 2, 7),
        ("several_flags", 1, 7),
        ("reason_without_flag", 1, 7),
        ("flag_without_reason", 1, 7),
        ("completed_with_flag", 1, 7),
        ("cancelled_without_flag", 1, 7),
        ("rating_range", 1, 7),
        ("negative_amount", 1, 7),
    )


def test_fare_outliers_are_more_than_three_iqrs_outside_quartiles(run_on):
    fares = [3.99, 4, 10, 10, 11, 11, 11, 12, 12, 12, 18, 18.01, None]
    stored_rows = [
        *({"vehicle_type": None, "booking_value": fare} for fare in fares),
        {"booking_value": 900},
    ]
    assert_rows(
        run_on(checks.fare_outliers, stored=stored_rows),
        ("B1", None, 3.99, 10, 12),
        ("B12", None, 18.01, 10, 12),
    )


def test_reconciliation(run_on):
    facts = [
        *[make_typed_row(booking_id="B1")] * 2,
        make_typed_row(booking_id="B2", booking_value=3),
        make_typed_row(booking_id="B2", customer_id=None),
        make_typed_row(booking_id="b3"),
        make_typed_row(booking_id=None),
    ]
    assert_rows(
        run_on(
            checks.typed_fact_reconciliation, stored=[{}, {}, {}], stored_facts=facts
        ),
        ("B2", "differs", 2, "customer_id,booking_value"),
        ("B3", "missing_in_fact", 0, ""),
        ("b3", "missing_in_typed", 1, ""),
    )
