"""Test table build and repair jobs against hand-computed results. All bookings are synthetic."""

import pytest

from farehouse.plans.repairs import replay_quarantine, roll_back_load
from farehouse.plans.routes import Warehouse
from farehouse.queries import star, upkeep
from farehouse.tables import STAGED_RIDES, TYPED_RIDES
from tests.compare import assert_rows, values
from tests.made_up import staged, make_staged_row


def test_one_row_per_customer(run_on):
    ratings = [
        ("2024-1-1", "5"),
        ("2024-1-1", "5.0"),
        ("2024-2-1", "3"),
        ("2024-3-1", None),
    ]
    rows = [
        {"customer_id": "a", "booking_date": date, "customer_rating": rating}
        for date, rating in ratings
    ]
    rows += [{"customer_id": customer_id} for customer_id in ("Z", "", None)]
    assert_rows(
        run_on(star.dim_customer_one_row, rows),
        (1, "", None, 0),
        (2, "Z", None, 0),
        (3, "a", 3, 2),
    )


def test_one_row_per_booking(run_on):
    rows = [
        {
            "booking_id": "B1",
            "customer_id": "loser",
            "booking_date": "2024-1-1",
            "driver_ratings": "1",
        },
        {"booking_id": "B1", "customer_id": "n", "driver_ratings": "4"},
        {"booking_id": "B2", "customer_id": "m", "driver_ratings": "5"},
        {"booking_id": "B3", "customer_id": None},
        {"booking_id": None, "customer_id": "a"},
    ]
    keys_df = run_on(star.fact_one_row_per_booking, rows).select(
        "booking_id", "customer_key", "driver_id"
    )
    assert_rows(keys_df, ("B1", 2, 3), ("B2", 1, 2), ("B3", None, None))


def test_quarantine_replay(run_on):
    rows = [
        {"booking_id": "B1"},
        {"booking_id": "B1"},
        {"booking_id": "B2", "booking_date": "2024-04-30"},
        {"booking_id": None},
        {
            "booking_id": "x" * 51,
            "booking_time": "24:00:00",
            "booking_value": "1,250.00",
        },
    ]
    quarantined_rows = [
        make_staged_row(quarantine_id=i, **row) for i, row in enumerate(rows, 1)
    ]
    result_df = run_on(
        upkeep.quarantine_replay, stored=[{}, {}], stored_quarantine=quarantined_rows
    )
    assert_rows(
        result_df.select("booking_id", "outcome", "quarantine_id", "bad_columns"),
        ("B1", "replayed", 2, None),
        ("B2", "stored", None, None),
        (None, "replayed", 4, None),
        (None, "quarantined", 5, "booking_time,booking_id,booking_value"),
    )


def test_load_rollback(run_on):
    versions = [
        (2, "B1", "9"),
        (1, "B2", "5"),
        (2, "B2", "9"),
        (2, "resent", "9"),
        (3, "resent", "9"),
        (2, "new", "9"),
        (1, None, "5"),
        (2, None, "9"),
    ]
    rows = [
        {"load_id": load_id, "booking_id": key, "booking_value": fare}
        for load_id, key, fare in versions
    ]
    stored_rows = [
        {"booking_id": key, "booking_value": 1} for key in ("B1", "B2", "B3", None)
    ]
    assert_rows(
        run_on(upkeep.load_rollback, rows, stored_rows).select(
            "booking_id", "booking_value", "outcome"
        ),
        ("B1", 1, "reverted"),
        ("B2", 5, "reverted"),
        ("B3", 1, "unchanged"),
        ("resent", 9, "unchanged"),
        ("new", 9, "deleted"),
        (None, 1, "unchanged"),
        (None, 5, "reverted"),
    )
