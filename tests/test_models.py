"""Tests for model accuracy on held-out bookings and model behavior on edge cases."""

import math
from datetime import date

import numpy as np
import pytest
from farehouse.models.segments import segment_customers
from farehouse.queries.snapshot import read_table
from farehouse.tables import TYPED_RIDES
from tests.compare import values
from tests.made_up import EdgeCaseTables, make_df, make_rides_df

EARLIER = date(2024, 9, 30)
LATER = date(2024, 10, 1)


@pytest.fixture(scope="module")
def snapshot(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def awkward(spark):
    return make_df(spark, EdgeCaseTables(4).all()["stored_rides"], TYPED_RIDES.columns)


def test_customers_with_identical_features_share_a_segment(spark):
    rides_df = make_rides_df(
        spark,
        {"customer_id": "", "booking_value": 10},
        {"customer_id": "twin", "booking_value": 10},
        {"customer_id": "other", "booking_value": -5, "cancelled_rides_by_driver": 1},
        {"customer_id": "other", "cancelled_rides_by_customer": 2},
        {"customer_id": None},
    )
    blank_id_row, other_row, matching_row = (
        segment_customers(rides_df).orderBy("customer_id").collect()
    )
    assert (blank_id_row[1:4], other_row[1:4]) == ((1, 10, 0.0), (2, 0, 0.5))
    assert blank_id_row.segment == matching_row.segment != other_row.segment
    assert values(segment_customers(rides_df.limit(1)), "segment") == [0]
    assert segment_customers(rides_df.limit(0)).isEmpty()
