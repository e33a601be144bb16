"""Tests for the jobs that write the star schema. All bookings are synthetic."""

import pytest

from farehouse.errors import MissingTable, RulesFailed
from farehouse.plans import grain
from farehouse.plans.star import (
    build_star,
    extend_driver_dimension,
    merge_facts,
    publish_star,
    register_star_views,
)
from farehouse.quality.star import STAR_TABLES, validate_star, store_failing_facts
from farehouse.tables import (
    DIM_CUSTOMER,
    DIM_DRIVER,
    FACT_BOOKING,
    GRAIN_CUSTOMER,
    GRAIN_FACT,
)
from tests.compare import to_multiset, values
from tests.made_up import staged


@pytest.fixture
def clean(spark):
    return staged(
        spark,
        {"booking_id": "B1", "customer_rating": "4", "driver_ratings": "9"},
        {
            "booking_id": "B2",
            "customer_rating": "4.0",
            "driver_ratings": "10",
            "vehicle_type": "Van",
        },
        {"booking_id": "B3", "customer_rating": "5", "driver_ratings": ""},
        {"booking_id": "B4", "customer_id": "C2", "driver_ratings": "10.0"},
    )


@pytest.fixture
def star(clean, namespace):
    build_star(clean, namespace)
    return namespace


def test_fact_has_one_row_per_booking_and_customer_rating(star):
    assert to_multiset(star.read(DIM_CUSTOMER)) == to_multiset(
        [("C1", 4), ("C1", 5), ("C2", None)]
    )
    assert to_multiset(star.read(DIM_DRIVER)) == to_multiset(
        [(1, None, "Sedan"), (2, 10, "Sedan"), (3, 10, "Van"), (4, 9, "Sedan")]
    )
    assert to_multiset(star.read(FACT_BOOKING), "booking_id", "driver_id") == {
        ("B1", 4): 2,
        ("B2", 3): 2,
        ("B3", None): 2,
        ("B4", 2): 1,
    }
    assert values(validate_star(star), "passed") == [True] * 10


def test_views_match_stored_tables(spark, clean, star):
    register_star_views(clean, prefix="preview_")
    for table in STAR_TABLES:
        assert to_multiset(spark.table(f"preview_{table.name}")) == to_multiset(
            star.read(table)
        )


def test_models_build_individually_but_fact_requires_dimensions(clean, namespace):
    with pytest.raises(ValueError, match="unknown models"):
        build_star(clean, namespace, ["dim_vehicle"])
    with pytest.raises(MissingTable):
        build_star(clean, namespace, ["dim_driver", "fact_booking"])
    build_star(clean, namespace, ["dim_customer"])
    assert [namespace.has(table) for table in STAR_TABLES] == [True, False, False]
    assert values(validate_star(namespace), "table_name") == ["dim_customer"]


def test_stale_dimension_fails_validation_until_rebuilt(spark, star):
    new_customer_df = staged(spark, {"customer_id": "C9"})
    build_star(new_customer_df, star, ["fact_booking"])
    assert to_multiset(
        store_failing_facts(star), "rule_name", "column_name"
    ) == to_multiset([("not_null", "customer_id")])
    build_star(new_customer_df, star)
    assert store_failing_facts(star).isEmpty()


def test_quality_gate_publishes_tables_atomically(spark, star):
    assert to_multiset(
        publish_star(staged(spark, {"booking_time": None}), star)
    ) == to_multiset(
        [
            ("dim_customer", 1, 0, False, 3),
            ("dim_driver", 1, 0, False, 4),
            ("fact_booking", 1, 1, False, 7),
        ]
    )
    assert to_multiset(
        publish_star(staged(spark, {}), star), "published", "live_rows"
    ) == {(True, 1): 3}


def test_extend_driver_dimension_preserves_surrogate_keys_and_is_idempotent(
    spark, star
):
    staged_df = staged(
        spark,
        {"driver_ratings": "9.0"},
        {"driver_ratings": "11"},
        {"vehicle_type": None},
    )
    assert to_multiset(
        extend_driver_dimension(staged_df, star).filter("is_new").drop("is_new")
    ) == to_multiset([(5, None, None), (6, 11, "Sedan")])
    assert values(extend_driver_dimension(staged_df, star), "is_new") == [False] * 6


def test_fact_merge_is_idempotent_and_skips_unaffected_month_partitions(spark, star):
    updates_df = staged(
        spark,
        {"load_id": 2},
        {"load_id": 3, "booking_date": "2024-08-01", "customer_id": "C2"},
    )
    merged_rows = to_multiset(merge_facts(updates_df, star), "booking_id", "load_id")
    assert merged_rows == {
        ("B1", 3): 1,
        ("B2", None): 2,
        ("B3", None): 2,
        ("B4", None): 1,
    }
    [may_partition] = (
        folder for folder in star.folders(FACT_BOOKING) if folder.endswith("2024-05-01")
    )
    assert (
        to_multiset(merge_facts(updates_df, star), "booking_id", "load_id")
        == merged_rows
    )
    assert may_partition in star.folders(FACT_BOOKING)


def test_grain_star_with_duplicate_bookings_is_not_published(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(grain, "latest_per_key", lambda df, keys, order: df)
    with pytest.raises(RulesFailed, match="unique"):
        grain.build_grain_star(staged(spark, {}, {}), namespace)
    assert not namespace.has(GRAIN_FACT) and not namespace.has(GRAIN_CUSTOMER)
