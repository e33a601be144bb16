"""Tests that processing a small batch does not shuffle a large stored table. All bookings are synthetic."""

import pytest
from pyspark.sql import functions as F

from farehouse.operators.joins import prefilter_by_batch_keys
from farehouse.operators.sieve import KeyBloomFilter
from farehouse.plans.repairs import roll_back_load
from farehouse.plans.star import merge_facts
from farehouse.sources.namespace import Change, Namespace
from farehouse.streaming.staging import read_staged_stream
from farehouse.streaming.tables import STREAMED_CUSTOMERS, start_customer_dimension
from farehouse.streaming.totals import LOAD_QUALITY, start_quality_monitor
from farehouse.tables import (
    DIM_CUSTOMER,
    DIM_DRIVER,
    FACT_BOOKING,
    STAGED_RIDES,
    TYPED_RIDES,
)
from tests.compare import to_multiset, values
from tests.made_up import make_rides_df, staged, make_staged_row, write_parquet

STORED_ROWS = 10_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session whose broadcast threshold fits a small batch but not the stored tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    return session


@pytest.fixture
def target(session, tmp_path):
    numbered_df = make_rides_df(session, {}).withColumn(
        "driver_id", F.expr(f"explode(sequence(1L, {STORED_ROWS}))")
    )
    stored_df = numbered_df.withColumns(
        {
            "booking_id": F.expr("'B' || nullif(driver_id, 7)"),
            "customer_id": F.expr("'C' || driver_id"),
        }
    )
    target = Namespace(session, str(tmp_path / "target"))
    with target.change() as change:
        change.create(DIM_DRIVER)
        for table in (TYPED_RIDES, DIM_CUSTOMER, FACT_BOOKING):
            change.replace(table, stored_df)
    return target


@pytest.fixture
def merged_ids(monkeypatch):
    """Capture the booking IDs of stored rows that are passed to the merge rather than copied unchanged."""
    booking_ids, original_rewrite = [], Change.rewrite

    def spy_rewrite(change, table, affected, apply, *args):
        def spy_apply(stored_df):
            booking_ids.extend(values(stored_df, "booking_id"))
            return apply(stored_df)

        return original_rewrite(change, table, affected, spy_apply, *args)

    monkeypatch.setattr(Change, "rewrite", spy_rewrite)
    return booking_ids


def test_fact_merge_processes_only_staged_bookings(session, target, merged_ids):
    fact_df = merge_facts(staged(session, {"load_id": 9}), target)
    assert merged_ids == ["B1"]
    assert to_multiset(fact_df, "load_id") == {(9,): 1, (None,): STORED_ROWS - 1}


def test_dimension_is_prefiltered_only_for_small_batches(session, target):
    customers_df = target.read(DIM_CUSTOMER)
    assert values(
        prefilter_by_batch_keys(staged(session, {}), customers_df, ["customer_id"]),
        "customer_id",
    ) == ["C1"]
    assert (
        prefilter_by_batch_keys(customers_df, customers_df, ["customer_id"])
        is customers_df
    )


def test_streams_detect_new_customers_with_prefiltered_dimension(
    session, target, tmp_path
):
    incoming_rows = [
        make_staged_row(),
        make_staged_row(customer_rating="5"),
        make_staged_row(customer_id="new"),
    ]
    write_parquet(tmp_path / "arrivals/1.parquet", incoming_rows, STAGED_RIDES.columns)
    for start_query in (start_quality_monitor, start_customer_dimension):
        start_query(
            read_staged_stream(session, str(tmp_path / "arrivals")), target
        ).awaitTermination()
    assert values(target.read(LOAD_QUALITY), "unknown_customers") == [1]
    new_customers_df = target.read(STREAMED_CUSTOMERS).filter("is_new")
    assert to_multiset(
        new_customers_df, "customer_id", "customer_rating"
    ) == to_multiset([("C1", 5), ("new", None)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(session):
    df = session.range(200_000).selectExpr("id", "'B' || nullif(id, 0) AS booking_id")
    bloom_filter = KeyBloomFilter(
        df.filter("id < 100000").select("booking_id"), ["booking_id"]
    )
    candidate_ids, excluded_ids = (
        set(values(filter_fn(df), "id"))
        for filter_fn in (bloom_filter.passing, bloom_filter.others)
    )
    assert candidate_ids >= set(range(100_000)) and len(candidate_ids) < 101_000
    assert excluded_ids == set(range(200_000)) - candidate_ids
