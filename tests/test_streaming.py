"""Streams produce the same tables regardless of arrival order, batch size and restarts."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farehouse.plans.routes import Warehouse
from farehouse.plans.staging import stage_rows
from farehouse.queries import streams_sql
from farehouse.queries.snapshot import workspace
from farehouse.sources.csv_files import CsvSource
from farehouse.sources.namespace import Change, Namespace
from farehouse.streaming import tables, totals
from farehouse.streaming.continuous import load_continuously
from farehouse.streaming.runner import STATE_STORE_PROVIDER_CONF
from farehouse.streaming.staging import read_staged_stream, start_staging
from farehouse.tables import (
    BAD_STREAM_ROWS,
    DIM_CUSTOMER,
    DIM_DRIVER,
    FACT_BOOKING,
    REFUSED_RECORDS,
    STAGED_RIDES,
)
from tests.compare import assert_tables_equal, to_multiset, run_sql, values
from tests.made_up import (
    EdgeCaseTables,
    make_ride_record,
    make_rides_df,
    staged,
    make_staged_row,
    write_csv,
    write_parquet,
    write_snapshot,
)

STREAMS = {
    "repeat filter": (
        tables.start_repeat_filter,
        tables.DISTINCT_ROWS,
        streams_sql.DISTINCT_ROWS,
    ),
    "typed upsert": (
        tables.start_typed_upsert,
        tables.STREAMED_RIDES,
        streams_sql.STREAMED_RIDES,
    ),
    "customers": (
        tables.start_customer_dimension,
        tables.STREAMED_CUSTOMERS,
        streams_sql.EXTENDED_CUSTOMER_DIMENSION,
    ),
    "facts": (
        tables.start_fact_append,
        tables.STREAMED_FACTS,
        streams_sql.APPENDED_FACTS,
    ),
    "quality": (
        totals.start_quality_monitor,
        totals.LOAD_QUALITY,
        streams_sql.LOAD_QUALITY,
    ),
    "hourly totals": (
        totals.start_hourly_totals,
        totals.HOURLY_TOTALS,
        streams_sql.HOURLY_TOTALS,
    ),
}


def inject_commit_failure(monkeypatch, after_commit: bool, only: str | None = None):
    """Fail the next batch just before or after its commit. If ``only`` is set, fail only that job."""
    record_progress = Change.record_progress

    def record_progress_and_fail(change, job, value):
        record_progress(change, job, value)
        if only not in (None, job):
            return
        if after_commit:
            change.commit()
        raise ConnectionError("stopped by the test")

    monkeypatch.setattr(Change, "record_progress", record_progress_and_fail)


@pytest.mark.parametrize(("start", "table", "statement"), STREAMS.values(), ids=STREAMS)
def test_writes_exactly_once_despite_commit_failures(
    spark, tmp_path, monkeypatch, start, table, statement
):
    table_data = EdgeCaseTables(2).all()
    snapshot = write_snapshot(tmp_path / "snapshot", **table_data)
    location = workspace(
        spark, snapshot, "stored_rides", "stored_customers", "stored_drivers"
    ).location
    rows = random.Random(0).sample(
        table_data["ride_staging"], len(table_data["ride_staging"])
    )

    def run_stream():
        stream = read_staged_stream(
            spark, str(tmp_path / "arrivals"), files_per_batch=1
        )
        start(stream, Namespace(spark, location)).awaitTermination()

    for file_no, after_commit in enumerate((False, True)):
        write_parquet(
            tmp_path / f"arrivals/{file_no}.parquet",
            rows[file_no::3],
            STAGED_RIDES.columns,
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            inject_commit_failure(patch, after_commit)
            run_stream()
    write_parquet(tmp_path / "arrivals/2.parquet", rows[2::3], STAGED_RIDES.columns)
    run_stream()
    expected = run_sql(snapshot, statement)
    assert_tables_equal(
        Namespace(spark, location)
        .read(table)
        .select(expected.column_names)
        .fillna(False),
        expected,
    )
    assert spark.conf.get(STATE_STORE_PROVIDER_CONF, None) is None


def test_large_file_is_staged_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    write_csv(
        tmp_path / "source/large.csv",
        *(make_ride_record(drop_location=f"gate\n{i}") for i in range(300)),
    )
    staging = Namespace(session, str(tmp_path / "staging"))
    start_staging(
        CsvSource(session, str(tmp_path / "source")), staging
    ).awaitTermination()
    assert len(staging.read(STAGED_RIDES).inputFiles()) > 4
    assert values(staging.read(STAGED_RIDES), "drop_location") == sorted(
        f"gate\n{i}" for i in range(300)
    )


def test_continuous_load_recovers_from_failures_and_populates_star_schema(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse.under(spark, str(tmp_path / "warehouse"))
    source_dir = tmp_path / "source"
    stage_rows(staged(spark, {"booking_id": "B0"}), warehouse.staging)
    for file_no, after_commit in enumerate((False, True), 1):
        records = (
            make_ride_record(booking_id=f"B{file_no}", avg_vtat="NA"),
            make_ride_record(avg_vtat="soon"),
            "too,short",
        )
        write_csv(source_dir / f"{file_no}.csv", *records)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            inject_commit_failure(patch, after_commit, only="staging")
            load_continuously(str(source_dir), warehouse)
    load_continuously(str(source_dir), warehouse)
    assert values(warehouse.staging.read(STAGED_RIDES), "load_id") == [1, 2, 2, 3, 3]
    assert values(warehouse.staging.read(REFUSED_RECORDS), "load_id") == [2, 3]
    assert values(warehouse.target.read(BAD_STREAM_ROWS), "load_id") == [2, 3]
    typed_df = warehouse.target.read(tables.STREAMED_RIDES)
    assert to_multiset(typed_df, "booking_id", "load_id") == to_multiset(
        [("B0", 1), ("B1", 2), ("B2", 3)]
    )
    assert values(warehouse.target.read(FACT_BOOKING), "booking_id") == [
        "B0",
        "B1",
        "B2",
    ]


def test_stream_retains_only_one_previous_table_version(spark, namespace, tmp_path):
    for day in range(1, 5):
        write_parquet(
            tmp_path / f"in/{day}.parquet",
            [make_staged_row(booking_date=f"2024-5-{day}")],
            STAGED_RIDES.columns,
        )
    tables.start_typed_upsert(
        read_staged_stream(spark, str(tmp_path / "in"), 1), namespace
    ).awaitTermination()
    assert len(namespace.unused_folders()) == 1
    assert [
        date.day
        for date in values(namespace.read(tables.STREAMED_RIDES), "booking_date")
    ] == [4]


def test_running_stream_processes_new_files(spark, namespace, tmp_path):
    (tmp_path / "arrivals").mkdir()
    stream = read_staged_stream(spark, str(tmp_path / "arrivals"))
    query = totals.start_quality_monitor(stream, namespace, "100 milliseconds")
    try:
        for file_no in (1, 2):
            write_parquet(
                tmp_path / "next.parquet", [make_staged_row()], STAGED_RIDES.columns
            )
            (tmp_path / "next.parquet").rename(tmp_path / f"arrivals/{file_no}.parquet")
            query.processAllAvailable()
            assert values(namespace.read(totals.LOAD_QUALITY), "row_count") == [file_no]
    finally:
        query.stop()


@pytest.mark.parametrize("name", ["facts", "quality"])
def test_batch_tolerates_concurrent_dimension_update(
    spark, namespace, tmp_path, monkeypatch, name
):
    start, table, _ = STREAMS[name]
    namespace.create(DIM_CUSTOMER, DIM_DRIVER)
    record_progress = Change.record_progress

    def update_dimension_and_record_progress(change, job, value):
        with Namespace(spark, namespace.location).change() as concurrent_change:
            concurrent_change.append(DIM_CUSTOMER, make_rides_df(spark, {}))
        record_progress(change, job, value)

    monkeypatch.setattr(Change, "record_progress", update_dimension_and_record_progress)
    write_parquet(
        tmp_path / "arrivals/1.parquet", [make_staged_row()], STAGED_RIDES.columns
    )
    start(
        read_staged_stream(spark, str(tmp_path / "arrivals")), namespace
    ).awaitTermination()
    assert (namespace.read(table).count(), namespace.read(DIM_CUSTOMER).count()) == (
        1,
        1,
    )


def test_restart_fails_when_checkpoint_is_missing(spark, namespace, tmp_path):
    write_parquet(
        tmp_path / "arrivals/1.parquet", [make_staged_row()], STAGED_RIDES.columns
    )
    stream = read_staged_stream(spark, str(tmp_path / "arrivals"))
    totals.start_quality_monitor(stream, namespace).awaitTermination()
    Path(namespace.location.removeprefix("file:"), "_checkpoints").rename(
        tmp_path / "mislaid"
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        totals.start_quality_monitor(stream, namespace).awaitTermination()


def test_pending_rows_are_upserted_with_first_batch(spark, tmp_path, monkeypatch):
    warehouse = Warehouse.under(spark, str(tmp_path / "warehouse"))
    source_dir = tmp_path / "source"
    upserted_ids = []

    def spy_upsert_batch(change, batch_df, **options):
        upserted_ids.append(values(batch_df, "booking_id"))
        tables.upsert_batch(change, batch_df, **options)

    monkeypatch.setattr("farehouse.streaming.continuous.upsert_batch", spy_upsert_batch)
    stage_rows(staged(spark, {"booking_id": "B0"}), warehouse.staging)
    write_csv(source_dir / "1.csv", make_ride_record(booking_id="B1"))
    load_continuously(str(source_dir), warehouse)
    stage_rows(staged(spark, {"booking_id": "B2"}), warehouse.staging)
    load_continuously(str(source_dir), warehouse)
    assert upserted_ids == [["B0", "B1"], ["B2"]]
    assert values(warehouse.target.read(tables.STREAMED_RIDES), "booking_id") == [
        "B0",
        "B1",
        "B2",
    ]
