"""End-to-end CLI tests for the typed-table and star-schema pipelines. The source files are synthetic."""

import inspect
import sqlite3
from contextlib import closing

import pytest

from farehouse import tables
from farehouse.cli import main
from farehouse.cli.choices import REPORTS
from farehouse.plans.routes import Warehouse, load_star, load_typed_table
from farehouse.streaming.totals import HOURLY_TOTALS
from tests.compare import to_multiset, values
from tests.made_up import make_ride_record, write_csv, write_parquet


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.under(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main(
        [*map(str, args), "--warehouse", str(tmp_path / "warehouse")]
    )


def test_typed_pipeline_applies_corrections_and_tolerates_source_outage(
    run, warehouse, tmp_path, capsys
):
    initial_records = (
        make_ride_record(booking_value="10"),
        make_ride_record(booking_id="B2", booking_value="NA"),
    )
    write_csv(tmp_path / "monday.csv", *initial_records)
    write_csv(
        tmp_path / "tuesday.csv",
        make_ride_record(booking_date="2024-5-2", booking_value="12.5"),
    )
    assert run("load-typed", "--source", tmp_path / "missing.csv") == 1
    for source in ("monday.csv", "tuesday.csv", "missing.csv"):
        assert run("load-typed", "--source", tmp_path / source, "--strict") == 0
    assert values(warehouse.staging.read(tables.STAGED_RIDES), "load_id") == [
        1,
        1,
        2,
        3,
    ]

    for command in (
        ["check-landing"],
        ["compact-staging"],
        ["upsert-typed", "--keep-newer"],
        ["apply-loads"],
        ["backfill-typed", "--first-day", "2024-05-01", "--last-day", "2024-05-31"],
        ["refresh-typed"],
        ["unused-folders"],
    ):
        assert run(*command) == 0
        fares = to_multiset(
            warehouse.target.read(tables.TYPED_RIDES), "booking_id", "booking_value"
        )
        assert fares == to_multiset([("B1", 12.5), ("B2", None)])
    assert "/landing/data/landed_rides" in capsys.readouterr().out


def test_failed_data_tests_fail_star_load_without_rollback(run, warehouse, tmp_path):
    write_csv(
        tmp_path / "good.csv",
        make_ride_record(),
        make_ride_record(booking_id="B2", avg_vtat="soon"),
    )
    write_csv(
        tmp_path / "anonymous.csv",
        make_ride_record(booking_id="B3", customer_id="null"),
    )
    assert (
        run("load-star", "--source", tmp_path / "good.csv", "--strict", "--load-id", 1)
        == 1
    )
    assert not warehouse.target.has(tables.FACT_BOOKING)
    assert (
        run("load-star", "--source", tmp_path / "good.csv", "--load-id", 1),
        run("test-star"),
    ) == (0, 0)
    assert values(warehouse.target.read(tables.UNREADABLE_ROWS), "booking_id") == ["B2"]

    assert run("load-star", "--source", tmp_path / "anonymous.csv") == 1
    assert (run("test-star"), run("publish-star")) == (1, 1)
    assert (
        run("build-star", "--models", "fact_booking"),
        run("merge-facts"),
        run("audit-facts"),
    ) == (0, 0, 0)
    assert values(warehouse.target.read(tables.FACT_BOOKING), "booking_id") == [
        "B1",
        "B3",
    ]
    assert values(warehouse.target.read(tables.FAILING_FACTS), "booking_id") == ["B3"]


def test_auxiliary_jobs_write_their_output_tables(run, warehouse, tmp_path):
    source_args = ("--source", tmp_path / "source")
    write_csv(tmp_path / "source/load_id=3/rides.csv", make_ride_record(), "too,short")
    write_parquet(
        tmp_path / "runs.parquet",
        [{"load_id": 4, "is_staged": False}],
        tables.LOAD_RUNS.columns,
    )
    for command, namespace, table in (
        (
            ["stage-pending", *source_args, "--runs", tmp_path / "runs.parquet"],
            warehouse.staging,
            tables.RUN_LOG,
        ),
        (
            ["stage-raw", *source_args, "--refresh"],
            warehouse.staging,
            tables.STAGED_RIDES,
        ),
        (["stage-by-header", *source_args], warehouse.staging, tables.STAGED_BY_HEADER),
        (
            ["quarantine-records", *source_args],
            warehouse.staging,
            tables.MALFORMED_RECORDS,
        ),
        (["quarantine-rows"], warehouse.target, tables.ACCEPTED_ROWS),
        (["build-history"], warehouse.target, tables.RIDE_HISTORY),
        (["extend-drivers"], warehouse.target, tables.DIM_DRIVER),
        (["build-grain-star"], warehouse.target, tables.GRAIN_FACT),
        (["build-customer-profiles"], warehouse.target, tables.CUSTOMER_PROFILES),
    ):
        assert (run(*command), namespace.read(table).count()) == (0, 1), command


def test_reports_models_and_database_export_read_from_warehouse(
    spark, run, tmp_path, capsys
):
    write_csv(tmp_path / "rides.csv", make_ride_record(booking_time="9:5:0"))
    assert (
        run(
            "load-typed",
            "--source",
            tmp_path / "rides.csv",
            "--landing",
            tmp_path / "lake",
        )
        == 0
    )
    assert list(tmp_path.glob("lake/data/*/stored_part=landed_rides/*.csv"))

    assert run("report", "load-audit", "--output", tmp_path / "audit") == 0
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "audit")), "load_id", "new_ids", "late_rows"
    ) == to_multiset([(1, 1, 1)])
    assert (run("report", "planned-changes"), run("report", "reconciliation")) == (0, 1)
    assert (
        run("typed-view"),
        run("predict", "cancellation-risk", "--cutoff", "2024-01-01"),
    ) == (0, 0)
    stdout = capsys.readouterr().out
    assert "09:05:00" in stdout and "risk" in stdout

    assert (
        run("deliver", "--module", "sqlite3", "--database", tmp_path / "serving.db")
        == 0
    )
    with closing(sqlite3.connect(tmp_path / "serving.db")) as connection:
        assert connection.execute("SELECT booking_id FROM rides").fetchall() == [
            ("B1",)
        ]


@pytest.mark.parametrize("name", REPORTS)
def test_report_input_count_matches_required_parameters(name):
    build_report, *inputs = REPORTS[name]
    parameters = inspect.signature(build_report).parameters.values()
    assert sum(parameter.default is parameter.empty for parameter in parameters) == len(
        inputs
    )


def test_blank_path_raises_usage_error(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("load-typed", "--source", " ")
    assert "invalid path" in capsys.readouterr().err


def test_typed_and_star_tables_are_queryable_in_sql(spark, tmp_path):
    warehouse = Warehouse.under(
        spark, str(tmp_path / "warehouse"), "raw", "marts", in_catalog=True
    )
    write_csv(tmp_path / "rides.csv", make_ride_record())
    for pipeline in (load_typed_table, load_star):
        report = pipeline(str(tmp_path / "rides.csv"), warehouse, load_id=5)
        assert (report.load_id, report.fetched, report.column_count, report.passed) == (
            5,
            True,
            21,
            True,
        )
    from_clause = "raw.staged_rides JOIN marts.rides USING (booking_id) JOIN marts.fact_booking USING (booking_id)"
    assert to_multiset(
        spark.sql(f"SELECT load_id, booking_id FROM {from_clause}")
    ) == to_multiset([(5, "B1")])


def test_rolls_back_bad_load_and_replays_corrected_quarantine_row(
    run, warehouse, tmp_path
):
    write_csv(
        tmp_path / "in/load_id=1/a.csv",
        make_ride_record(booking_value="7"),
        make_ride_record(booking_id="B2", avg_ctat="x"),
    )
    write_csv(
        tmp_path / "in/load_id=2/b.csv",
        make_ride_record(booking_value="700"),
        make_ride_record(booking_id="B3"),
    )
    assert (
        run("load-continuous", "--source", tmp_path / "in")
        == run("withdraw-load", 2, "--backup")
        == 0
    )
    assert run("load-continuous", "--source", tmp_path / "in") == 0
    assert values(warehouse.target.read(tables.BAD_STREAM_ROWS), "booking_id") == ["B2"]
    with warehouse.target.change() as transaction:
        transaction.replace(
            tables.BAD_STREAM_ROWS,
            transaction.read(tables.BAD_STREAM_ROWS).replace("x", "5"),
        )
    assert run("replay-quarantine") == 0
    fares = to_multiset(
        warehouse.target.read(tables.TYPED_RIDES),
        "booking_id",
        "booking_value",
        "avg_ctat",
    )
    assert fares == to_multiset([("B1", 7, None), ("B2", None, 5)])


def test_streaming_pipeline_builds_facts_and_hourly_totals(run, warehouse, tmp_path):
    write_csv(
        tmp_path / "watched/rides.csv",
        make_ride_record(booking_value="7"),
        make_ride_record(booking_value="7.0"),
    )
    assert run("stream-staging", "--source", tmp_path / "watched") == 0
    assert run("stream", "hourly-totals") == run("build-star") == 0
    assert warehouse.target.read(tables.FACT_BOOKING).count() == 2
    assert to_multiset(
        warehouse.target.read(HOURLY_TOTALS), "event_count", "total_value"
    ) == to_multiset([(1, 7)])


def test_check_delivery_lists_only_failed_files(spark, tmp_path, capsys):
    write_csv(tmp_path / "good.csv", make_ride_record())
    assert main(["check-delivery", "--source", str(tmp_path)]) == 0
    write_csv(tmp_path / "short.csv", "too,short")
    assert main(["check-delivery", "--source", str(tmp_path)]) == 1
    stdout = capsys.readouterr().out
    assert "short.csv" in stdout and "good.csv" not in stdout
    assert main(["inspect-delivery", "preview", "--source", str(tmp_path)]) == 0
    assert "Sedan" in capsys.readouterr().out


def test_query_writes_result_to_parquet(spark, data_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "length_limit_check",
                "--snapshot",
                str(data_dir / "sf0.001"),
                "--output",
                output,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 10
