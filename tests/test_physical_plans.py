"""Tests for physical plan properties that affect job performance on large tables."""

import re

import pytest

from farehouse.operators.casting import accepted_rows, nullify_missing
from farehouse.operators.joins import lookup_join
from farehouse.operators.rules import NotNull, run_rules
from farehouse.operators.sizes import is_estimated_broadcastable
from farehouse.plans.star import booking_fact
from farehouse.queries import checks, ingest
from farehouse.queries.snapshot import read_table
from farehouse.rides import MISSING_TOKENS, RIDE_COLUMNS, RIDE_TYPES
from farehouse.sources.csv_files import CsvSource
from farehouse.sources.scratch import materialize
from farehouse.sources.table import Table
from tests.made_up import make_ride_record, write_csv

JIT_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def snapshot(data_dir):
    return str(data_dir / "sf0.001")


def operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_casting_codegen_stays_under_jit_limit(spark, snapshot, explain):
    staged_df = read_table(spark, snapshot, "ride_staging")
    for df in (
        accepted_rows(staged_df, RIDE_TYPES),
        ingest.staging_typed_view(spark, snapshot),
    ):
        [method_size] = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert int(method_size) < JIT_LIMIT


def test_parsing_and_cleaning_codegen_stays_under_jit_limit(spark, explain, tmp_path):
    write_csv(tmp_path / "rides.csv", make_ride_record())
    records_df = nullify_missing(
        CsvSource(spark, str(tmp_path)).by_position(RIDE_COLUMNS),
        RIDE_COLUMNS,
        MISSING_TOKENS,
    )
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", explain(records_df, "codegen")),
            )
        )
        < JIT_LIMIT
    )


def test_only_small_dimension_within_threshold_is_broadcast(
    spark, spread_spark, snapshot, explain
):
    for session, expected_broadcasts in ((spark, 1), (spread_spark, 0)):
        rides_df, customers_df, drivers_df = (
            read_table(session, snapshot, name)
            for name in ("stored_rides", "stored_customers", "stored_drivers")
        )
        assert (
            operators(
                explain(booking_fact(rides_df, customers_df, drivers_df, rides_df)),
                "BroadcastExchange",
            )
            == expected_broadcasts
        )


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, explain):
    lookup_df = materialize(
        spark.range(0, 3000, 1, 1).selectExpr("id", "repeat('x', 5000) AS note")
    )
    assert is_estimated_broadcastable(lookup_df)
    assert (
        operators(
            explain(lookup_join(spark.range(10), lookup_df, ["id"])),
            "BroadcastExchange",
        )
        == 0
    )


def test_row_level_rules_share_one_table_scan(spark, snapshot, explain):
    rides_df = read_table(spark, snapshot, "stored_rides")
    plan = explain(
        run_rules(
            {"rides": rides_df}, [NotNull("rides", name) for name in rides_df.columns]
        )
    )
    assert operators(plan, "Scan") == 1


def test_star_data_tests_scan_each_table_once(spark, snapshot, explain):
    assert operators(explain(checks.star_data_tests(spark, snapshot)), "Scan") == 3
