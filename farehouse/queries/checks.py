"""Data quality checks for staging, the typed table and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.rules import run_rules
from farehouse.quality import columns, repeats, sketches, star, typed
from farehouse.queries.snapshot import read_table, workspace
from farehouse.queries.star import STORED_STAR


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values in each typed column that would fail a strict cast or lose precision."""
    return columns.report_cast_failures(read_table(spark, data_dir, "ride_staging"))


def length_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values in each text column that exceed the typed table's length limit."""
    return columns.check_lengths(read_table(spark, data_dir, "ride_staging"))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column: missing and padded value counts, exact cardinality and most frequent value."""
    return columns.profile_columns(read_table(spark, data_dir, "ride_staging"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each staging column per load."""
    return sketches.estimate_cardinality(read_table(spark, data_dir, "ride_staging"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplication or join key values that occur in at least 1% of staged rows."""
    return sketches.find_hot_keys(read_table(spark, data_dir, "ride_staging"))


def duplicate_booking_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate booking ids per load and across all of staging."""
    return repeats.count_duplicate_ids(read_table(spark, data_dir, "ride_staging"))


def conflicting_booking_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings with multiple staged versions, flagging those the latest date alone cannot resolve."""
    return repeats.find_conflicting_versions(
        read_table(spark, data_dir, "ride_staging")
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's new ids and resent, late and invalid rows, and flag loads identical to the previous one."""
    return repeats.audit_loads(
        read_table(spark, data_dir, "ride_staging"),
        read_table(spark, data_dir, "load_runs"),
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of customer accounts connected by shared booking ids."""
    return repeats.link_customers(read_table(spark, data_dir, "ride_staging"))


def fact_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged bookings that fan out in the fact table, with the resulting overstated revenue."""
    return star.measure_fanout(read_table(spark, data_dir, "ride_staging"))


def star_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten not-null, unique and relationship tests on the stored star schema."""
    return run_rules(
        {name: read_table(spark, data_dir, name) for name in STORED_STAR},
        star.build_star_rules(*STORED_STAR),
    )


def failing_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit table with one row per stored fact row and test it fails."""
    return star.store_failing_facts(workspace(spark, data_dir, *STORED_STAR))


def typed_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the typed table's key and length constraints."""
    return typed.check_constraints(read_table(spark, data_dir, "stored_rides"))


def booking_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rides that violate each data dictionary rule."""
    return typed.check_booking_rules(read_table(spark, data_dir, "stored_rides"))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fares that are interquartile range (IQR) outliers for their vehicle type."""
    return typed.find_fare_outliers(read_table(spark, data_dir, "stored_rides"))


def typed_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings that differ between the stored typed table and the stored fact table."""
    rides = read_table(spark, data_dir, "stored_rides")
    return typed.reconcile_with_facts(
        rides, read_table(spark, data_dir, "stored_facts")
    )
