"""Queries that build the star schema from staging."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans import grain, star
from farehouse.queries.snapshot import read_table, workspace
from farehouse.sources.namespace import Namespace
from farehouse.sources.table import Table
from farehouse.tables import DIM_CUSTOMER, DIM_DRIVER, FACT_BOOKING

STORED_DIMENSIONS = ("stored_customers", "stored_drivers")
STORED_STAR = (*STORED_DIMENSIONS, "stored_facts")


def _build_single_table(data_dir: str, target: Namespace, table: Table) -> DataFrame:
    star.build_star(
        read_table(target.spark, data_dir, "ride_staging"), target, [table.name]
    )
    return target.read(table)


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the distinct (customer, rating) pairs in staging."""
    return _build_single_table(data_dir, workspace(spark, data_dir), DIM_CUSTOMER)


def dim_driver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the driver dimension from the distinct (rating, vehicle type) pairs in staging, with deterministic IDs."""
    return _build_single_table(data_dir, workspace(spark, data_dir), DIM_DRIVER)


def fact_on_stored_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the fact table, using the existing dimensions even if they are stale."""
    return _build_single_table(
        data_dir, workspace(spark, data_dir, *STORED_DIMENSIONS), FACT_BOOKING
    )


def fact_booking_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from staging and return the fact table, with one row per ride and customer rating."""
    target = workspace(spark, data_dir)
    star.build_star(read_table(spark, data_dir, "ride_staging"), target)
    return target.read(FACT_BOOKING)


def star_publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run write-audit-publish on the star schema and return the outcome for each table.

    The candidate tables replace the existing ones only if all tests pass.
    """
    return star.publish_star(
        read_table(spark, data_dir, "ride_staging"),
        workspace(spark, data_dir, *STORED_STAR),
    )


def dim_driver_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new (rating, vehicle type) pairs from staging to the driver dimension, preserving existing IDs."""
    target = workspace(spark, data_dir, "stored_drivers")
    return star.extend_driver_dimension(
        read_table(spark, data_dir, "ride_staging"), target
    )


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into the fact table, replacing each staged booking's rows with those from its latest load."""
    return star.merge_facts(
        read_table(spark, data_dir, "ride_staging"),
        workspace(spark, data_dir, *STORED_STAR),
    )


def dim_customer_one_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer dimension with one row per customer, the latest rating and a gapless surrogate key."""
    return grain.build_customer_profiles(
        read_table(spark, data_dir, "ride_staging"), workspace(spark, data_dir)
    )


def fact_one_row_per_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table without fan-out, keeping each booking's latest version with status and surrogate keys."""
    return grain.build_grain_star(
        read_table(spark, data_dir, "ride_staging"), workspace(spark, data_dir)
    )
