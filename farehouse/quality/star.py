"""Data quality tests and join fan-out metrics for the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.errors import MissingTable
from farehouse.operators.casting import readable_rows
from farehouse.operators.joins import lookup_join
from farehouse.operators.rules import (
    NotNull,
    Relationship,
    Rule,
    Tables,
    Unique,
    failing_rows,
    run_rules,
)
from farehouse.rides import RIDE_TYPES, total
from farehouse.sources.namespace import Change, Namespace
from farehouse.sources.scratch import materialize
from farehouse.tables import DIM_CUSTOMER, DIM_DRIVER, FACT_BOOKING, FAILING_FACTS

STAR_TABLES = (DIM_CUSTOMER, DIM_DRIVER, FACT_BOOKING)


def build_star_rules(
    dim_customer: str = DIM_CUSTOMER.name,
    dim_driver: str = DIM_DRIVER.name,
    fact_booking: str = FACT_BOOKING.name,
) -> list[Rule]:
    """Return the ten data quality rules for a star schema with the given table names."""
    return [
        NotNull(dim_customer, "customer_id"),
        NotNull(dim_driver, "driver_id"),
        NotNull(dim_driver, "vehicle_type"),
        Unique(dim_driver, "driver_id"),
        NotNull(fact_booking, "booking_id"),
        NotNull(fact_booking, "booking_date"),
        NotNull(fact_booking, "booking_time"),
        NotNull(fact_booking, "customer_id"),
        Relationship(fact_booking, "customer_id", dim_customer, "customer_id"),
        Relationship(fact_booking, "driver_id", dim_driver, "driver_id"),
    ]


def _read_existing_tables(star: Namespace | Change) -> Tables:
    tables = {table.name: star.read(table) for table in STAR_TABLES if star.has(table)}
    if not tables:
        raise MissingTable("no table of the star has been built")
    return tables


def validate_star(star: Namespace | Change) -> DataFrame:
    """Run the tests for every existing star schema table, without stopping on failure."""
    tables = _read_existing_tables(star)
    return run_rules(
        tables, [rule for rule in build_star_rules() if rule.table in tables]
    )


def store_failing_facts(star: Namespace) -> DataFrame:
    """Overwrite ``failing_facts`` with the fact rows that fail each test, and return the table."""
    with star.change() as change:
        return change.replace(
            FAILING_FACTS,
            failing_rows(
                _read_existing_tables(change), build_star_rules(), FACT_BOOKING.name
            ),
        )


def measure_fanout(staged: DataFrame) -> DataFrame:
    """Return the bookings that fan out in the customer dimension join, with the resulting overstated revenue.

    Computed from each customer's rating count, without materializing the fanned-out rows.
    """
    typed = readable_rows(staged, RIDE_TYPES)
    rides = materialize(
        typed.select("booking_id", "booking_value", *DIM_CUSTOMER.columns)
    )
    ratings = (
        rides.filter("customer_id IS NOT NULL").select(*DIM_CUSTOMER.columns).distinct()
    )
    customer_fanout = (
        ratings.groupBy("customer_id")
        .agg(F.expr("count(*) - 1 AS extra"))
        .filter("extra > 0")
    )
    bookings = (
        lookup_join(rides, materialize(customer_fanout), ["customer_id"])
        .groupBy("booking_id")
        .agg(
            F.expr("count(*) AS staged_rows"),
            F.expr("count(*) + coalesce(sum(extra), 0) AS fact_rows"),
            F.expr(f"{total('booking_value * extra')} AS overstated_value"),
        )
    )
    return bookings.filter("fact_rows > staged_rows")
