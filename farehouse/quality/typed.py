"""Typed table checks: constraints, data dictionary rules, fare outliers and reconciliation with the fact table."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.sql import (
    any_of,
    explode_rows,
    count_true,
    literal,
    concat_matching_names,
)
from farehouse.operators.ordering import with_quantiles
from farehouse.operators.rules import MaxLength, NotNull, Unique, run_rules
from farehouse.rides import FLAGS, IS_CANCELLED, IS_COMPLETED, LENGTH_LIMITS
from farehouse.tables import TYPED_RIDES

TYPED_RULES = (
    NotNull(TYPED_RIDES.name, "booking_id"),
    Unique(TYPED_RIDES.name, "booking_id"),
    *(
        MaxLength(TYPED_RIDES.name, name, limit)
        for name, limit in LENGTH_LIMITS.items()
    ),
)

ACTIVE_FLAG_COUNT = count_true(f"{flag} = 1" for flag, _ in FLAGS.values())

# SQL predicates matching rows that violate the data dictionary, keyed by rule name.
BOOKING_VIOLATIONS = {
    "flag_value": any_of(f"{flag} <> 1" for flag, _ in FLAGS.values()),
    "several_flags": f"{ACTIVE_FLAG_COUNT} > 1",
    "reason_without_flag": any_of(
        f"{reason} <> '' AND NOT ({flag} <=> 1)" for flag, reason in FLAGS.values()
    ),
    "flag_without_reason": any_of(
        f"{flag} = 1 AND coalesce({reason}, '') = ''" for flag, reason in FLAGS.values()
    ),
    "completed_with_flag": f"{IS_COMPLETED} AND {ACTIVE_FLAG_COUNT} > 0",
    "cancelled_without_flag": f"booking_status = 'Cancelled' AND NOT {IS_CANCELLED}",
    "rating_range": "driver_ratings NOT BETWEEN 1 AND 5 OR customer_rating NOT BETWEEN 1 AND 5",
    "negative_amount": "least(avg_vtat, avg_ctat, booking_value, ride_distance) < 0",
}

RECONCILED_COLUMNS = (
    "customer_id",
    "booking_date",
    "booking_time",
    "vehicle_type",
    "booking_value",
    "ride_distance",
)


def check_constraints(rides: DataFrame) -> DataFrame:
    """Check the database constraints that Parquet does not enforce: a non-null, unique id and the length limits."""
    return run_rules({TYPED_RIDES.name: rides}, TYPED_RULES)


def check_booking_rules(rides: DataFrame) -> DataFrame:
    """Count the rides with invalid or inconsistent flags, reasons, status, ratings or amounts in a single scan."""
    report_expr = explode_rows(
        {
            "rule_name": literal(name),
            "failures": f"count_if({violation})",
            "checked_rows": "count(*)",
        }
        for name, violation in BOOKING_VIOLATIONS.items()
    )
    return rides.agg(F.expr(report_expr))


def find_fare_outliers(rides: DataFrame, spreads: int = 3) -> DataFrame:
    """Return the fares more than ``spreads`` interquartile ranges below Q1 or above Q3 for their vehicle type."""
    fares = rides.select("booking_id", "vehicle_type", "booking_value")
    quartiles = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    margin = f"{spreads} * (upper_quartile - lower_quartile)"
    return with_quantiles(fares, ["vehicle_type"], "booking_value", quartiles).filter(
        f"booking_value NOT BETWEEN lower_quartile - {margin} AND upper_quartile + {margin}"
    )


def reconcile_with_facts(rides: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the bookings that are missing from either table or have a fact row that differs from the typed row.

    Fact rows are first aggregated to each column's min and max per booking, so the join is one-to-one.
    """
    agg_exprs = (
        F.expr(
            f"struct(min({name}) AS low, max({name}) AS high, count({name}) AS filled) AS fact_{name}"
        )
        for name in RECONCILED_COLUMNS
    )
    fact_stats = (
        facts.filter("booking_id IS NOT NULL")
        .groupBy("booking_id")
        .agg(F.count("*").alias("copies"), *agg_exprs)
    )
    typed = rides.filter("booking_id IS NOT NULL").selectExpr(
        "booking_id", *RECONCILED_COLUMNS, "true AS is_typed"
    )

    def has_mismatch(name: str) -> str:
        value_differs = f"fact_{name}.filled < copies OR fact_{name}.low <> {name} OR fact_{name}.high <> {name}"
        return (
            f"is_typed AND IF({name} IS NULL, fact_{name}.filled > 0, {value_differs})"
        )

    finding = "CASE WHEN copies IS NULL THEN 'missing_in_fact' WHEN is_typed THEN 'differs' ELSE 'missing_in_typed' END"
    return (
        typed.join(fact_stats, "booking_id", "full")
        .selectExpr(
            "booking_id",
            f"{finding} AS finding",
            "coalesce(copies, 0) AS fact_rows",
            f"{concat_matching_names({name: has_mismatch(name) for name in RECONCILED_COLUMNS})} AS differing_columns",
        )
        .filter("finding <> 'differs' OR differing_columns <> ''")
    )
