"""The star schema at its natural grain: one row per customer and one per booking, so sums do not double count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.casting import readable_rows
from farehouse.operators.dedupe import latest_per_key
from farehouse.operators.joins import lookup_join
from farehouse.operators.ordering import with_row_number
from farehouse.operators.rules import Relationship, Unique, require_passed, run_rules
from farehouse.parallel import run_concurrently
from farehouse.plans.star import DRIVER_KEY, driver_dimension
from farehouse.rides import RIDE_COLUMNS, RIDE_TYPES, VERSION_ORDER_COLUMNS
from farehouse.sources.namespace import Namespace
from farehouse.sources.scratch import materialize
from farehouse.tables import CUSTOMER_PROFILES, GRAIN_CUSTOMER, GRAIN_DRIVER, GRAIN_FACT

GRAIN_RULES = (
    Unique(GRAIN_FACT.name, "booking_id"),
    Relationship(GRAIN_FACT.name, "customer_key", GRAIN_CUSTOMER.name, "customer_key"),
    Relationship(GRAIN_FACT.name, "driver_id", GRAIN_DRIVER.name, "driver_id"),
)


def build_customer_profiles(staged: DataFrame, target: Namespace) -> DataFrame:
    """Write and return one row per customer: a gapless surrogate key, latest rating and distinct rating count."""
    rides_df = readable_rows(staged.filter("customer_id IS NOT NULL"), RIDE_TYPES)
    # As in the typed table, a null date or time sorts as the latest.
    sort_key = "struct(booking_date IS NULL, booking_date, booking_time IS NULL, booking_time, customer_rating)"
    customers_df = rides_df.groupBy("customer_id").agg(
        F.expr(
            f"max(IF(customer_rating IS NULL, NULL, {sort_key})).customer_rating AS customer_rating"
        ),
        F.count_distinct("customer_rating").alias("rating_count"),
    )
    with target.change() as change:
        return change.replace(
            CUSTOMER_PROFILES,
            with_row_number(customers_df, ["customer_id"], "customer_key"),
        )


def build_grain_star(staged: DataFrame, target: Namespace) -> DataFrame:
    """Write both dimensions and the latest version of each booking with surrogate keys. Returns the fact table.

    Nothing is published unless booking ids are unique and the referential integrity checks pass.
    """
    rides_df = readable_rows(
        staged.filter("booking_id IS NOT NULL").select(*RIDE_COLUMNS), RIDE_TYPES
    )
    bookings_df = materialize(
        latest_per_key(rides_df, ["booking_id"], VERSION_ORDER_COLUMNS)
    )
    customer_ids_df = (
        bookings_df.filter("customer_id IS NOT NULL").select("customer_id").distinct()
    )
    with target.change() as change:
        customers_df, drivers_df = run_concurrently(
            target.spark,
            lambda: change.replace(
                GRAIN_CUSTOMER,
                with_row_number(customer_ids_df, ["customer_id"], "customer_key"),
            ),
            lambda: change.replace(GRAIN_DRIVER, driver_dimension(bookings_df)),
        )
        joined_df = lookup_join(bookings_df, drivers_df, DRIVER_KEY)
        fact_df = change.replace(
            GRAIN_FACT,
            lookup_join(
                joined_df, customers_df, ["customer_id"], keys_from=bookings_df
            ),
        )
        tables = {
            GRAIN_FACT.name: fact_df,
            GRAIN_CUSTOMER.name: customers_df,
            GRAIN_DRIVER.name: drivers_df,
        }
        require_passed(run_rules(tables, GRAIN_RULES).collect())
    return fact_df
