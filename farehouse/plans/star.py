"""Build the star schema (customer dimension, driver dimension, booking fact) from the parseable staging rows.

The customer dimension has one row per distinct customer and rating, and the fact joins to it on customer id
only, so each booking fans out to one row per rating of its customer. Existing reports rely on that grain;
``farehouse.plans.grain`` builds the star schema without the fan-out.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.casting import is_readable, readable_rows
from farehouse.operators.joins import (
    find_hot_keys,
    lookup_join,
    rows_missing_from,
    salted_join,
)
from farehouse.operators.ordering import with_row_number
from farehouse.operators.upsert import rewrite_keys
from farehouse.parallel import run_concurrently
from farehouse.plans.compaction import require_uncompacted, expand_duplicates
from farehouse.quality.star import STAR_TABLES, validate_star
from farehouse.rides import RIDE_TYPES
from farehouse.sources.namespace import Change, Namespace, Transform
from farehouse.sources.scratch import create_local_df, materialize
from farehouse.sources.table import Table
from farehouse.tables import DIM_CUSTOMER, DIM_DRIVER, FACTS_BY_LOAD, FACT_BOOKING

MODELS = tuple(table.name for table in STAR_TABLES)
DRIVER_KEY = ["driver_ratings", "vehicle_type"]
PUBLISH_REPORT_SCHEMA = {
    "table_name": "string",
    "candidate_rows": "bigint",
    "failures": "bigint",
    "published": "boolean",
    "live_rows": "bigint",
}


def customer_dimension(rides: DataFrame) -> DataFrame:
    """Return the distinct (customer, rating) pairs in the typed rides."""
    return (
        rides.filter("customer_id IS NOT NULL").select(*DIM_CUSTOMER.columns).distinct()
    )


def assign_driver_ids(driver_keys: DataFrame, after: int = 0) -> DataFrame:
    """Assign surrogate keys to distinct (rating, vehicle type) pairs, by descending rating with nulls first."""
    sort_order = [
        F.desc_nulls_first("driver_ratings"),
        F.asc_nulls_first("vehicle_type"),
    ]
    return with_row_number(driver_keys, sort_order, "driver_id", after)


def driver_dimension(rides: DataFrame) -> DataFrame:
    """Return the distinct (rating, vehicle type) pairs in the typed rides, with ids that depend only on the pairs."""
    return assign_driver_ids(rides.select(*DRIVER_KEY).distinct())


def booking_fact(
    rides: DataFrame, customers: DataFrame, drivers: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Join typed rides to both dimensions, returning one row per ride and combination of matching rows.

    The customer id, both ratings and the driver id come from the dimensions and are null when unmatched.
    ``keys_from`` is a cheap-to-scan DataFrame containing the rides' customer ids, used to detect hot keys.
    """
    drivers = drivers.selectExpr(
        *DRIVER_KEY, "driver_id", "driver_ratings AS matched_rating"
    )
    customers = customers.selectExpr(
        "customer_id", "customer_id AS matched_customer", "customer_rating"
    )
    with_drivers = lookup_join(
        rides.drop("customer_rating", "booking_status"), drivers, DRIVER_KEY
    )
    # Join customers last because that join fans out. The dimension grows with the rides, so it is never broadcast.
    hot_keys = find_hot_keys(keys_from, ["customer_id"])
    joined = salted_join(
        with_drivers, customers.hint("merge"), ["customer_id"], "left", hot_keys
    )
    column_renames = {
        "matched_customer": "customer_id",
        "matched_rating": "driver_ratings",
    }
    return joined.drop(*column_renames.values()).withColumnsRenamed(column_renames)


DIMENSIONS = ((DIM_CUSTOMER, customer_dimension), (DIM_DRIVER, driver_dimension))


def write_models(
    staged: DataFrame, change: Change, models: Collection[str] = MODELS
) -> None:
    """Rebuild the named tables within ``change``. The fact reads the dimensions after any have been rebuilt."""
    if unknown_models := sorted(set(models) - set(MODELS)):
        raise ValueError(f"unknown models {unknown_models}; choose from {list(MODELS)}")
    rides = readable_rows(expand_duplicates(staged), RIDE_TYPES)
    dimensions = [
        (table, transform) for table, transform in DIMENSIONS if table.name in models
    ]
    sources = dict.fromkeys(MODELS, rides)
    if len(dimensions) > 1:
        # Filtering to parseable rows is the expensive step, so compute both dimensions' distinct pairs in one pass.
        grouped = rides.groupingSets(
            [[*DIM_CUSTOMER.columns], DRIVER_KEY], *DIM_CUSTOMER.columns, *DRIVER_KEY
        )
        pairs = materialize(
            grouped.agg((F.grouping("customer_id") == 0).alias("is_customer"))
        )
        sources = {
            DIM_CUSTOMER.name: pairs.filter("is_customer"),
            DIM_DRIVER.name: pairs.filter("NOT is_customer"),
        }

    def rebuild(table: Table, transform: Transform) -> None:
        change.replace(table, transform(sources[table.name]))

    run_concurrently(
        change.spark,
        *(partial(rebuild, table, transform) for table, transform in dimensions),
    )
    if FACT_BOOKING.name in models:
        change.replace(
            FACT_BOOKING,
            booking_fact(
                rides, change.read(DIM_CUSTOMER), change.read(DIM_DRIVER), staged
            ),
        )


def build_star(
    staged: DataFrame, target: Namespace, models: Collection[str] = MODELS
) -> None:
    """Atomically replace the named tables (all three by default)."""
    with target.change() as change:
        write_models(staged, change, models)


def register_star_views(staged: DataFrame, prefix: str = "") -> None:
    """Register the three models as temporary views, to inspect a delivery before building the tables."""
    rides = readable_rows(expand_duplicates(staged), RIDE_TYPES)
    customers = customer_dimension(rides)
    drivers = driver_dimension(rides)
    for table, df in zip(
        STAR_TABLES,
        (customers, drivers, booking_fact(rides, customers, drivers, staged)),
    ):
        df.select(*table.columns).createOrReplaceTempView(prefix + table.name)


def _count_table_rows(star: Namespace | Change) -> list[int]:
    def count_rows(table: Table) -> int:
        return star.read(table).count() if star.has(table) else 0

    return run_concurrently(
        star.spark, *(partial(count_rows, table) for table in STAR_TABLES)
    )


def publish_star(staged: DataFrame, target: Namespace) -> DataFrame:
    """Write, audit and publish the star schema, replacing all three live tables only if every test passes.

    Returns one row per table: candidate row and failure counts, whether it was published, and the live row count.
    """
    candidate = target.draft()
    write_models(staged, candidate)
    results, candidate_counts = run_concurrently(
        target.spark,
        validate_star(candidate).collect,
        lambda: _count_table_rows(candidate),
    )
    published = all(result.passed for result in results)
    if published:
        candidate.commit()
    report = [
        (
            name,
            row_count,
            sum(result.failures for result in results if result.table_name == name),
            published,
            live_count,
        )
        for name, row_count, live_count in zip(
            MODELS, candidate_counts, _count_table_rows(target)
        )
    ]
    return create_local_df(target.spark, report, PUBLISH_REPORT_SCHEMA)


def extend_driver_dimension(staged: DataFrame, target: Namespace) -> DataFrame:
    """Append new staged (rating, vehicle type) pairs with new ids, so existing facts' foreign keys stay valid.

    Returns the updated dimension; ``is_new`` flags the inserted rows.
    """
    with target.change() as change:
        change.create(DIM_DRIVER)
        existing = change.read(DIM_DRIVER)
        max_id = existing.selectExpr("coalesce(max(driver_id), 0)").first()[0]
        new_keys = rows_missing_from(
            readable_rows(staged, RIDE_TYPES).select(*DRIVER_KEY), existing
        )
        inserted = change.append(DIM_DRIVER, assign_driver_ids(new_keys, after=max_id))
    return existing.withColumn("is_new", F.lit(False)).unionByName(
        inserted.withColumn("is_new", F.lit(True))
    )


def merge_facts(staged: DataFrame, target: Namespace) -> DataFrame:
    """Upsert each staged booking, replacing its fact rows with its latest load joined to the stored dimensions.

    Only month partitions containing a staged booking are rewritten. Returns the updated table, where ``load_id``
    is null for rows not written by a merge.
    """
    keyed = require_uncompacted(staged).filter("booking_id IS NOT NULL")
    latest_loads = materialize(
        keyed.filter(is_readable(RIDE_TYPES))
        .groupBy("booking_id")
        .agg(F.max("load_id").alias("load_id"))
    )
    booking_ids = latest_loads.select("booking_id")
    rides = lookup_join(
        readable_rows(keyed, RIDE_TYPES),
        latest_loads,
        latest_loads.columns,
        "left_semi",
        keys_from=keyed,
    )
    with target.change() as change:
        updates = booking_fact(
            rides, change.read(DIM_CUSTOMER), change.read(DIM_DRIVER), keyed
        )

        def upsert_bookings(existing: DataFrame) -> DataFrame:
            unchanged = lookup_join(
                existing, booking_ids, booking_ids.columns, "left_anti"
            )
            return unchanged.unionByName(
                updates.select(*FACTS_BY_LOAD.columns), allowMissingColumns=True
            )

        return rewrite_keys(change, FACTS_BY_LOAD, booking_ids, upsert_bookings)
