"""Duplicate detection in staging: duplicate ids, conflicting versions, resent rows and duplicate loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.sql import fingerprint
from farehouse.operators.casting import accepted_rows, is_bad
from farehouse.operators.components import connected_components
from farehouse.operators.joins import lookup_join
from farehouse.plans.compaction import require_uncompacted
from farehouse.rides import RIDE_COLUMNS, RIDE_TYPES
from farehouse.sources.scratch import materialize

LATE_THRESHOLD_DAYS = 45
MAX_DATE_SENTINEL = 2**31 - 1


def count_duplicate_ids(staged: DataFrame) -> DataFrame:
    """Count duplicate booking ids per load and across all of staging (the row with a null ``load_id``).

    Null counts as one id in ``distinct_ids`` and ``duplicate_rows``; ``repeated_ids`` ignores it, like a unique test.
    """
    per_load = (
        require_uncompacted(staged)
        .groupBy("load_id", "booking_id")
        .agg(F.count("*").alias("copies"))
    )
    overall = per_load.groupBy("booking_id").agg(F.sum("copies").alias("copies"))
    metrics = [
        F.expr("coalesce(sum(copies), 0) AS row_count"),
        F.expr("count(*) AS distinct_ids"),
        F.expr("coalesce(sum(copies - 1), 0) AS duplicate_rows"),
        F.expr("count_if(copies > 1 AND booking_id IS NOT NULL) AS repeated_ids"),
    ]
    return (
        per_load.groupBy("load_id")
        .agg(*metrics)
        .unionByName(overall.agg(*metrics), allowMissingColumns=True)
    )


def find_conflicting_versions(staged: DataFrame) -> DataFrame:
    """Return bookings with multiple distinct versions after casting. ``is_ambiguous`` flags a tie on the winning date."""
    rides = accepted_rows(staged.filter("booking_id IS NOT NULL"), RIDE_TYPES)
    # Find each booking's distinct versions, loads and customers in one aggregation, without collecting its rows.
    grouping_sets = [
        RIDE_COLUMNS,
        ("booking_id", "load_id"),
        ("booking_id", "customer_id"),
    ]
    grouped = rides.groupingSets(grouping_sets, *RIDE_COLUMNS, "load_id").agg(
        F.expr("grouping(booking_date) = 0 AS is_version"), F.count("*").alias("copies")
    )
    metrics = {
        "row_count": "sum(IF(is_version, copies, 0))",
        "version_count": "count_if(is_version)",
        "load_count": "count(load_id)",
        "customer_count": "count_if(NOT is_version AND customer_id IS NOT NULL)",
    }
    by_date = grouped.groupBy("booking_id", "booking_date").agg(
        *(F.expr(sql).alias(name) for name, sql in metrics.items())
    )
    date_rank = f"IF(version_count > 0, coalesce(unix_date(booking_date), {MAX_DATE_SENTINEL}), NULL)"
    bookings = by_date.groupBy("booking_id").agg(
        *(F.sum(name).alias(name) for name in metrics),
        F.expr(f"max_by(booking_date, {date_rank}) AS winning_date"),
        F.expr(f"max_by(version_count, {date_rank}) AS tied_versions"),
    )
    return bookings.filter("version_count > 1").selectExpr(
        "*", "tied_versions > 1 AS is_ambiguous"
    )


def audit_loads(
    staged: DataFrame, runs: DataFrame, late_after_days: int = LATE_THRESHOLD_DAYS
) -> DataFrame:
    """Count each load's new ids and invalid, resent and late rows, and flag loads identical to the previous one.

    Rows are compared by fingerprint and pre-aggregated by load, so each fingerprint's window has one row per load.
    """
    start_times = runs.select("load_id", "started_at")
    age_days = f"datediff(date(started_at), {RIDE_TYPES['booking_date'].convert_or_null('booking_date')})"
    fingerprinted = lookup_join(
        require_uncompacted(staged), start_times, ["load_id"]
    ).selectExpr(
        "load_id",
        f"{fingerprint(RIDE_COLUMNS)} AS row_key",
        f"{is_bad(RIDE_TYPES)} AS is_bad",
        f"{age_days} > {late_after_days} AS is_late",
    )
    fingerprint_counts = fingerprinted.groupBy("row_key", "load_id").agg(
        F.count("*").alias("copies"),
        F.count_if("is_bad").alias("bad"),
        F.count_if("is_late").alias("late"),
    )
    with_previous = fingerprint_counts.selectExpr(
        "*",
        "lag(struct(load_id, copies)) OVER (PARTITION BY row_key ORDER BY load_id) AS before",
    )
    load_stats = with_previous.groupBy("load_id").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(bad) AS bad_rows"),
        F.expr("sum(IF(before IS NULL, 0, copies)) AS resent_rows"),
        F.expr("sum(late) AS late_rows"),
        F.expr(
            "IF(every(copies <=> before.copies), min(before.load_id), NULL) AS all_seen_since"
        ),
    )
    first_loads = (
        staged.filter("booking_id IS NOT NULL")
        .groupBy("booking_id")
        .agg(F.min("load_id").alias("load_id"))
    )
    new_id_counts = first_loads.groupBy("load_id").agg(F.count("*").alias("new_ids"))
    # Only one row per load remains, so this unpartitioned window is no larger than the run log.
    previous_load = "lag(struct(load_id, row_count)) OVER (ORDER BY load_id)"
    return (
        load_stats.join(new_id_counts, "load_id", "left")
        .join(start_times, "load_id", "left")
        .selectExpr(
            "load_id",
            "started_at",
            "row_count",
            "bad_rows",
            "resent_rows",
            "late_rows",
            "coalesce(new_ids, 0) AS new_ids",
            f"{previous_load} <=> struct(all_seen_since AS load_id, row_count) AS same_as_previous",
        )
    )


def link_customers(staged: DataFrame) -> DataFrame:
    """Group customers that share booking ids, directly or transitively; deduplication moves bookings among them.

    Each customer of a booking is linked to the booking's minimum customer id, which avoids all-pairs edges.
    """
    bookings = (
        staged.filter("booking_id <> '' AND customer_id <> ''")
        .select("booking_id", "customer_id")
        .distinct()
    )
    stats = bookings.groupBy("booking_id").agg(
        F.min("customer_id").alias("first_customer"), F.count("*").alias("n")
    )
    edges = lookup_join(
        bookings,
        materialize(stats.filter("n > 1")),
        ["booking_id"],
        "inner",
        keys_from=staged,
    )
    edges = materialize(edges.select("customer_id", "first_customer").distinct())
    components = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    groups = lookup_join(components, materialize(group_sizes), ["group_id"], "inner")
    return groups.select("customer_id", "group_id", "group_size")
