"""Repair jobs for the typed table: replaying repaired quarantine rows and rolling back a bad load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.sql import quote_identifiers
from farehouse.operators.casting import accepted_rows, is_bad, rejected_rows
from farehouse.operators.dedupe import latest_per_key
from farehouse.operators.sieve import KeyBloomFilter
from farehouse.operators.upsert import stored_is_greater, upsert, upsert_table
from farehouse.parallel import run_concurrently
from farehouse.plans.compaction import require_uncompacted
from farehouse.plans.typed import KEY, booking_keys, latest_bookings, of_bookings
from farehouse.rides import RIDE_COLUMNS, RIDE_TYPES, VERSION_ORDER_COLUMNS
from farehouse.sources.namespace import Change, Namespace
from farehouse.sources.scratch import materialize
from farehouse.sources.table import Table
from farehouse.tables import (
    BAD_LOAD_ROWS,
    BAD_ROWS,
    BAD_STREAM_ROWS,
    REPLAYED_RIDES,
    STAGED_RIDES,
    TYPED_RIDES,
)

# The typed table's quarantine tables and their rejection predicates. Streaming also rejects null booking ids.
QUARANTINES = (
    (BAD_ROWS, is_bad(RIDE_TYPES)),
    (BAD_LOAD_ROWS, is_bad(RIDE_TYPES)),
    (BAD_STREAM_ROWS, f"(booking_id IS NULL OR {is_bad(RIDE_TYPES)})"),
)


def replay_quarantine(target: Namespace) -> None:
    """Upsert the quarantined rows that have been repaired, and keep the rest with updated rejection reasons.

    The latest repaired version of each booking is used. If the quarantine has a ``quarantine_id``, the highest one
    breaks ties and is kept on the typed row. A stored booking with a later date is not overwritten.
    All tables are committed atomically, so an interrupted job can simply be rerun.
    """
    with target.change() as change:
        quarantines = [
            (table, change.read(table), is_invalid)
            for table, is_invalid in QUARANTINES
            if change.has(table)
        ]
        repaired_df = BAD_ROWS.scan(target.spark, [])
        for _, df, is_invalid in quarantines:
            repaired_df = repaired_df.unionByName(
                df.filter(f"NOT {is_invalid}"), allowMissingColumns=True
            )
        id_columns = [name for name in repaired_df.columns if name == "quarantine_id"]
        latest_df = latest_per_key(
            accepted_rows(repaired_df, RIDE_TYPES),
            KEY,
            [*VERSION_ORDER_COLUMNS, *id_columns],
        )
        latest_df, rides_table = latest_df.select(*RIDE_COLUMNS, *id_columns), (
            REPLAYED_RIDES if id_columns else TYPED_RIDES
        )

        def keep_bad_rows() -> None:
            for table, df, is_invalid in quarantines:
                invalid_df = rejected_rows(
                    df.drop("unreadable_columns", "long_columns"),
                    RIDE_TYPES,
                    is_invalid,
                )
                change.replace(table.with_columns(**dict(df.dtypes)), invalid_df)

        is_stale = stored_is_greater(["booking_date"])
        run_concurrently(
            target.spark,
            lambda: upsert_table(
                change, rides_table, latest_df, KEY, is_stale, repaired_df
            ),
            keep_bad_rows,
        )


def _remove_load(change: Change, table: Table, load_id: int) -> None:
    is_in_load = F.col("load_id").eqNullSafe(load_id)
    if change.has(table):
        change.rewrite(
            table, lambda df: df.filter(is_in_load), lambda df: df.filter(~is_in_load)
        )


def _to_version_structs(rides_df: DataFrame, name: str) -> DataFrame:
    return rides_df.selectExpr(
        "booking_id", f"struct({quote_identifiers(RIDE_COLUMNS)}) AS {name}"
    ).alias(f"{name}_side")


def roll_back_load(
    load_id: int, staging: Namespace, target: Namespace, backup_df: DataFrame
) -> DataFrame:
    """Remove a load from staging and restore the typed table to what ``upsert_rides`` would produce without it.

    Each affected booking reverts to its latest remaining version, or else to its row in ``backup_df``, a snapshot of
    the typed table from before any staged rows were upserted. If neither exists, it is deleted. Returns the updated
    table plus the deleted bookings, with each row's ``outcome``: ``deleted``, ``reverted`` or ``unchanged``.

    The typed table update is idempotent and staging is updated last, so a rerun completes an interrupted
    rollback. Rolling back a load that has already been removed is a no-op.
    """
    staged_df = require_uncompacted(staging.read(STAGED_RIDES))
    keys_df = booking_keys(staged_df.filter(F.col("load_id") == load_id))
    if keys_df.isEmpty():
        return target.read(TYPED_RIDES).selectExpr(
            *RIDE_COLUMNS, "'unchanged' AS outcome"
        )
    # A load has too many ids to broadcast, so use a Bloom filter to avoid shuffling unaffected bookings.
    bloom_filter = KeyBloomFilter(keys_df.select("booking_key.*"), KEY)

    def filter_affected(df: DataFrame) -> DataFrame:
        return of_bookings(bloom_filter.passing(df), keys_df)

    versions_df = filter_affected(staged_df)
    backup_rows_df = filter_affected(backup_df.select(*RIDE_COLUMNS))
    remaining_df = latest_bookings(versions_df.filter(F.col("load_id") != load_id))
    with target.change() as change:
        # Rows with a null id cannot be looked up in the table, so recompute the one that the upsert inserted.
        old_df = filter_affected(
            change.read(TYPED_RIDES).filter("booking_id IS NOT NULL")
        ).select(*RIDE_COLUMNS)
        old_df = old_df.unionByName(
            latest_bookings(versions_df.filter("booking_id IS NULL"))
        )
        new_df = upsert(
            backup_rows_df.filter("booking_id IS NOT NULL"), remaining_df, KEY
        )
        join_condition = F.expr("old_side.booking_id <=> new_side.booking_id")
        joined_df = _to_version_structs(old_df, "old").join(
            _to_version_structs(new_df, "new"), join_condition, "full"
        )
        outcome_expr = "CASE WHEN new IS NULL THEN 'deleted' WHEN new <=> old THEN 'unchanged' ELSE 'reverted' END"
        outcomes_df = materialize(
            joined_df.selectExpr(
                "inline(array(coalesce(new, old)))", f"{outcome_expr} AS outcome"
            )
        )

        def apply_rollback(stored_df: DataFrame) -> DataFrame:
            keyed_df = stored_df.filter("booking_id IS NOT NULL").withColumn(
                "fate", F.lit("unchanged")
            )
            keyed_df = upsert(
                keyed_df, outcomes_df.withColumnRenamed("outcome", "fate"), KEY
            ).filter("fate <> 'deleted'")
            null_key_df = of_bookings(
                stored_df.filter("booking_id IS NULL"), keys_df, "left_anti"
            )
            null_key_df = null_key_df.unionByName(
                backup_rows_df.filter("booking_id IS NULL"), allowMissingColumns=True
            )
            keyed_df = keyed_df.drop("outcome").withColumnRenamed("fate", "outcome")
            return keyed_df.unionByName(null_key_df, allowMissingColumns=True)

        result_df = change.rewrite(
            TYPED_RIDES, bloom_filter.passing, apply_rollback, bloom_filter.others
        )
        for quarantine_table, _ in QUARANTINES:
            _remove_load(change, quarantine_table, load_id)
    with staging.change() as change:
        _remove_load(change, STAGED_RIDES, load_id)
    result_df = result_df.select(*outcomes_df.columns).fillna({"outcome": "unchanged"})
    return result_df.unionByName(outcomes_df.filter("outcome = 'deleted'"))
