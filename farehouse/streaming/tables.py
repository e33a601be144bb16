"""Streaming jobs that incrementally update tables from staged rows.

Each job takes the stream from ``read_staged_stream`` and returns the started query. The final table contents do not
depend on arrival order or micro-batch boundaries.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators.casting import accepted_rows, readable_rows
from farehouse.operators.dedupe import latest_per_key
from farehouse.operators.joins import prefilter_by_batch_keys, rows_missing_from
from farehouse.operators.upsert import stored_is_greater, upsert_table
from farehouse.parallel import run_concurrently
from farehouse.plans.quarantine import bad_or_keyless_rows
from farehouse.plans.star import booking_fact
from farehouse.plans.typed import KEY
from farehouse.rides import RIDE_COLUMNS, RIDE_TYPES, VERSION_ORDER_COLUMNS
from farehouse.sources.namespace import Change, Namespace
from farehouse.sources.table import Table
from farehouse.streaming.runner import deduplicate_stream, start_foreach_batch
from farehouse.tables import (
    BAD_STREAM_ROWS,
    DIM_CUSTOMER,
    DIM_DRIVER,
    FACTS_BY_LOAD,
    STAGED_RIDES,
    RAW_SCHEMA,
    TYPED_RIDES,
)

DISTINCT_ROWS = Table("distinct_rows", RAW_SCHEMA)
STREAMED_RIDES = TYPED_RIDES.with_columns(from_stream="boolean", load_id="bigint")
STREAMED_CUSTOMERS = DIM_CUSTOMER.with_columns(is_new="boolean")
# A micro-batch covers a short time range, so skip the shuffle that clusters rows by month.
STREAMED_FACTS = replace(FACTS_BY_LOAD, cluster_by=None)


def start_repeat_filter(
    staged: DataFrame, target: Namespace, every: str | None = None
) -> StreamingQuery:
    """Deduplicate raw rows and append them to ``distinct_rows``, no matter how late a duplicate arrives."""
    target.create(DISTINCT_ROWS)
    deduplicated_df = deduplicate_stream(staged, RIDE_COLUMNS)
    return start_foreach_batch(
        deduplicated_df,
        target,
        "repeat_filter",
        lambda change, batch: change.append(DISTINCT_ROWS, batch),
        every,
    )


def upsert_batch(change: Change, batch: DataFrame, may_repeat: bool = False) -> None:
    """Upsert a micro-batch into the typed table, keeping the latest version of each booking across batches.

    The batch's latest record always overwrites a row that predates the stream. It overwrites a ``from_stream`` row
    only if its version is at least as high, with ties going to the later ``load_id``, so no separate state store is
    needed. Only buckets containing the batch's keys are read and rewritten. Invalid rows and rows with a null key
    are quarantined in ``bad_stream_rows``. Set ``may_repeat`` if the batch may replay earlier rows, to skip those
    already quarantined.
    """
    order_columns = [*VERSION_ORDER_COLUMNS, "load_id"]
    non_null_key_df = batch.filter("booking_id IS NOT NULL")
    latest_df = latest_per_key(
        accepted_rows(non_null_key_df.select(*STAGED_RIDES.columns), RIDE_TYPES),
        KEY,
        order_columns,
    )
    latest_df = latest_df.withColumn("from_stream", F.lit(True))
    skip_condition = f"stored.from_stream AND {stored_is_greater(order_columns)}"
    invalid_df = bad_or_keyless_rows(batch).select(*BAD_STREAM_ROWS.columns)
    if may_repeat:
        invalid_df = invalid_df.exceptAll(
            change.read(BAD_STREAM_ROWS).select(*invalid_df.columns)
        )
    run_concurrently(
        change.spark,
        lambda: upsert_table(
            change,
            STREAMED_RIDES,
            latest_df,
            KEY,
            skip_condition,
            keys_from=non_null_key_df,
        ),
        lambda: change.append(BAD_STREAM_ROWS, invalid_df),
    )


def start_typed_upsert(
    staged: DataFrame, target: Namespace, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each micro-batch into the typed table with ``upsert_batch``."""
    target.create(STREAMED_RIDES, BAD_STREAM_ROWS)
    return start_foreach_batch(staged, target, "typed_upsert", upsert_batch, every)


def start_customer_dimension(
    staged: DataFrame, target: Namespace, every: str | None = None
) -> StreamingQuery:
    """Append (customer, rating) pairs missing from the customer dimension, flagged as ``is_new``."""
    target.create(STREAMED_CUSTOMERS)
    customer_ratings_df = readable_rows(
        staged.filter("customer_id IS NOT NULL"), RIDE_TYPES
    ).select(*DIM_CUSTOMER.columns)

    def process_batch(change: Change, batch: DataFrame) -> None:
        new_rows_df = rows_missing_from(
            batch,
            prefilter_by_batch_keys(batch, change.read(DIM_CUSTOMER), ["customer_id"]),
        )
        change.append(STREAMED_CUSTOMERS, new_rows_df.withColumn("is_new", F.lit(True)))

    return start_foreach_batch(
        customer_ratings_df, target, "customer_dimension", process_batch, every
    )


def start_fact_append(
    staged: DataFrame, target: Namespace, every: str | None = None
) -> StreamingQuery:
    """Append fact rows for each micro-batch, joining to the dimensions as published at processing time."""
    target.create(STREAMED_FACTS)

    def process_batch(change: Change, batch: DataFrame) -> None:
        # Read outside the transaction so that a concurrent dimension update does not fail the batch.
        customers_df = target.read(DIM_CUSTOMER)
        drivers_df = target.read(DIM_DRIVER)
        change.append(
            STREAMED_FACTS,
            booking_fact(
                readable_rows(batch, RIDE_TYPES), customers_df, drivers_df, batch
            ),
        )

    return start_foreach_batch(staged, target, "fact_append", process_batch, every)
