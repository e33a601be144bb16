"""Streaming queries, each run until it has processed all data in the snapshot."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators.joins import lookup_join
from farehouse.queries.snapshot import (
    delivered_files,
    scratch_warehouse,
    table_path,
    workspace,
)
from farehouse.queries.star import STORED_DIMENSIONS
from farehouse.rides import RIDE_COLUMNS
from farehouse.sources.namespace import Namespace
from farehouse.streaming import continuous, staging, tables, totals
from farehouse.tables import FACT_BOOKING, STAGED_FROM_FILES


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, Namespace], StreamingQuery],
    *stored: str
) -> Namespace:
    target = workspace(spark, data_dir, *stored)
    start(
        staging.read_staged_stream(spark, table_path(data_dir, "ride_staging")), target
    ).awaitTermination()
    return target


def stream_csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each source file into staging exactly once and return the staging table."""
    namespace = workspace(spark, data_dir)
    staging.start_staging(
        delivered_files(spark, data_dir, whole=True), namespace
    ).awaitTermination()
    return namespace.read(STAGED_FROM_FILES)


def continuous_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a continuous load and return the typed table with each booking's source load ID and fact row count."""
    warehouse = scratch_warehouse(spark, data_dir, "stored_rides")
    continuous.load_continuously(
        delivered_files(spark, data_dir, whole=True).path, warehouse
    )
    rides = warehouse.target.read(tables.STREAMED_RIDES)
    with_fact_counts = lookup_join(
        rides,
        warehouse.target.read(FACT_BOOKING).groupBy("booking_id").count(),
        ["booking_id"],
    )
    return with_fact_counts.selectExpr(
        *RIDE_COLUMNS, "load_id", "coalesce(count, 0) AS fact_rows"
    )


def stream_repeat_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of raw rows and return the distinct rows."""
    return _run_stream_to_completion(spark, data_dir, tables.start_repeat_filter).read(
        tables.DISTINCT_ROWS
    )


def stream_typed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed table after a streaming upsert of the latest staged version of each booking."""
    target = _run_stream_to_completion(
        spark, data_dir, tables.start_typed_upsert, "stored_rides"
    )
    return (
        target.read(tables.STREAMED_RIDES)
        .drop("load_id")
        .fillna({"from_stream": False})
    )


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new members from staging into the existing customer dimension and return the dimension."""
    target = _run_stream_to_completion(
        spark, data_dir, tables.start_customer_dimension, "stored_customers"
    )
    return target.read(tables.STREAMED_CUSTOMERS).fillna({"is_new": False})


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stream of staged rows to the existing dimensions and return the resulting fact table."""
    return _run_stream_to_completion(
        spark, data_dir, tables.start_fact_append, *STORED_DIMENSIONS
    ).read(tables.STREAMED_FACTS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged rows and return the cumulative data quality metrics per load."""
    return _run_stream_to_completion(
        spark, data_dir, totals.start_quality_monitor, "stored_customers"
    ).read(totals.LOAD_QUALITY)


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged rows and return the booking count and revenue per hour and vehicle type."""
    return _run_stream_to_completion(spark, data_dir, totals.start_hourly_totals).read(
        totals.HOURLY_TOTALS
    )
