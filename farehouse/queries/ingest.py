"""Queries that ingest source files into staging, plus the two end-to-end pipelines."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans import (
    compaction,
    header_staging,
    landing,
    quarantine,
    routes,
    staging,
)
from farehouse.quality import deliveries
from farehouse.queries.snapshot import (
    delivered_files,
    read_table,
    scratch_warehouse,
    workspace,
)
from farehouse.tables import (
    FACT_BOOKING,
    MALFORMED_RECORDS,
    RUN_LOG,
    STAGED_BY_HEADER,
    STAGED_RIDES,
    TYPED_RIDES,
)


def csv_to_typed_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, stage, cast, deduplicate and upsert the source data, then return the typed table."""
    warehouse = scratch_warehouse(spark, data_dir, "stored_rides")
    routes.load_typed_table(delivered_files(spark, data_dir).path, warehouse)
    return warehouse.target.read(TYPED_RIDES)


def csv_to_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and stage the source files, rebuild and test the star schema, then return the fact table."""
    warehouse = scratch_warehouse(spark, data_dir)
    routes.load_star(delivered_files(spark, data_dir).path, warehouse)
    return warehouse.target.read(FACT_BOOKING)


def source_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source files to the landing folder as cleaned CSV and return the landed rows."""
    namespace = workspace(spark, data_dir)
    landing.land_source(delivered_files(spark, data_dir).path, namespace)
    return landing.read_landed(namespace)


def csv_staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the source files to staging by column position and return the staging table."""
    namespace = workspace(spark, data_dir, "ride_staging")
    staging.stage_files(delivered_files(spark, data_dir), namespace)
    return namespace.read(STAGED_RIDES)


def csv_staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite staging with the source files, if there are any, and return the staging table."""
    namespace = workspace(spark, data_dir, "ride_staging")
    if (source := delivered_files(spark, data_dir)).summary.files:
        staging.stage_files(source, namespace, refresh=True)
    return namespace.read(STAGED_RIDES)


def header_named_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the source rows using their headers as column names, then align them to the ride schema by name."""
    namespace = workspace(spark, data_dir)
    header_staging.stage_by_header(delivered_files(spark, data_dir), namespace)
    return header_staging.align_to_ride_schema(namespace.read(STAGED_BY_HEADER))


def source_fallback_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all pending runs and return the run log. A run without files falls back to the previous delivery."""
    namespace = workspace(spark, data_dir)
    staging.stage_pending_runs(
        read_table(spark, data_dir, "load_runs"),
        delivered_files(spark, data_dir),
        namespace,
    )
    return namespace.read(RUN_LOG)


def staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw staging rows, recording each row's first load, last load and occurrence count."""
    return compaction.compact_staging(workspace(spark, data_dir, "ride_staging"))


def staging_typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view ``staged_rides_typed``: staging with types, in which unreadable values are null and counted."""
    return staging.register_typed_view(workspace(spark, data_dir, "ride_staging"))


def source_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's column count, header drift and records that a positional load would reject."""
    return deliveries.validate_files(read_table(spark, data_dir, "source_records"))


def source_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five well-formed records of each source file."""
    return deliveries.preview_files(read_table(spark, data_dir, "source_records"))


def source_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source file from all of its values."""
    return deliveries.infer_column_types(read_table(spark, data_dir, "source_records"))


def malformed_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine source records that do not have exactly 21 fields and return them with their file positions."""
    namespace = workspace(spark, data_dir)
    quarantine.quarantine_malformed_records(
        read_table(spark, data_dir, "source_records"), namespace
    )
    return namespace.read(MALFORMED_RECORDS)
