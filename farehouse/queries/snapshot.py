"""Helpers for running jobs against a read-only snapshot, a folder with one ``NAME.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.sql import to_ddl
from farehouse.plans.routes import Warehouse
from farehouse.sources.csv_files import CsvSource
from farehouse.sources.files import require_path
from farehouse.sources.namespace import Namespace
from farehouse.sources.records import RECORDS_PER_PART, write_files
from farehouse.sources.scratch import create_scratch_folder
from farehouse.sources.table import Table
from farehouse.tables import (
    DIM_CUSTOMER,
    DIM_DRIVER,
    FACT_BOOKING,
    FILE_KEY_SCHEMA,
    LOAD_RUNS,
    NUMBERED_BAD_ROWS,
    STAGED_RIDES,
    TYPED_RIDES,
)

# Maps each snapshot table name to the warehouse table it mirrors.
DECLARED = {
    "source_records": Table(
        "source_records",
        {**FILE_KEY_SCHEMA, "record_no": "bigint", "record_text": "string"},
    ),
    "load_runs": LOAD_RUNS,
    "ride_staging": STAGED_RIDES,
    "stored_rides": TYPED_RIDES,
    "stored_customers": DIM_CUSTOMER,
    "stored_drivers": DIM_DRIVER,
    "stored_facts": FACT_BOOKING,
    "stored_quarantine": NUMBERED_BAD_ROWS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a snapshot table."""
    return f"{require_path(data_dir, 'snapshot')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot table, applying its declared schema if it has one."""
    reader = (
        spark.read.schema(to_ddl(DECLARED[table_name].columns))
        if table_name in DECLARED
        else spark.read
    )
    return reader.parquet(table_path(data_dir, table_name))


def workspace(spark: SparkSession, data_dir: str, *table_names: str) -> Namespace:
    """Create a scratch namespace and attach the given snapshot tables without copying their data."""
    namespace = Namespace(spark, create_scratch_folder(spark))
    with namespace.change() as transaction:
        for table_name in table_names:
            transaction.attach(DECLARED[table_name], table_path(data_dir, table_name))
    return namespace


def scratch_warehouse(
    spark: SparkSession, data_dir: str, *target_tables: str
) -> Warehouse:
    """Create a scratch warehouse, seeding staging with ``ride_staging`` and the target with ``target_tables``."""
    tables_per_namespace = (), ("ride_staging",), target_tables
    return Warehouse(
        *(
            workspace(spark, data_dir, *table_names)
            for table_names in tables_per_namespace
        )
    )


def delivered_files(
    spark: SparkSession, data_dir: str, whole: bool = False
) -> CsvSource:
    """Restore the source CSV files from the snapshot's ``source_records`` table to a scratch folder.

    Large files are split into parts so tasks can write them in parallel, unless ``whole`` is set.
    """
    folder = f"{create_scratch_folder(spark)}/delivery"
    write_files(
        read_table(spark, data_dir, "source_records"),
        folder,
        None if whole else RECORDS_PER_PART,
    )
    return CsvSource(spark, folder)
