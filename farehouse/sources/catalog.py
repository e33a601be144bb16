"""Register a namespace's tables in the Spark catalog for SQL access."""

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from farehouse.functions.sql import to_ddl, is_in, literal, quote_identifiers, quote

FOLDER_PARTITION_COLUMN = "stored_folder"


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create the catalog schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote(schema)} LOCATION {literal(location)}"
    )


def replace_view(spark: SparkSession, schema: str, name: str, query: str) -> None:
    """Create a view or redefine it in one catalog call, so that readers never find it missing."""
    view = f"{quote(schema)}.{quote(name)}"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def register_table(
    spark: SparkSession,
    schema: str,
    name: str,
    columns: Mapping[str, str],
    folders: Sequence[str],
    base_path: str,
) -> None:
    """Register ``schema.name`` as a view over the given Parquet folders.

    The folders become partitions of an external table under ``base_path``, and the view selects only the
    current partitions. Readers therefore switch from one set of folders to the next atomically.
    """
    backing_name = f"{name}_files_{zlib.crc32(to_ddl(columns).encode()):08x}"
    backing_table = f"{quote(schema)}.{quote(backing_name)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {backing_table} ({to_ddl(columns)}, {FOLDER_PARTITION_COLUMN} string) USING parquet "
        f"PARTITIONED BY ({FOLDER_PARTITION_COLUMN}) LOCATION {literal(f'{base_path}/{backing_name}')}"
    )
    partitions = {
        "-".join(folder.split("/")[-2:]) + f"-{zlib.crc32(folder.encode())}": folder
        for folder in folders
    }
    if partitions:
        partition_specs = (
            f"PARTITION ({FOLDER_PARTITION_COLUMN} = {literal(key)}) LOCATION {literal(path)}"
            for key, path in partitions.items()
        )
        spark.sql(
            f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
    partition_filter = (
        is_in(FOLDER_PARTITION_COLUMN, partitions) if partitions else "false"
    )
    replace_view(
        spark,
        schema,
        name,
        f"SELECT {quote_identifiers(columns)} FROM {backing_table} WHERE {partition_filter}",
    )
