"""Table definitions: schema, storage layout, and reading and writing of data folders."""

import re
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.sql import to_ddl, quote
from farehouse.sources import files

PARTITION_COLUMN = "stored_part"
NULL_KEY_BUCKET = "keyless"

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MAX_WRITERS_PER_TASK = 16

_conf_lock = threading.Lock()
# One entry per active write that relies on MAX_WRITERS_CONF. Writes run concurrently; a session's last one unsets it.
_active_write_sessions: list[SparkSession] = []


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already configures a limit.

    By default a task sorts all of its rows by partition before writing, even if there are only two partitions.
    """
    with _conf_lock:
        if (
            manages_conf := spark in _active_write_sessions
            or spark.conf.get(MAX_WRITERS_CONF, None) is None
        ):
            spark.conf.set(MAX_WRITERS_CONF, MAX_WRITERS_PER_TASK)
            _active_write_sessions.append(spark)
    try:
        yield
    finally:
        if manages_conf:
            with _conf_lock:
                _active_write_sessions.remove(spark)
                if spark not in _active_write_sessions:
                    spark.conf.unset(MAX_WRITERS_CONF)


def bucket_label_sql(key_column: str, num_buckets: int) -> str:
    """Return SQL for a row's bucket label, such as ``3of8``. The bucket matches the key's shuffle partition."""
    return f"IF({quote(key_column)} IS NULL, '{NULL_KEY_BUCKET}', concat(pmod(hash({quote(key_column)}), {num_buckets}), 'of{num_buckets}'))"


@dataclass(frozen=True)
class Table:
    """A table's name, schema (column name to SQL type) and storage layout.

    ``cluster_by`` is a SQL expression that partitions rows into folders, so that a change to some values rewrites
    only their partitions. Alternatively, ``bucket_by`` hash-buckets rows by a key column, with one folder per
    shuffle partition of the writing session. Rows already shuffled by that key need no further shuffle, and buckets
    can be pruned from the key alone.
    """

    name: str
    columns: Mapping[str, str]
    cluster_by: str | None = None
    bucket_by: str | None = None
    format: str = "parquet"
    options: Mapping[str, Any] = field(default_factory=dict)

    def with_columns(self, /, **columns: str) -> "Table":
        """Return a copy with additional columns. They read as null in rows that were written without them."""
        return replace(self, columns={**self.columns, **columns})

    def scan(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        """Read the folders with the table's schema. Returns an empty DataFrame if there are no folders."""
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {quote(name)}"
                for name, dtype in self.columns.items()
            )
            return spark.range(1).selectExpr(*null_exprs).filter("false")
        return spark.read.schema(to_ddl(self.columns)).load(
            list(folders), self.format, **self.options
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by ``cluster_by``, if set, to avoid small files and split large partitions across tasks."""
        if self.cluster_by is None:
            return df
        return (
            df.selectExpr("*", f"{self.cluster_by} AS {PARTITION_COLUMN}")
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )

    def write(self, df: DataFrame, output_folder: str) -> list[str]:
        """Cast ``df`` to the table's schema by column name and write it to a new folder. Returns the data folders."""
        cast_exprs = [
            f"CAST({quote(name)} AS {dtype}) AS {quote(name)}"
            for name, dtype in self.columns.items()
        ]
        num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partition_expr = (
            bucket_label_sql(self.bucket_by, num_buckets)
            if self.bucket_by
            else self.cluster_by
        )
        if partition_expr is None:
            df.selectExpr(*cast_exprs).write.options(**self.options).save(
                output_folder, self.format
            )
            return [output_folder]
        output_df = df.selectExpr(
            *cast_exprs, f"{partition_expr} AS {PARTITION_COLUMN}"
        )
        with _concurrent_output_writers(df.sparkSession):
            output_df.write.options(**self.options).partitionBy(PARTITION_COLUMN).save(
                output_folder, self.format
            )
        return list_partition_folders(df.sparkSession, output_folder)

    def buckets_without(self, keys_df: DataFrame, folders: Sequence[str]) -> list[str]:
        """Return the bucket folders that cannot match any key, without scanning the table. Null keys never match."""
        label_by_folder = {
            folder: folder.rpartition(f"/{PARTITION_COLUMN}=")[2] for folder in folders
        }
        num_buckets_by_label = {
            label: int(match[1])
            for label in label_by_folder.values()
            if (match := re.fullmatch(r"\d+of(\d+)", label))
        }
        pruned_labels = {NULL_KEY_BUCKET, *num_buckets_by_label}
        if num_buckets_by_label:
            label_exprs = ", ".join(
                bucket_label_sql(self.bucket_by, num_buckets)
                for num_buckets in set(num_buckets_by_label.values())
            )
            key_labels_df = (
                keys_df.dropna().selectExpr(f"explode(array({label_exprs}))").distinct()
            )
            pruned_labels -= {label for (label,) in key_labels_df.collect()}
        return [
            folder
            for folder, label in label_by_folder.items()
            if label in pruned_labels
        ]


def list_partition_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the subfolders created by a partitioned write, one per partition value."""
    return [
        f"{folder}/{name}"
        for name in files.children(spark, folder)
        if name.startswith(f"{PARTITION_COLUMN}=")
    ]
