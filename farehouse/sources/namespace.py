"""Atomic table commits on plain files, using copy-on-write folders and a version log.

Spark's ``overwrite`` deletes before it writes, so a failure in between loses the table. Here every write goes to a
new folder, and a numbered JSON manifest under ``_versions`` lists the current folders of each table.
Publishing the next manifest is the only step visible to readers, and it can cover any number of tables.
A run may delete replaced folders that it wrote itself, but never anything else;
``Namespace.unused_folders`` lists the folders left by earlier runs for a retention policy to clean up.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.errors import MissingTable
from farehouse.functions.sql import literal
from farehouse.sources import catalog, files
from farehouse.sources.catalog import FOLDER_PARTITION_COLUMN
from farehouse.sources.table import PARTITION_COLUMN, Table, list_partition_folders
from farehouse.sources.versions import Entries, VersionLog

# Folders inside a namespace are stored as relative paths, so it can be moved or accessed through another path.
RELATIVE_PREFIX = "./"

Transform = Callable[[DataFrame], DataFrame]


def _resolve_folders(entry: dict, location: str) -> list[str]:
    manifest_paths = entry.get("folders", [])
    return [
        (
            f"{location}/{path.removeprefix(RELATIVE_PREFIX)}"
            if path.startswith(RELATIVE_PREFIX)
            else path
        )
        for path in manifest_paths
    ]


def _belongs_to_table(table: Table, folder: str) -> bool:
    """Return True if a data folder was written for the table, either directly or as a partition of a split write."""
    return f"/data/{table.name}-" in folder or folder.endswith(
        f"/{PARTITION_COLUMN}={table.name}"
    )


class Namespace:
    """A folder of tables. If ``schema`` is set, its Parquet tables are also registered in the Spark catalog."""

    def __init__(self, spark: SparkSession, location: str, schema: str | None = None):
        self.spark = spark
        self.location = files.qualify_path(
            spark, files.require_path(location, "namespace")
        )
        self.schema = schema
        self.data_folder = f"{self.location}/data"
        self.versions = VersionLog(spark, f"{self.location}/_versions")
        self._watched: list[Change] | None = None

    def draft(self) -> "Change":
        """Begin a transaction that takes effect only when ``commit`` is called."""
        change = Change(self)
        if self._watched is not None:
            self._watched.append(change)
        return change

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Yield a transaction and commit it on exit, unless the block raises."""
        change = self.draft()
        yield change
        change.commit()

    def create(self, *tables: Table) -> None:
        """Create an empty table for each of ``tables`` that does not exist."""
        with self.change() as change:
            for table in tables:
                change.create(table)

    def has(self, table: Table) -> bool:
        """Return True if the table exists."""
        return self.draft().has(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the returned DataFrame."""
        return self.draft().read(table)

    def folders(self, table: Table) -> list[str]:
        """Return the table's current data folders, for use by external readers."""
        return self.draft().folders(table)

    def used_folders(self) -> set[str]:
        """Return the folders currently referenced by any table."""
        return {
            folder
            for entry in self.versions.current().values()
            for folder in _resolve_folders(entry, self.location)
        }

    def stored_rows(self, table: Table) -> DataFrame:
        """Read all of the table's data files that remain in storage, including unreferenced ones."""
        unreferenced = (
            partition
            for folder in self.unused_folders()
            for partition in list_partition_folders(self.spark, folder) or [folder]
        )
        return table.scan(
            self.spark,
            self.folders(table)
            + [folder for folder in unreferenced if _belongs_to_table(table, folder)],
        )

    @contextmanager
    def freeing_replaced(self) -> Iterator[list[str]]:
        """On exit, call ``free_replaced`` on the block's transactions and add the deleted folders to the yielded list."""
        deleted_folders: list[str] = []
        outer_changes, self._watched = self._watched, []
        try:
            yield deleted_folders
        finally:
            changes, self._watched = self._watched, outer_changes
            deleted_folders += [
                folder for change in changes for folder in change.free_replaced()
            ]

    def unused_folders(self) -> list[str]:
        """List data folders that no table references: replaced, orphaned, or still being written by a running job."""
        referenced = self.used_folders()
        partially_referenced = {folder.rpartition("/")[0] for folder in referenced}
        unreferenced = []
        for folder_name in files.children(self.spark, self.data_folder):
            folder = f"{self.data_folder}/{folder_name}"
            candidates = (
                list_partition_folders(self.spark, folder)
                if folder in partially_referenced
                else [folder]
            )
            unreferenced += [
                candidate for candidate in candidates if candidate not in referenced
            ]
        return unreferenced

    def register(self, table_names: Collection[str]) -> None:
        """Register the current folders of the named Parquet tables in the catalog, if a schema is configured."""
        if self.schema is None:
            return
        catalog_location = f"{self.location}/_catalog"
        catalog.create_schema(self.spark, self.schema, catalog_location)
        for name, entry in self.versions.current().items():
            if name in table_names and entry.get("format") == "parquet":
                folders = _resolve_folders(entry, self.location)
                catalog.register_table(
                    self.spark,
                    self.schema,
                    name,
                    entry["columns"],
                    folders,
                    catalog_location,
                )


class Change:
    """A transaction whose writes to one namespace's tables commit atomically. Columns are matched by name."""

    def __init__(self, namespace: Namespace):
        self.spark = namespace.spark
        self._namespace = namespace
        self._before = namespace.versions.current()
        self._seen: dict[str, dict | None] = {}
        self._updates: Entries = {}
        self._dropped: list[str] = []
        self._is_committed = False

    def has(self, table: Table) -> bool:
        """Return True if the table exists."""
        return bool(self._entry(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this transaction's writes."""
        if not self.has(table):
            raise MissingTable(
                f"there is no table {table.name} in {self._namespace.location}"
            )
        return self._widened(table).scan(self.spark, self.folders(table))

    def folders(self, table: Table) -> list[str]:
        """Return the table's data folders, including this transaction's writes."""
        return _resolve_folders(self._entry(table.name), self._namespace.location)

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self.truncate(table)

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table."""
        self._set(table, [])

    def attach(self, table: Table, path: str) -> None:
        """Add existing files to a table without copying them. The files are treated as read-only."""
        folder = files.qualify_path(
            self.spark, files.require_path(path, "attached files")
        )
        self._set(self._widened(table), [*self.folders(table), folder])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``. Returns the rows as written."""
        self._set(table, self._write(table, table.gather(df)))
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to the table, creating it if needed. Returns the appended rows as written."""
        return self._add(table, self._write(table, table.gather(df)))

    def append_split(
        self,
        df: DataFrame,
        condition: str,
        matched_table: Table,
        unmatched_table: Table,
    ) -> list[DataFrame]:
        """Append the rows that match a condition to one table and the rest to another, in a single pass.

        Returns the rows appended to each. Columns that the two tables share must have the same type.
        """
        routing_expr = f"IF({condition}, {literal(matched_table.name)}, {literal(unmatched_table.name)})"
        combined_table = replace(
            unmatched_table.with_columns(**matched_table.columns),
            name=f"{unmatched_table.name}_and_{matched_table.name}",
            cluster_by=routing_expr,
        )
        partition_folders = self._write(combined_table, df)
        return [
            self._add(
                table,
                [
                    folder
                    for folder in partition_folders
                    if _belongs_to_table(table, folder)
                ],
            )
            for table in (matched_table, unmatched_table)
        ]

    def rewrite(
        self,
        table: Table,
        filter_affected: Transform,
        transform: Transform,
        filter_unaffected: Transform | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Update, delete and insert rows while rewriting as little of the table as possible.

        ``filter_affected`` selects the existing rows that may change. Folders containing any of them, plus attached
        folders, are rewritten through ``transform``; other folders are left untouched. If the complementary
        ``filter_unaffected`` is given, ``transform`` receives only the affected rows and the rest are copied without
        a shuffle. If ``keys_df`` holds the affected keys and the table is bucketed by that key, folders are pruned
        by bucket instead of by scanning the table.

        Returns the full updated table. Columns added by ``transform`` describe this rewrite only: they are included
        in the result, null for rows it did not process, but are not added to the table schema.
        """
        table = self._widened(table)
        retained_folders = self._unaffected_folders(table, filter_affected, keys_df)
        existing_df = table.scan(
            self.spark,
            [
                folder
                for folder in self.folders(table)
                if folder not in retained_folders
            ],
        )
        if table.bucket_by and self._own_folders(table) != self.folders(table):
            # Attached rows are not bucketed yet, so all of them must be shuffled.
            filter_unaffected = None
        rewritten_df = table.gather(
            transform(
                filter_affected(existing_df) if filter_unaffected else existing_df
            )
        )
        if filter_unaffected:
            rewritten_df = rewritten_df.unionByName(
                filter_unaffected(existing_df), allowMissingColumns=True
            )
        extended_table = table.with_columns(
            **{
                name: dtype
                for name, dtype in rewritten_df.dtypes
                if name not in table.columns
            }
        )
        new_folders = self._write(extended_table, rewritten_df)
        self._set(table, retained_folders + new_folders)
        return extended_table.scan(self.spark, new_folders).unionByName(
            table.scan(self.spark, retained_folders), allowMissingColumns=True
        )

    def progress(self, job_name: str) -> Any:
        """Return the last value saved by ``record_progress`` for a job, or None."""
        return self._entry(f"progress of {job_name}").get("value")

    def record_progress(self, job_name: str, value: Any) -> None:
        """Record a job's progress, to be committed atomically with the data it describes."""
        self._update(f"progress of {job_name}", {"value": value})

    def commit(self) -> None:
        """Commit all writes atomically. Fails if another job modified a table that this transaction read or wrote."""
        self._namespace.versions.update(self._updates, expected=self._seen)
        self._namespace.register(self._seen)
        self._is_committed = True

    def free_replaced(self) -> list[str]:
        """Delete the folders replaced by this transaction that the current run wrote, and return their paths.

        Nothing is deleted before the commit. DataFrames read before the commit may fail after this cleanup.
        """
        if not (self._is_committed and self._dropped):
            return []
        referenced = self._namespace.used_folders()
        deleted_folders = [
            folder
            for folder in sorted(set(self._dropped) - referenced)
            if files.remove_own_folder(self.spark, folder)
        ]
        for base_folder in {
            folder.partition(f"/{PARTITION_COLUMN}=")[0] for folder in deleted_folders
        }:
            if not list_partition_folders(self.spark, base_folder):
                files.remove_own_folder(self.spark, base_folder)
        return deleted_folders

    def _entry(self, key: str) -> dict:
        self._seen[key] = self._before.get(key)
        return self._updates.get(key) or self._before.get(key, {})

    def _update(self, key: str, entry: dict) -> None:
        self._seen[key] = self._before.get(key)
        self._updates[key] = entry

    def _widened(self, table: Table) -> Table:
        """Merge the stored schema into the table definition, so a rewrite preserves columns added by other jobs."""
        stored_columns = self._entry(table.name).get("columns", {})
        if type_mismatches := [
            name
            for name, dtype in stored_columns.items()
            if table.columns.get(name, dtype) != dtype
        ]:
            raise ValueError(
                f"{table.name} stores {', '.join(type_mismatches)} with another type"
            )
        return replace(table, columns={**table.columns, **stored_columns})

    def _set(self, table: Table, folders: list[str]) -> None:
        self._dropped += set(self.folders(table)) - set(folders)
        root_prefix = f"{self._namespace.location}/"
        manifest_paths = [
            (
                RELATIVE_PREFIX + folder.removeprefix(root_prefix)
                if folder.startswith(root_prefix)
                else folder
            )
            for folder in folders
        ]
        self._update(
            table.name,
            {
                "format": table.format,
                "columns": dict(table.columns),
                "folders": manifest_paths,
            },
        )

    def _add(self, table: Table, folders: list[str]) -> DataFrame:
        self._set(self._widened(table), self.folders(table) + folders)
        return table.scan(self.spark, folders)

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        return table.write(
            df,
            files.new_folder_path(self.spark, self._namespace.data_folder, table.name),
        )

    def _own_folders(self, table: Table) -> list[str]:
        return [
            folder
            for folder in self.folders(table)
            if folder.startswith(f"{self._namespace.data_folder}/")
        ]

    def _unaffected_folders(
        self, table: Table, filter_affected: Transform, keys_df: DataFrame | None
    ) -> list[str]:
        """Return the table's managed folders with no affected rows. Collects at most one name per folder to the driver."""
        if not (managed_folders := self._own_folders(table)):
            return []
        if keys_df is not None and keys_df.dtypes == [
            (table.bucket_by, table.columns.get(table.bucket_by))
        ]:
            return table.buckets_without(keys_df, managed_folders)
        folder_suffix = F.expr(
            "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2)"
        )
        suffixes_df = (
            filter_affected(
                table.scan(self.spark, managed_folders).withColumn(
                    FOLDER_PARTITION_COLUMN, folder_suffix
                )
            )
            .select(FOLDER_PARTITION_COLUMN)
            .distinct()
        )
        affected_suffixes = {
            unquote(row[FOLDER_PARTITION_COLUMN]) for row in suffixes_df.collect()
        }
        return [
            folder
            for folder in managed_folders
            if "/".join(folder.split("/")[-2:]) not in affected_suffixes
        ]
