"""The staging table: every ingested row, stored as strings and tagged with its load id."""

from bisect import bisect_right
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.errors import SourceUnavailable
from farehouse.functions.sql import quote
from farehouse.operators.casting import cast_or_null_columns, unreadable_count
from farehouse.operators.joins import lookup_join
from farehouse.parallel import run_concurrently
from farehouse.plans.quarantine import require_empty
from farehouse.rides import CAST_TYPES, RIDE_COLUMNS
from farehouse.sources import catalog
from farehouse.sources.csv_files import IS_REJECTED, CsvSource
from farehouse.sources.namespace import Namespace
from farehouse.sources.scratch import create_local_df
from farehouse.tables import LOAD_RUNS, REFUSED_RECORDS, RUN_LOG, STAGED_RIDES


def next_load_id(staged_df: DataFrame) -> int:
    """Return the highest load id in a staging table plus one, or 1 if there is none."""
    return staged_df.selectExpr("coalesce(max(load_id), 0) + 1").first()[0]


def with_load_id(
    records_df: DataFrame, source: CsvSource, staged_df: DataFrame
) -> DataFrame:
    """Assign records from files outside a load directory a load id higher than any in staging or the source."""
    if not source.summary.without_load:
        return records_df
    new_load_id = max(next_load_id(staged_df), source.summary.last_load + 1)
    return records_df.withColumn("load_id", F.coalesce("load_id", F.lit(new_load_id)))


def stage_files(
    source: CsvSource, staging: Namespace, strict: bool = False, refresh: bool = False
) -> None:
    """Append the source records to staging, mapping columns by position. Nothing is cleaned or deduplicated.

    Malformed records go to ``refused_records``; ``strict`` fails on them instead. ``refresh`` truncates the staged
    rows and rejected records in the same transaction, and raises ``SourceUnavailable`` if the source has no files.
    """
    if refresh and not source.summary.files:
        raise SourceUnavailable(f"{source.path} holds no files")
    with staging.change() as change:
        change.create(STAGED_RIDES)
        records_df = with_load_id(
            source.by_position(RIDE_COLUMNS), source, change.read(STAGED_RIDES)
        )
        if refresh:
            change.truncate(STAGED_RIDES)
            change.truncate(REFUSED_RECORDS)
        rejected_df, _ = change.append_split(
            records_df, IS_REJECTED, REFUSED_RECORDS, STAGED_RIDES
        )
        if strict:
            require_empty(rejected_df, "malformed records")


def stage_rows(
    rides_df: DataFrame,
    staging: Namespace,
    load_id: int | None = None,
    refused: DataFrame | None = None,
) -> int:
    """Append raw rows as one load, record it in ``load_runs`` and return its id, by default the next available.

    Rejected records passed in ``refused`` are stored under the same load id. If ``load_id`` is already staged,
    nothing is appended, so retries are idempotent.
    """
    with staging.change() as change:
        change.create(STAGED_RIDES)
        change.create(LOAD_RUNS)
        # Check both: empty loads appear only in the log, and loads staged by other jobs only in the table.
        logged_df = change.read(LOAD_RUNS).filter("is_staged")
        load_ids_df = logged_df.select("load_id").union(
            change.read(STAGED_RIDES).select("load_id")
        )
        if load_id is None:
            load_id = next_load_id(load_ids_df)
        elif not load_ids_df.filter(F.col("load_id") == load_id).isEmpty():
            return load_id
        run_df = create_local_df(
            staging.spark,
            [(load_id, datetime.now(UTC).replace(tzinfo=None), True)],
            LOAD_RUNS.columns,
        )
        append_actions = (
            partial(change.append, table, df.withColumn("load_id", F.lit(load_id)))
            for table, df in (
                (STAGED_RIDES, rides_df),
                (REFUSED_RECORDS, refused),
                (LOAD_RUNS, run_df),
            )
            if df is not None
        )
        run_concurrently(staging.spark, *append_actions)
    return load_id


def stage_pending_runs(
    runs_df: DataFrame, source: CsvSource, staging: Namespace
) -> None:
    """Stage each run that is neither ``is_staged`` nor in ``run_log``, and log what it loaded.

    A run loads its own files (``fetched``), falls back on the most recent earlier load with files (``fallback``),
    or loads nothing (``no_input``). Files are read once, even if several runs fall back on them. The run log has
    one row per run and is committed together with the staged rows.
    """
    spark = staging.spark
    with staging.change() as change:
        change.create(STAGED_RIDES)
        change.create(RUN_LOG)
        pending_df = runs_df.filter("NOT is_staged").join(
            change.read(RUN_LOG), "load_id", "left_anti"
        )
        pending_ids = sorted(run.load_id for run in pending_df.collect())
        if not pending_ids:
            return
        files_df = source.listing().filter("load_id IS NOT NULL")
        file_counts = dict(
            files_df.groupBy("load_id").agg(F.count_distinct("file_name")).collect()
        )
        source_ids = sorted(file_counts)
        source_id_by_run = {
            run_id: source_ids[i - 1]
            for run_id in pending_ids
            if (i := bisect_right(source_ids, run_id))
        }

        total_rows = change.read(STAGED_RIDES).count()
        records_df = source.by_position(RIDE_COLUMNS).withColumnRenamed(
            "load_id", "used_load_id"
        )
        filtered_df = records_df.filter(
            F.col("used_load_id").isin(list(source_id_by_run.values()))
        )
        mapping_df = create_local_df(
            spark,
            source_id_by_run.items(),
            {"load_id": "bigint", "used_load_id": "bigint"},
        )
        run_records_df = lookup_join(filtered_df, mapping_df, ["used_load_id"], "inner")
        _, appended_df = change.append_split(
            run_records_df, IS_REJECTED, REFUSED_RECORDS, STAGED_RIDES
        )

        row_counts = dict(appended_df.groupBy("load_id").count().collect())
        entries = []
        for run_id in pending_ids:
            source_id = source_id_by_run.get(run_id)
            outcome = (
                "no_input"
                if source_id is None
                else "fetched" if source_id == run_id else "fallback"
            )
            total_rows += row_counts.get(run_id, 0)
            entries.append(
                (
                    run_id,
                    outcome,
                    source_id,
                    file_counts.get(source_id, 0),
                    row_counts.get(run_id, 0),
                    total_rows,
                )
            )
        change.append(RUN_LOG, create_local_df(spark, entries, RUN_LOG.columns))


def register_typed_view(
    staging: Namespace, name: str = "staged_rides_typed"
) -> DataFrame:
    """Register a typed view of staging in which failed casts become null and are counted in ``unreadable_values``.

    If the namespace has a catalog schema, the view is persisted there and reflects later loads. Otherwise it is a
    temporary view of the current table snapshot.
    """
    select_exprs = [
        *cast_or_null_columns(STAGED_RIDES.columns, CAST_TYPES),
        f"{unreadable_count(CAST_TYPES)} AS unreadable_values",
    ]
    if staging.schema is None:
        staging.read(STAGED_RIDES).selectExpr(*select_exprs).createOrReplaceTempView(
            quote(name)
        )
        return staging.spark.table(quote(name))
    schema = quote(staging.schema)
    query = f"SELECT {', '.join(select_exprs)} FROM {schema}.{quote(STAGED_RIDES.name)}"
    catalog.replace_view(staging.spark, staging.schema, name, query)
    return staging.spark.table(f"{schema}.{quote(name)}")
