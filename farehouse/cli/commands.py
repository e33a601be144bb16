"""CLI command handlers. Each function's name is the command name, and its docstring is the help text."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farehouse.cli.choices import DELIVERY_VIEWS, REPORTS, SCORES, STREAMS
from farehouse.cli.options import WAREHOUSE_OPTIONS
from farehouse.errors import RulesFailed
from farehouse.operators.rules import require_passed
from farehouse.plans import (
    compaction,
    grain,
    header_staging,
    landing,
    quarantine,
    repairs,
    routes,
    serving,
    staging,
    star,
    typed,
)
from farehouse.quality.deliveries import validate_files
from farehouse.quality.star import validate_star, store_failing_facts
from farehouse.queries import QUERIES
from farehouse.sources.csv_files import CsvSource
from farehouse.sources.database import open_database
from farehouse.sources.namespace import Namespace
from farehouse.streaming.continuous import load_continuously
from farehouse.streaming.staging import (
    ensure_feed_folder,
    read_staged_stream,
    start_staging,
)
from farehouse.tables import LOAD_RUNS, STAGED_RIDES, TYPED_RIDES

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


def _open_warehouse(spark: SparkSession, args: Arguments) -> routes.Warehouse:
    return routes.Warehouse.under(
        spark, args.warehouse, args.staging, args.target, args.catalog, args.landing
    )


def _get_staged_and_target(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, Namespace]:
    warehouse = _open_warehouse(spark, args)
    return warehouse.staging.read(STAGED_RIDES), warehouse.target


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


@_register_command("--source", *WAREHOUSE_OPTIONS, "--load-id", "--strict")
def load_typed(spark: SparkSession, args: Arguments) -> None:
    """Land and stage a delivery, then upsert staging into the typed table."""
    routes.load_typed_table(
        args.source, _open_warehouse(spark, args), args.load_id, args.strict
    )


@_register_command("--source", *WAREHOUSE_OPTIONS, "--load-id", "--strict", "--models")
def load_star(spark: SparkSession, args: Arguments) -> None:
    """Land and stage a delivery, then rebuild and test the star schema."""
    require_passed(
        routes.load_star(
            args.source,
            _open_warehouse(spark, args),
            args.load_id,
            args.strict,
            args.models,
        ).tests
    )


@_register_command("--source")
def check_delivery(spark: SparkSession, args: Arguments) -> None:
    """Show the delivered files whose header or records would load incorrectly by column position."""
    failed_df = validate_files(CsvSource(spark, args.source).records()).filter(
        "NOT passed"
    )
    if failed_count := failed_df.count():
        failed_df.show(truncate=False)
        raise RulesFailed(f"{failed_count} delivered files failed their check")


@_register_command("view", "--source", "--output")
def inspect_delivery(spark: SparkSession, args: Arguments) -> None:
    """Show the first rows, the inferred column types or the malformed records of each delivered file."""
    _write_or_show(
        DELIVERY_VIEWS[args.view](CsvSource(spark, args.source).records()), args
    )


@_register_command("--source", *WAREHOUSE_OPTIONS, "--load-id", "--strict")
def ingest(spark: SparkSession, args: Arguments) -> None:
    """Land a delivery and append it to staging."""
    routes.ingest(args.source, _open_warehouse(spark, args), args.load_id, args.strict)


@_register_command(*WAREHOUSE_OPTIONS)
def check_landing(spark: SparkSession, args: Arguments) -> None:
    """Parse every landed header and record to verify that a load can use them as a fallback."""
    log.info(
        "the landed files have %d columns",
        landing.validate_landed(_open_warehouse(spark, args).landing),
    )


@_register_command("--source", *WAREHOUSE_OPTIONS, "--strict", "--refresh")
def stage_raw(spark: SparkSession, args: Arguments) -> None:
    """Append a delivery to staging by column position, without landing or cleaning it."""
    staging.stage_files(
        CsvSource(spark, args.source),
        _open_warehouse(spark, args).staging,
        args.strict,
        args.refresh,
    )


@_register_command("--source", *WAREHOUSE_OPTIONS)
def stage_by_header(spark: SparkSession, args: Arguments) -> None:
    """Stage a delivery with any schema, taking the column names from the file headers."""
    header_staging.stage_by_header(
        CsvSource(spark, args.source), _open_warehouse(spark, args).staging
    )


@_register_command("--source", "--runs", *WAREHOUSE_OPTIONS)
def stage_pending(spark: SparkSession, args: Arguments) -> None:
    """Stage pending runs; a run without files falls back to the last delivered files."""
    runs_df = spark.read.parquet(args.runs)
    staging.stage_pending_runs(
        runs_df, CsvSource(spark, args.source), _open_warehouse(spark, args).staging
    )


@_register_command("--source", *WAREHOUSE_OPTIONS)
def quarantine_records(spark: SparkSession, args: Arguments) -> None:
    """Store a delivery's malformed records with their line numbers, for repair."""
    quarantine.quarantine_malformed_records(
        CsvSource(spark, args.source).records(), _open_warehouse(spark, args).staging
    )


@_register_command(*WAREHOUSE_OPTIONS)
def quarantine_rows(spark: SparkSession, args: Arguments) -> None:
    """Split staging into valid, typed rows and invalid rows with their rejection reasons."""
    quarantine.separate_bad_rows(*_get_staged_and_target(spark, args))


@_register_command(*WAREHOUSE_OPTIONS)
def compact_staging(spark: SparkSession, args: Arguments) -> None:
    """Compact staging by deduplicating its raw rows."""
    compaction.compact_staging(_open_warehouse(spark, args).staging)


@_register_command(*WAREHOUSE_OPTIONS, "--output")
def typed_view(spark: SparkSession, args: Arguments) -> None:
    """Show a typed view of staging. With --catalog, the view is persisted in the staging schema."""
    _write_or_show(
        staging.register_typed_view(_open_warehouse(spark, args).staging), args
    )


@_register_command(*WAREHOUSE_OPTIONS, "--keep-newer", "--strict")
def upsert_typed(spark: SparkSession, args: Arguments) -> None:
    """Upsert the latest version of every staged booking into the typed table."""
    typed.upsert_rides(
        *_get_staged_and_target(spark, args), args.keep_newer, args.strict
    )


@_register_command(*WAREHOUSE_OPTIONS, "--max-loads", "--strict")
def apply_loads(spark: SparkSession, args: Arguments) -> None:
    """Upsert only the staged loads that have not been applied yet."""
    log.info(
        "applied loads: %s",
        typed.apply_loads(
            *_get_staged_and_target(spark, args), args.max_loads, args.strict
        ),
    )


@_register_command(*WAREHOUSE_OPTIONS, "--strict")
def refresh_typed(spark: SparkSession, args: Arguments) -> None:
    """Fully refresh the typed table from staging."""
    typed.refresh_rides(*_get_staged_and_target(spark, args), args.strict)


@_register_command(*WAREHOUSE_OPTIONS, "--first-day", "--last-day", "--strict")
def backfill_typed(spark: SparkSession, args: Arguments) -> None:
    """Backfill a date range of the typed table from staging."""
    typed.backfill_rides(
        *_get_staged_and_target(spark, args), args.first_day, args.last_day, args.strict
    )


@_register_command(*WAREHOUSE_OPTIONS)
def build_history(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the history table, which holds every version of each booking."""
    typed.build_history(*_get_staged_and_target(spark, args))


@_register_command(*WAREHOUSE_OPTIONS, "--database", "--module", "--table")
def deliver(spark: SparkSession, args: Arguments) -> None:
    """Upsert the latest version of every staged booking into a database table."""
    staged_df, target = _get_staged_and_target(spark, args)
    delivered_count = serving.deliver_staged(
        staged_df, open_database(args.module, args.database), target, args.table
    )
    log.info("delivered %d bookings", delivered_count)


@_register_command(*WAREHOUSE_OPTIONS, "--models")
def build_star(spark: SparkSession, args: Arguments) -> None:
    """Rebuild some or all star schema tables from staging."""
    star.build_star(*_get_staged_and_target(spark, args), args.models)


@_register_command(*WAREHOUSE_OPTIONS)
def publish_star(spark: SparkSession, args: Arguments) -> None:
    """Build the star schema and publish it only if its data tests pass (write-audit-publish)."""
    result_df = star.publish_star(*_get_staged_and_target(spark, args))
    result_df.show()
    if not result_df.first().published:
        raise RulesFailed("the new star failed its data tests and was not published")


@_register_command(*WAREHOUSE_OPTIONS)
def extend_drivers(spark: SparkSession, args: Arguments) -> None:
    """Add new (rating, vehicle type) pairs to the driver dimension, preserving existing ids."""
    star.extend_driver_dimension(*_get_staged_and_target(spark, args))


@_register_command(*WAREHOUSE_OPTIONS)
def merge_facts(spark: SparkSession, args: Arguments) -> None:
    """Replace only the fact rows of staged bookings."""
    star.merge_facts(*_get_staged_and_target(spark, args))


@_register_command(*WAREHOUSE_OPTIONS)
def test_star(spark: SparkSession, args: Arguments) -> None:
    """Run the star schema's data tests."""
    require_passed(validate_star(_open_warehouse(spark, args).target).collect())


@_register_command(*WAREHOUSE_OPTIONS)
def audit_facts(spark: SparkSession, args: Arguments) -> None:
    """Store the fact rows that fail a data test."""
    store_failing_facts(_open_warehouse(spark, args).target)


@_register_command(*WAREHOUSE_OPTIONS)
def build_grain_star(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the booking-grain star schema, with one fact row per booking."""
    grain.build_grain_star(*_get_staged_and_target(spark, args))


@_register_command(*WAREHOUSE_OPTIONS)
def build_customer_profiles(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the customer profile table: one row per customer, with the latest rating."""
    grain.build_customer_profiles(*_get_staged_and_target(spark, args))


@_register_command(*WAREHOUSE_OPTIONS)
def replay_quarantine(spark: SparkSession, args: Arguments) -> None:
    """Upsert the quarantined rows that have been repaired, leaving only invalid rows in quarantine."""
    repairs.replay_quarantine(_open_warehouse(spark, args).target)


@_register_command("load", *WAREHOUSE_OPTIONS, "--backup")
def withdraw_load(spark: SparkSession, args: Arguments) -> None:
    """Remove a bad load from staging and roll back its changes to the typed table."""
    warehouse = _open_warehouse(spark, args)
    backup_df = TYPED_RIDES.scan(spark, args.backup)
    repairs.roll_back_load(
        args.load, warehouse.staging, warehouse.target, backup_df
    ).groupBy("outcome").count().show()


@_register_command("--source", *WAREHOUSE_OPTIONS, "--files-per-batch")
def load_continuous(spark: SparkSession, args: Arguments) -> None:
    """Stage and upsert the files that have arrived since the last run, then rebuild the star schema."""
    load_continuously(args.source, _open_warehouse(spark, args), args.files_per_batch)


@_register_command("--source", *WAREHOUSE_OPTIONS, "--every", "--files-per-batch")
def stream_staging(spark: SparkSession, args: Arguments) -> None:
    """Watch a delivery directory and append each new file to staging once."""
    namespace = _open_warehouse(spark, args).staging
    start_staging(
        CsvSource(spark, args.source), namespace, args.every, args.files_per_batch
    ).awaitTermination()


@_register_command(
    "job", "--staged", *WAREHOUSE_OPTIONS, "--every", "--files-per-batch"
)
def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table of the target current from the rows that stream-staging brings."""
    warehouse = _open_warehouse(spark, args)
    staged_df = read_staged_stream(
        spark,
        args.staged or ensure_feed_folder(warehouse.staging),
        args.files_per_batch,
    )
    STREAMS[args.job](staged_df, warehouse.target, args.every).awaitTermination()


@_register_command("report", *WAREHOUSE_OPTIONS, "--output")
def report(spark: SparkSession, args: Arguments) -> None:
    """Run a check or a report on the warehouse."""
    warehouse = _open_warehouse(spark, args)
    build_report, *tables = REPORTS[args.report]
    namespaces = (
        warehouse.staging if table in (STAGED_RIDES, LOAD_RUNS) else warehouse.target
        for table in tables
    )
    _write_or_show(
        build_report(
            *(namespace.read(table) for namespace, table in zip(namespaces, tables))
        ),
        args,
    )


@_register_command("score", *WAREHOUSE_OPTIONS, "--cutoff", "--output")
def predict(spark: SparkSession, args: Arguments) -> None:
    """Train a model on the typed table's bookings before the cutoff date and score the rest."""
    _write_or_show(
        SCORES[args.score](
            _open_warehouse(spark, args).target.read(TYPED_RIDES), args.cutoff
        ),
        args,
    )


@_register_command(*WAREHOUSE_OPTIONS)
def unused_folders(spark: SparkSession, args: Arguments) -> None:
    """List the data directories that are no longer referenced by any table."""
    warehouse = _open_warehouse(spark, args)
    for namespace in (warehouse.landing, warehouse.staging, warehouse.target):
        for folder in namespace.unused_folders():
            print(folder)


@_register_command("name", "--snapshot", "--output")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a job, check, report or model on a snapshot, without changing it."""
    _write_or_show(QUERIES[args.name](spark, args.snapshot), args)
