"""Warehouse maintenance: quarantine replay, load rollback and cleanup of superseded data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.sql import literal
from farehouse.plans import landing, repairs, star, typed
from farehouse.queries.snapshot import (
    DECLARED,
    delivered_files,
    read_table,
    scratch_warehouse,
    workspace,
)
from farehouse.queries.star import STORED_STAR
from farehouse.rides import RIDE_COLUMNS
from farehouse.sources.scratch import create_local_df
from farehouse.tables import (
    LANDED_RIDES,
    NUMBERED_BAD_ROWS,
    REPLAYED_RIDES,
    STAGED_RIDES,
)

STORAGE_REPORT = {
    "dataset": "string",
    "live_rows": "bigint",
    "held_rows": "bigint",
    "freed_rows": "bigint",
}


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay repaired rows and return the typed table, plus the invalid columns of rows still in quarantine."""
    target = workspace(spark, data_dir, "stored_rides", "stored_quarantine")
    repairs.replay_quarantine(target)
    outcome = "IF(quarantine_id IS NULL, 'stored', 'replayed') AS outcome"
    rides = target.read(REPLAYED_RIDES).selectExpr(
        *RIDE_COLUMNS, outcome, "quarantine_id"
    )
    invalid_columns = "split(concat_ws(',', unreadable_columns, long_columns), ',')"
    ordered_columns = f"array_join(array_intersect(array({', '.join(map(literal, RIDE_COLUMNS))}), {invalid_columns}), ',')"
    quarantined = target.read(NUMBERED_BAD_ROWS)
    quarantined = quarantined.selectExpr(
        "'quarantined' AS outcome", "quarantine_id", f"{ordered_columns} AS bad_columns"
    )
    return rides.unionByName(quarantined, allowMissingColumns=True)


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rides, roll back the second-to-last load, and return the rides with each booking's outcome."""
    warehouse = scratch_warehouse(spark, data_dir, "stored_rides")
    staged = warehouse.staging.read(STAGED_RIDES)
    upserted = typed.upsert_rides(staged, warehouse.target)
    latest_loads = (
        staged.select("load_id").distinct().orderBy(F.desc("load_id")).head(2)
    )
    if len(latest_loads) < 2:
        return upserted.withColumn("outcome", F.lit("unchanged"))
    backup = read_table(spark, data_dir, "stored_rides")
    return repairs.roll_back_load(
        latest_loads[1].load_id, warehouse.staging, warehouse.target, backup
    )


def replaced_data_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live, retained and purged row counts after rebuilding the star schema and landing each load in order."""
    namespace = workspace(spark, data_dir)
    source = delivered_files(spark, data_dir)
    datasets = {DECLARED[name].name: DECLARED[name] for name in STORED_STAR} | {
        "landing": LANDED_RIDES
    }
    with namespace.change() as change:
        change.create(LANDED_RIDES)
        for name in STORED_STAR:
            change.replace(DECLARED[name], read_table(spark, data_dir, name))
    with namespace.freeing_replaced():
        star.build_star(read_table(spark, data_dir, "ride_staging"), namespace)
        for (load_id,) in (
            source.listing().select("load_id").distinct().orderBy("load_id").collect()
        ):
            landing.land_source(f"{source.path}/load_id={load_id}", namespace)
        counts_before = {
            name: namespace.stored_rows(table).count()
            for name, table in datasets.items()
        }
    counts_after = {
        name: namespace.stored_rows(table).count() for name, table in datasets.items()
    }
    live_counts = {
        name: namespace.read(table).count() for name, table in datasets.items()
    }
    report = [
        (
            name,
            live_counts[name],
            counts_after[name],
            counts_before[name] - counts_after[name],
        )
        for name in datasets
    ]
    return create_local_df(spark, report, STORAGE_REPORT)
