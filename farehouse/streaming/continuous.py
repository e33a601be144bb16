"""Continuous load: stage incoming files, upsert them into the typed table, and rebuild the star schema."""

from farehouse.plans.routes import Warehouse
from farehouse.plans.star import build_star
from farehouse.sources.csv_files import CsvSource
from farehouse.sources.namespace import Change
from farehouse.sources.scratch import scratch_scope
from farehouse.streaming.staging import start_staging
from farehouse.streaming.tables import STREAMED_RIDES, upsert_batch
from farehouse.tables import BAD_STREAM_ROWS, STAGED_RIDES

JOB_NAME = "continuous_load"


def upsert_new_rows(warehouse: Warehouse) -> Change:
    """Upsert unprocessed staging folders into the typed table, regardless of which job staged them.

    Folders are marked as processed in the same commit as the upsert, so a failure after staging loses no data.
    Rows moved to new folders by a compaction or a withdrawal are reprocessed, which is idempotent.
    """
    staging = warehouse.staging
    staged_folders = {
        folder.removeprefix(staging.location): folder
        for folder in staging.folders(STAGED_RIDES)
    }
    with scratch_scope(staging.spark), warehouse.target.change() as change:
        processed_paths = set(change.progress(JOB_NAME) or ())
        if new_folders := [
            folder
            for relative_path, folder in staged_folders.items()
            if relative_path not in processed_paths
        ]:
            upsert_batch(
                change,
                STAGED_RIDES.scan(staging.spark, new_folders),
                may_repeat=not processed_paths <= staged_folders.keys(),
            )
            change.record_progress(JOB_NAME, sorted(staged_folders))
    return change


def load_continuously(
    source_path: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> None:
    """Stage and upsert the files that arrived since the last call in micro-batches, then rebuild the star schema.

    Missing-value tokens are converted to null. Rerun whenever new files may have arrived, and after any interruption.
    Rows staged between calls are upserted with the first batch, which saves a rewrite of the typed
    table, or on their own if there are no new files.
    """
    source = CsvSource(warehouse.staging.spark, source_path)
    warehouse.target.create(STREAMED_RIDES, BAD_STREAM_ROWS)
    previous_change = warehouse.target.draft()

    def upsert_and_clean_up() -> None:
        nonlocal previous_change
        latest_change = upsert_new_rows(warehouse)
        previous_change.free_replaced()
        previous_change = latest_change

    query = start_staging(
        source,
        warehouse.staging,
        None,
        files_per_batch,
        clean=True,
        after_batch=upsert_and_clean_up,
    )
    query.awaitTermination()
    upsert_new_rows(warehouse)
    with scratch_scope(source.spark):
        build_star(warehouse.staging.read(STAGED_RIDES), warehouse.target)
