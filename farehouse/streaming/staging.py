"""Streaming ingestion of CSV files into the same staging table that the batch jobs write and read.

The stream only lists new files; each micro-batch is read by the batch reader, which splits large files.
A batch is published atomically as a numbered folder in the namespace's feed, which downstream queries can consume,
and is then attached to the staging table without being copied.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from farehouse.functions.sql import to_ddl
from farehouse.operators.casting import nullify_missing
from farehouse.plans.staging import with_load_id
from farehouse.rides import MISSING_TOKENS, RIDE_COLUMNS
from farehouse.sources import files
from farehouse.sources.csv_files import IS_REJECTED, CsvSource
from farehouse.sources.namespace import Change, Namespace
from farehouse.sources.table import Table, list_partition_folders
from farehouse.streaming.runner import start_foreach_batch
from farehouse.tables import REFUSED_RECORDS, STAGED_FROM_FILES

JOB_NAME = "staging"
FEED = Table(
    "feed",
    {**STAGED_FROM_FILES.columns, **REFUSED_RECORDS.columns},
    cluster_by=f"IF({IS_REJECTED}, '{REFUSED_RECORDS.name}', '{STAGED_FROM_FILES.name}')",
)
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Cap the batch size so that a failure reprocesses one batch rather than the whole backlog.
MAX_BYTES_PER_TRIGGER = 512 * 1024**3


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default the file source skips files with a timestamp a week older than the newest, even if they just arrived.
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to an exact-match glob, since the file source treats a plain path as a folder."""
    if not files.is_file(spark, path):
        return path
    folder, _, name = files.qualify_path(spark, path).rpartition("/")
    return folder + "/{" + re.sub(r"([\\{},*?\[\]])", r"\\\1", name) + "}"


def ensure_feed_folder(staging: Namespace) -> str:
    """Return the folder where ``start_staging`` publishes batches for ``read_staged_stream``, creating it if needed."""
    return files.make_folder(staging.spark, f"{staging.location}/{FEED.name}")


def start_staging(
    source: CsvSource,
    staging: Namespace,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
    clean: bool = False,
    after_batch: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Watch a delivery folder and append each new file to ``staged_rides`` exactly once, mapping columns by position.

    Malformed records go to ``refused_records`` in the same commit. Files outside a load folder get the next available
    load ID, one per batch. ``clean`` converts all missing-value tokens to null, as the landing step does.
    """
    spark = staging.spark
    feed_folder = ensure_feed_folder(staging)
    staging.create(STAGED_FROM_FILES, REFUSED_RECORDS)

    def stage_batch(change: Change, batch_df: DataFrame) -> None:
        batch_folder = f"{feed_folder}/{(change.progress(JOB_NAME) or {'batch': -1})['batch'] + 1:012d}"
        paths = [path for (path,) in batch_df.collect()]
        # If an interrupted batch already published its folder, only attach it: downstream queries may have read it.
        if paths and not files.exists(spark, batch_folder):
            batch_source = CsvSource(spark, source.path, only=paths)
            records_df = with_load_id(
                batch_source.by_position(RIDE_COLUMNS),
                batch_source,
                change.read(STAGED_FROM_FILES),
            )
            temp_folder = files.new_folder_path(spark, staging.data_folder, FEED.name)
            FEED.write(
                (
                    nullify_missing(records_df, RIDE_COLUMNS, MISSING_TOKENS)
                    if clean
                    else records_df
                ),
                temp_folder,
            )
            files.publish_folder(spark, temp_folder, batch_folder)
        for partition_folder in list_partition_folders(spark, batch_folder):
            change.attach(
                (
                    REFUSED_RECORDS
                    if partition_folder.endswith(REFUSED_RECORDS.name)
                    else STAGED_FROM_FILES
                ),
                partition_folder,
            )

    files_df = _stream_reader(spark, files_per_batch).load(
        _to_stream_path(spark, source.path), "binaryFile", BINARY_FILE_SCHEMA
    )
    return start_foreach_batch(
        files_df.select("path"),
        staging,
        JOB_NAME,
        stage_batch,
        trigger_interval,
        after_batch,
    )


def read_staged_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the non-rejected rows from a feed folder (see ``ensure_feed_folder``) or any Parquet path of staged rows."""
    reader = _stream_reader(spark, files_per_batch).schema(to_ddl(FEED.columns))
    staged_df = reader.parquet(
        _to_stream_path(spark, files.require_path(path, "staging table"))
    )
    return staged_df.filter(f"NOT {IS_REJECTED}").select(*STAGED_FROM_FILES.columns)
