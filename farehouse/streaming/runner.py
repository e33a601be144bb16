"""Helpers for running streaming queries with exactly-once semantics across failures and restarts."""

import json
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farehouse.errors import JobError
from farehouse.functions.sql import fingerprint, quote
from farehouse.sources import files
from farehouse.sources.namespace import Change, Namespace
from farehouse.sources.scratch import scratch_scope

STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def with_trigger(
    writer: DataStreamWriter, trigger_interval: str | None
) -> DataStreamWriter:
    """Set a processing-time trigger such as ``"5 minutes"``, or an available-now trigger if no interval is given."""
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the first batch that contains it.

    There is no watermark, so late data is never dropped. The state stores a 32-byte fingerprint per combination.
    Tasks drop recently seen duplicates before the shuffle, which would otherwise send them all to one partition.
    """

    def drop_recent_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_fingerprints = pa.array([], pa.binary())
        for batch in batches:
            fingerprints = batch["fingerprint"].unique()
            yield batch.take(
                pc.index_in(
                    fingerprints.filter(
                        pc.invert(pc.is_in(fingerprints, previous_fingerprints))
                    ),
                    batch["fingerprint"],
                )
            )
            previous_fingerprints = fingerprints

    fingerprinted_df = stream_df.selectExpr(
        *map(quote, columns), f"{fingerprint(columns)} AS fingerprint"
    )
    return (
        fingerprinted_df.mapInArrow(drop_recent_duplicates, fingerprinted_df.schema)
        .dropDuplicates(["fingerprint"])
        .drop("fingerprint")
    )


def start_foreach_batch(
    stream_df: DataFrame,
    target: Namespace,
    job_name: str,
    process_batch: Callable[[Change, DataFrame], object],
    trigger_interval: str | None,
    after_batch: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, along with a transaction on ``target``.

    The batch ID is committed in that transaction, so a batch that Spark replays after a restart is not applied
    twice. The checkpoint is stored inside the namespace, under the job name, to keep it in sync with the tables.
    A batch's scratch folders are deleted when it commits. The folders it replaces, if this query wrote them, are
    deleted one batch later to give readers time to finish.
    Unless the session configures a state store provider, RocksDB is used so that state can exceed the heap size.
    """
    checkpoint_path = f"{target.location}/_checkpoints/{job_name}"
    previous_change = target.draft()

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal previous_change
        query_id = json.loads(
            files.read_text(target.spark, f"{checkpoint_path}/metadata")
        )["id"]
        with scratch_scope(target.spark), target.change() as change:
            progress = change.progress(job_name) or {"stream": query_id, "batch": -1}
            if progress["stream"] != query_id:
                raise JobError(
                    f"{job_name} wrote its tables under another checkpoint, so its batches cannot be matched"
                )
            if batch_id > progress["batch"]:
                process_batch(change, batch_df)
                change.record_progress(
                    job_name, {"stream": query_id, "batch": batch_id}
                )
            else:
                # Consume the replayed batch anyway: Spark only saves a batch's state when its rows are read.
                batch_df.write.mode("append").format("noop").save()
        previous_change.free_replaced()
        previous_change = change
        after_batch()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    writer = with_trigger(writer, trigger_interval).option(
        "checkpointLocation", checkpoint_path
    )
    conf = stream_df.sparkSession.conf
    if conf.get(STATE_STORE_PROVIDER_CONF, None):
        return writer.start()
    # A query copies the session config on start, so the provider can be unset right afterwards.
    conf.set(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE_PROVIDER_CONF)
