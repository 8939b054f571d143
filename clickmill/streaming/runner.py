"""Helpers for writing streams to tables and running them indefinitely or over available data."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickmill.scratch import cached
from clickmill.session import configured, is_local, get_shuffle_partition_count
from clickmill.sinks.folder import CommitId, ParquetFolder
from clickmill.storage import Storage, base_name, join, escape_glob
from clickmill.streaming.progress import ProgressLogListener, log_progress

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Keep state on executor disks rather than on the heap, and upload only each batch's changelog.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, the default checkpoint manager spawns several shell commands for every file.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# AQE is disabled for stateful streams, but their batch writes rely on it to split skewed keys.
_ENABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "true"}


def to_interval_string(millis: int) -> str:
    """Format milliseconds as a Spark interval string."""
    return f"{millis} milliseconds"


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, CommitId], None],
) -> DataStreamWriter:
    """Pass the new or updated rows of each micro-batch to ``write_batch``.

    A replayed batch gets the same ``CommitId``. A new checkpoint gets a new writer ID, so its
    batch IDs, which restart at 0, are not mistaken for replays.
    """
    storage = Storage(stream.sparkSession, checkpoint)
    offset_files = storage.glob(join(escape_glob(checkpoint), "offsets", "[0-9]*"))
    last_attempted_id = max((int(base_name(path)) for path in offset_files), default=-1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_attempted_id
        is_replay, last_attempted_id = batch_id <= last_attempted_id, batch_id
        query_id = storage.read_json(join(checkpoint, "metadata"))["id"]
        with configured(batch_df.sparkSession, _ENABLE_AQE_CONF), ExitStack() as stack:
            if is_replay:
                # Sinks skip batches they already committed, but Spark only commits state when
                # the batch is computed, so force evaluation.
                stack.enter_context(cached(batch_df)).count()
            write_batch(batch_df, CommitId(f"stream-{query_id}", batch_id))

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch)


def append_batches(
    stream: DataFrame, checkpoint: str, table: ParquetFolder
) -> DataStreamWriter:
    """Append each finalized row of a stream to a table exactly once."""
    return for_each_batch(stream, checkpoint, table.append).outputMode("append")


def start(
    spark: SparkSession,
    job: DataStreamWriter,
    interval_ms: int = 0,
    idle_batches: bool = True,
) -> StreamingQuery:
    """Start a job that triggers one micro-batch per interval until it is stopped.

    With ``idle_batches``, timeouts fire and windows close even when no data arrives.
    """
    return _start_query(
        spark, job.trigger(processingTime=to_interval_string(interval_ms)), idle_batches
    )


def run_until_stopped(
    spark: SparkSession, job: DataStreamWriter, interval_ms: int
) -> None:
    """Run a job and block until it terminates, logging dropped record counts for each batch."""
    listener = ProgressLogListener()
    spark.streams.addListener(listener)
    try:
        query = start(spark, job, interval_ms)
        try:
            query.awaitTermination()
        finally:
            query.stop()
    finally:
        spark.streams.removeListener(listener)


def run_available_now(
    spark: SparkSession, job: DataStreamWriter, idle_batches: bool = False
) -> StreamingQuery:
    """Process all currently available data and return the finished query.

    Leave ``idle_batches`` off for a job with processing-time timeouts, or it never terminates.
    """
    query = _start_query(spark, job.trigger(availableNow=True), idle_batches)
    try:
        query.awaitTermination()
    finally:
        finish(query)
    return query


def finish(query: StreamingQuery) -> None:
    """Stop a short-lived query and log dropped record counts for its recent batches."""
    query.stop()
    for progress in query.recentProgress:
        log_progress(progress)


def _start_query(
    spark: SparkSession, job: DataStreamWriter, idle_batches: bool
) -> StreamingQuery:
    """Start a query with temporary config overrides.

    A query copies the session config at startup, so the overrides apply only to this query.
    """
    conf = {
        "spark.sql.shuffle.partitions": str(get_shuffle_partition_count(spark)),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(idle_batches).lower(),
        # Merge session windows before the shuffle, as other aggregations do by default.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # All of a job's watermarks use the same broker clock, so take the max to keep an idle
        # branch from stalling the others.
        "spark.sql.streaming.multipleWatermarkPolicy": "max",
    }
    defaults = LOCAL_DEFAULTS if is_local(spark) else CLUSTER_DEFAULTS
    unset_defaults = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    with configured(spark, conf | unset_defaults):
        return job.start()
