"""Start streaming queries with checkpoint, trigger and state store settings."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adstrata.session import session_settings
from adstrata.sources.parquet import TIMESTAMP_MICROS_CONF

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_BASE_CONF = {
    # Windows must close even when no new events arrive.
    f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": "true",
    # Merge sessions before the shuffle to avoid skew from hot user keys.
    f"{_STREAMING_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true",
}
_ROCKSDB_STATE_CONF = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup per write, a third of a large batch's runtime.
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_UNLOAD_STATE_CONF = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.unloadOnCommit": "true",
    # Loading a state store from a snapshot is much faster than replaying its changelog.
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}

# Session config for checkpoints on a mounted file system, where renames are already atomic
# and Spark's default checkpoint file manager would spawn a process for each one.
MOUNTED_CHECKPOINT_CONF = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for a streaming job.

    Attributes:
        checkpoint: Shared folder for source offsets, the watermark and open window state.
        drain: Process the currently available data and stop, instead of running indefinitely.
        interval: Trigger interval. Longer ones write fewer files; None runs batches back to back.
        state_partitions: Number of state store partitions. Fixed on the first run, so size it
            for peak load. Defaults to ``spark.sql.shuffle.partitions``.
        state_on_disk: Store state in RocksDB, allowing it to exceed executor memory.
        unload_state: Unload each state store when its task ends. Open stores hold off-heap
            memory, so use this for large batches with many more partitions than cores.
    """

    checkpoint: str
    drain: bool = False
    interval: str | None = None
    state_partitions: int | None = None
    state_on_disk: bool = True
    unload_state: bool = False


def start_query(
    spark: SparkSession, writer: DataStreamWriter, options: RunOptions
) -> StreamingQuery:
    """Start a query with its own copy of the settings, leaving the session config unchanged."""
    writer = writer.option("checkpointLocation", options.checkpoint)
    if options.drain:
        writer = writer.trigger(availableNow=True)
    elif options.interval:
        writer = writer.trigger(processingTime=options.interval)

    settings = _BASE_CONF | TIMESTAMP_MICROS_CONF
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    if options.state_on_disk:
        settings |= _ROCKSDB_STATE_CONF
    if options.unload_state:
        settings |= _UNLOAD_STATE_CONF
    with _query_start_lock, session_settings(spark, settings):
        return writer.start()


def process_available_data(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call."""
    # The first call can return early if a source poll started before the latest data arrived.
    for _ in range(2):
        query.processAllAvailable()
