"""Streaming sinks. Every sink is idempotent because Spark replays a batch after a failure."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from adstrata.schemas import BATCH_COLUMN
from adstrata.session import session_settings
from adstrata.sources import files
from adstrata.sources.checkpoints import Checkpoint, CheckpointMismatch
from adstrata.sources.parquet import has_output, replace_partitions, write_and_count
from adstrata.sources.upserts import UpsertTable
from adstrata.streaming.runner import RunOptions, start_query

log = logging.getLogger(__name__)

BatchAction = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class BatchReport:
    """Write metrics for one micro-batch and output path."""

    batch_id: int
    path: str
    rows: int
    seconds: float


def append_to_folder(
    rows: DataFrame, path: str, options: RunOptions, partition_by: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet file sink, whose commit log provides exactly-once output."""
    prepare_output_folders(Checkpoint(rows.sparkSession, options.checkpoint), path)
    writer = rows.writeStream.format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return start_query(rows.sparkSession, writer, options)


def start_foreach_batch(
    rows: DataFrame,
    action: BatchAction,
    options: RunOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls an idempotent ``action`` with each micro-batch and its ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streaming disables AQE; re-enable it since the action is a regular batch job.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            action(batch_df, batch_id)

    writer = rows.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_query(rows.sparkSession, writer, options)


def start_upsert_stream(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    options: RunOptions,
    compact_every: int = 24,
) -> StreamingQuery:
    """Upsert the aggregate rows updated by each micro-batch into an ``UpsertTable``.

    Every ``compact_every`` batches, the table's accumulated changes are compacted if needed.
    """
    table = UpsertTable.create(path, rows, keys)
    prepare_output_folders(
        Checkpoint(rows.sparkSession, options.checkpoint), table.changes_path
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df, batch_id)
        if (batch_id + 1) % compact_every == 0:
            table.fold()

    return start_foreach_batch(rows, upsert_batch, options, "update")


def reusing_batch(action: BatchAction) -> BatchAction:
    """Wrap ``action`` to cache its micro-batch, avoiding recomputation on repeated reads."""

    def run_with_cache(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            action(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return run_with_cache


def write_batch(rows: DataFrame, path: str, batch_id: int) -> BatchReport:
    """Write rows to the partition for ``batch_id``.

    A replayed batch overwrites its own partition, and an empty batch writes nothing.
    """
    start_time = time.monotonic()
    row_count = write_and_count(
        rows.withColumn(BATCH_COLUMN, lit(batch_id).cast("bigint")),
        lambda batch_df: replace_partitions(batch_df, path, BATCH_COLUMN),
    )
    report = BatchReport(batch_id, path, row_count, time.monotonic() - start_time)
    log.info(
        "batch %d wrote %d rows to %s in %.2f s",
        batch_id,
        row_count,
        path,
        report.seconds,
    )
    return report


def read_batches(
    spark: SparkSession, path: str, batches: range, schema: str
) -> DataFrame:
    """Read the given batches written by :func:`write_batch`, listing files only in their partitions."""
    existing = set(files.list_names(spark, path))
    partitions = (f"{BATCH_COLUMN}={batch_id}" for batch_id in batches)
    return spark.read.schema(schema).parquet(
        *(files.child(path, p) for p in partitions if p in existing)
    )


def prepare_output_folders(checkpoint: Checkpoint, *paths: str) -> None:
    """Create the output directories for a job that tracks its output by batch ID.

    A new checkpoint restarts batch IDs at 0, which would silently skip new batches or overwrite
    old ones in a directory with existing output. Raises ``CheckpointMismatch`` in that case.
    """
    spark = checkpoint.spark
    is_new = checkpoint.last_planned_batch() is None
    for path in paths:
        if is_new and has_output(spark, path):
            raise CheckpointMismatch(
                f"{path} holds output that the new checkpoint {checkpoint.path} doesn't know"
            )
        files.make_folder(spark, path)
