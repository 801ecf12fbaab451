"""Streaming queries that aggregate events into silver windows.

The watermark is the maximum event time seen across all users, minus the delay. A window is emitted
once the watermark reaches its end, and events that arrive for it after that are dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from adstrata import schemas
from adstrata.operators.windows import (
    Windowing,
    distinct_window_metrics,
    window_metrics,
)
from adstrata.sources import files
from adstrata.sources.checkpoints import Checkpoint, CheckpointMismatch
from adstrata.sources.layers import DAY_COLUMN, to_daily_rows
from adstrata.sources.partitioned import PartitionedTable
from adstrata.streaming import sinks
from adstrata.streaming.progress import count_input, count_output
from adstrata.streaming.runner import RunOptions


def start_silver(
    events: DataFrame,
    silver_path: str,
    windowing: Windowing,
    options: RunOptions,
    *,
    distinct: bool = False,
    time: str = "event_time",
    by_day: bool = False,
) -> StreamingQuery:
    """Append closed windows to a directory exactly once; readers see only committed batches.

    ``time`` names the event-time column (timestamp or string). ``distinct`` deduplicates
    redelivered events. ``by_day`` partitions the output by day to allow partition pruning.
    """
    checkpoint = get_validated_checkpoint(events, windowing, options, distinct)
    windows_df = silver_rows(
        events, windowing, checkpoint, distinct=distinct, time=time
    )
    if by_day:
        return sinks.append_to_folder(
            to_daily_rows(windows_df), silver_path, options, DAY_COLUMN
        )
    return sinks.append_to_folder(windows_df, silver_path, options)


def start_silver_by_batch(
    events: DataFrame,
    silver_path: str,
    windowing: Windowing,
    options: RunOptions,
    *,
    distinct: bool = False,
    time: str = "event_time",
    on_batch: Callable[[sinks.BatchReport], None] | None = None,
) -> StreamingQuery:
    """Append closed windows partitioned by batch ID, for readers that don't use Spark's commit log.

    ``on_batch`` is called after each batch is written and before it is committed.
    """
    checkpoint = get_validated_checkpoint(events, windowing, options, distinct)
    sinks.prepare_output_folders(checkpoint, silver_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        report = sinks.write_batch(batch_df, silver_path, batch_id)
        if on_batch:
            on_batch(report)

    windows_df = silver_rows(
        events, windowing, checkpoint, distinct=distinct, time=time
    )
    return sinks.start_foreach_batch(windows_df, process_batch, options)


def start_silver_filling_in(
    events: DataFrame,
    silver_path: str,
    windowing: Windowing,
    options: RunOptions,
    run_no: int,
) -> StreamingQuery:
    """Insert closed windows missing from a day-partitioned silver table, tagged with ``run_no``.

    Deduplication relies on the target table rather than the checkpoint. If the checkpoint is lost,
    the source can be replayed from the start without modifying or duplicating existing windows.
    """
    checkpoint = get_validated_checkpoint(events, windowing, options)
    closed_windows_df = silver_rows(events, windowing)
    windows_df = to_daily_rows(closed_windows_df.withColumn("run_no", lit(run_no)))
    files.make_folder(events.sparkSession, silver_path)

    def get_target_table(batch_df: DataFrame) -> PartitionedTable:
        return PartitionedTable(
            batch_df.sparkSession, silver_path, DAY_COLUMN, batch_df.schema
        )

    @sinks.reusing_batch
    def insert_missing(batch_df: DataFrame, _: int) -> None:
        get_target_table(batch_df).insert_missing(batch_df, schemas.SILVER_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver_table = get_target_table(batch_df)
        if not silver_table.partitions():
            # The table is empty, so every window is new and can be appended in a single pass.
            silver_table.append(batch_df)
        elif checkpoint.moves_watermark(batch_id):
            insert_missing(batch_df, batch_id)
        else:
            # No windows close in this batch, but it must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return sinks.start_foreach_batch(windows_df, process_batch, options)


def start_live_windows(
    events: DataFrame, table_path: str, windowing: Windowing, options: RunOptions
) -> StreamingQuery:
    """Maintain a table of both open and closed windows by upserting those that change.

    Each batch writes only the windows it updated, as full aggregates rather than deltas, so
    replays are idempotent. ``read_silver`` returns the latest row for each window.
    """
    get_validated_checkpoint(events, windowing, options)
    windows_df = silver_rows(events, windowing)
    return sinks.start_upsert_stream(
        windows_df, table_path, schemas.SILVER_KEY, options
    )


def silver_rows(
    events: DataFrame,
    windowing: Windowing,
    checkpoint: Checkpoint | None = None,
    *,
    distinct: bool = False,
    time: str = "event_time",
    count_values: bool = False,
) -> DataFrame:
    """Build the streaming silver aggregation, with input and output count metrics.

    With ``distinct``, events are grouped by a narrower key if ``checkpoint`` is new or was created
    with that key. Other checkpoints keep their original key, as Spark can't change state keys.
    """
    aggregate = distinct_window_metrics if distinct else window_metrics
    state_layout = {"count_values": count_values}
    if distinct and checkpoint:
        is_new = checkpoint.last_planned_batch() is None
        state_layout["by_window_time"] = checkpoint.pin(
            "by_window_time", lambda: is_new
        )
    events = count_input(
        events.select("user_id", "value", col(time).alias("event_time"))
    )
    return count_output(aggregate(events, windowing, **state_layout))


def get_validated_checkpoint(
    events: DataFrame,
    windowing: Windowing,
    options: RunOptions,
    distinct: bool = False,
    **state_layout: bool,
) -> Checkpoint:
    """Return the job's checkpoint after validating that it is compatible and not retired.

    Without this check, Spark would silently resume with a different window size.
    """
    checkpoint = Checkpoint(events.sparkSession, options.checkpoint)
    if checkpoint.pinned("retired"):
        raise CheckpointMismatch(f"the job of {checkpoint.path} was retired")
    checkpoint.require(
        window_seconds=windowing.size_seconds,
        slide_seconds=windowing.slide_seconds,
        distinct=distinct,
        **state_layout,
    )
    return checkpoint
