"""Incremental silver compaction that can run while the streaming job is writing.

Full compaction gets more expensive as history grows. These jobs read only the data added since
their last run and update only the affected daily partitions. Progress is tracked per source
directory inside the compacted table, so multiple jobs can feed the same table.
"""

from __future__ import annotations

import hashlib
import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from adstrata import schemas
from adstrata.jobs.maintenance import merge_events
from adstrata.operators.joins import join_null_safe
from adstrata.operators.windows import Windowing
from adstrata.sources import files
from adstrata.sources.checkpoints import Checkpoint
from adstrata.sources.layers import (
    DAY_COLUMN,
    to_daily_rows,
    get_daily_silver_table,
    stream_silver,
    streamed_metrics,
)
from adstrata.sources.parquet import has_output
from adstrata.sources.partitioned import (
    PartitionedTable,
    partition_filter,
    get_partition_names,
)
from adstrata.streaming import sinks
from adstrata.streaming.runner import RunOptions

log = logging.getLogger(__name__)

_PROGRESS_DIR = "_progress"


def compact_new_files(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Incrementally compact new silver files into a table partitioned by day.

    New rows are deduplicated against existing rows in the same time range, including the original
    values of corrected rows, and then appended. Replayed batches and repeated or interrupted runs
    therefore never create duplicates. Each partition's files are merged once, after the stream has
    advanced to a later day.
    """
    checkpoint_path = files.child(
        _resolve_progress_dir(spark, source_path, target_path), "files"
    )
    new_df = stream_silver(spark, source_path, f"{schemas.SILVER}, value_count bigint")
    query = sinks.start_foreach_batch(
        new_df,
        lambda batch_df, _: _compact_batch(batch_df, target_path),
        RunOptions(checkpoint_path, drain=True),
    )
    query.awaitTermination()


def compact_and_merge_late_events(
    checkpoint: Checkpoint,
    source_path: str,
    late_path: str,
    target_path: str,
    windowing: Windowing,
) -> None:
    """Compact a streaming job's new files, then merge the late events from its side output.

    Safe to call while the job is running. Each late event is merged exactly once. The batch range
    is selected first so that an event is only merged after the window it missed has been compacted.
    """
    if windowing.slide:
        raise ValueError(
            "a late event may have missed only some of its sliding windows"
        )
    # Batch IDs restart at 0 with a new checkpoint, so scope the bookmark to this checkpoint.
    spark = checkpoint.spark
    bookmark_name = f"late-{checkpoint.identity()}"
    bookmark_path = files.child(
        _resolve_progress_dir(spark, source_path, target_path), bookmark_name
    )
    with checkpoint.unread_batches(bookmark_path) as batch_ids:
        compact_new_files(spark, source_path, target_path)
        if batch_ids:
            late_events = sinks.read_batches(
                spark, late_path, batch_ids, schemas.EVENTS
            )
            changed_days = merge_events(
                late_events, target_path, windowing, f"{bookmark_name}-{batch_ids.stop}"
            )
            log.info(
                "late events up to batch %d corrected %d days",
                batch_ids[-1],
                len(changed_days),
            )


def _compact_batch(batch_df: DataFrame, target_path: str) -> None:
    silver = get_daily_silver_table(batch_df.sparkSession, target_path)
    new_df = to_daily_rows(batch_df)
    batch_days = get_partition_names(new_df, DAY_COLUMN)
    existing_days = silver.partitions()
    min_start, max_start = (
        timestamp_micros(lit(bound)) for bound in _get_time_range(new_df)
    )
    is_in_range = partition_filter(DAY_COLUMN, batch_days) & col(
        "window.start"
    ).between(min_start, max_start)
    candidates_df = (
        silver.read()
        .filter(is_in_range)
        .union(silver.read().filter(isnull(DAY_COLUMN)))
    )
    existing_df = candidates_df.select(*schemas.SILVER_KEY, inline(streamed_metrics()))
    silver.append(
        join_null_safe(
            new_df.distinct(),
            existing_df.distinct(),
            schemas.SILVER_COLUMNS,
            "left_anti",
        )
    )
    log.info("compacted new rows into %d days of %s", len(batch_days), target_path)
    if non_future_days := [
        day for day in batch_days if day <= datetime.now(UTC).date().isoformat()
    ]:
        _compact_closed_partitions(silver, max(non_future_days), existing_days)


def _get_time_range(silver: DataFrame) -> Row:
    start_micros = unix_micros("window.start")
    return silver.select(F.min(start_micros), F.max(start_micros)).first()


def _compact_closed_partitions(
    silver: PartitionedTable, open_day: str, existing_days: set[str]
) -> None:
    """Compact small files left by earlier runs, once per partition before ``open_day``."""
    marker_dir = files.child(silver.path, _PROGRESS_DIR, "closed")
    closed_days = {day for day in silver.partitions() if day < open_day}
    closed_days.difference_update(files.list_names(silver.spark, marker_dir))
    if fragmented_days := (closed_days & existing_days) - silver.sealed():
        silver.replace_partitions(silver.read(fragmented_days))
    for day in closed_days:
        files.create_text(silver.spark, files.child(marker_dir, day), "")


def _resolve_progress_dir(
    spark: SparkSession, source_path: str, target_path: str
) -> str:
    """Return a source's progress directory. Raise if the target has data but no progress metadata."""
    files.require_disjoint_paths(spark, source_path, target_path)
    progress_dir = files.child(target_path, _PROGRESS_DIR)
    if has_output(spark, target_path) and not files.exists(spark, progress_dir):
        raise ValueError(
            f"{target_path} holds data of unknown origin: compact into a new folder"
        )
    return files.child(progress_dir, _source_id(spark, source_path))


def _source_id(spark: SparkSession, path: str) -> str:
    return hashlib.sha256(files.qualify_path(spark, path).encode()).hexdigest()[:16]
