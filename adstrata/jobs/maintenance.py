"""Silver maintenance jobs: compaction, daily partition rebuilds and backfills.

Compaction rewrites the streaming output as a table partitioned by day. The other jobs update
only the affected partitions of that table. Do not run jobs concurrently on the same table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    count,
    count_distinct,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from adstrata.functions.numbers import weighted_mean
from adstrata.functions.times import DAY, timestamp_literal, utc
from adstrata.operators.joins import LookupTable
from adstrata.operators.windows import (
    DEFAULT,
    Windowing,
    window_metrics,
    with_event_time,
)
from adstrata.schemas import SILVER_KEY
from adstrata.sources import files
from adstrata.sources.layers import (
    CORRECTABLE_COLUMNS,
    CORRECTABLE_SILVER,
    DAY_COLUMN,
    FIRST_DAY,
    LAST_DAY,
    to_daily_rows,
    get_daily_silver_table,
    streamed_metrics,
)
from adstrata.sources.parquet import replace_partitions, write_and_count
from adstrata.sources.partitioned import partition_filter, get_partition_names
from adstrata.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionStats:
    """Counts of rows and non-empty files before and after compaction."""

    rows_before: int
    files_before: int
    rows_after: int
    files_after: int


@dataclass(frozen=True)
class BackfillResult:
    """Result of a backfill. ``changed_days`` is empty if the export was already merged."""

    export_id: str
    rejected_rows: int
    changed_days: list[str]


def compact_silver(
    spark: SparkSession, source_path: str, target_path: str
) -> CompactionStats:
    """Compact a silver directory into a few files per day, removing exact duplicates.

    The source is not modified, so it stays usable until readers switch to the target. The target
    must be a new directory, since an existing one may contain corrections that the source lacks.
    """
    files.require_disjoint_paths(spark, source_path, target_path)
    source_df = spark.read.schema(CORRECTABLE_SILVER).parquet(source_path)
    target = get_daily_silver_table(spark, target_path)
    deduplicated_df = source_df.select(*CORRECTABLE_COLUMNS).distinct()
    target.create(to_daily_rows(deduplicated_df))
    stats = CompactionStats(
        *_count_rows_and_files(source_df), *_count_rows_and_files(target.read())
    )
    log.info("compacted %s to %s: %s", source_path, target_path, stats)
    return stats


def _count_rows_and_files(df: DataFrame) -> tuple[int, int]:
    return tuple(df.select(count("*"), count_distinct("_metadata.file_path")).first())


def rebuild_day(
    events: DataFrame, silver_path: str, day: date, windowing: Windowing = DEFAULT
) -> None:
    """Recompute and overwrite one UTC day of silver from its events, including late arrivals."""
    if DAY % windowing.size_seconds or windowing.slide:
        raise ValueError(f"{windowing} has windows that reach across midnight")
    if not FIRST_DAY < day < LAST_DAY:
        raise ValueError(f"{day} has no folder of its own")
    silver = get_daily_silver_table(events.sparkSession, silver_path)
    if day.isoformat() in silver.sealed():
        raise ValueError(
            f"rows of {day} have expired into a summary and can't be replaced"
        )
    day_start = utc(day)
    event_time = col("event_time")
    is_in_day = (event_time >= timestamp_literal(day_start)) & (
        event_time < timestamp_literal(day_start + timedelta(days=1))
    )
    windows = window_metrics(with_event_time(events).filter(is_in_day), windowing)
    silver.replace_partitions(to_daily_rows(windows), also=[day.isoformat()])
    log.info("rebuilt %s of %s", day, silver_path)


def merge_backfill(
    export_df: DataFrame,
    silver_path: str,
    rejects_path: str,
    windowing: Windowing = DEFAULT,
    *,
    time: str = "time_text",
    export_id: str | None = None,
) -> BackfillResult:
    """Merge exported events (``user_id``, ``value`` and a ``time``) into silver exactly once.

    Each new window is merged with its existing matches into one row. Means are weighted by value
    count when available, which is exact, and by event count otherwise. Rows with an unparseable
    timestamp are written to ``rejects_path``.

    Inserted and updated rows are tagged with the export ID, which defaults to a content hash.
    Daily partitions are replaced in full, so any partition containing the ID is complete. The merge
    is therefore idempotent, and an interrupted run resumes with the remaining days.
    """
    export_id = export_id or _fingerprint(export_df)
    events = with_event_time(export_df.withColumn("event_time", col(time)))
    rejected_count = write_and_count(
        events.filter(isnull("event_time")).select(
            *export_df.columns, lit(export_id).alias("export_id")
        ),
        lambda df: replace_partitions(df, rejects_path, "export_id"),
    )
    result = BackfillResult(
        export_id,
        rejected_count,
        merge_events(events, silver_path, windowing, export_id),
    )
    log.info("merged into %s: %s", silver_path, result)
    return result


def merge_events(
    events: DataFrame, silver_path: str, windowing: Windowing, export_id: str
) -> list[str]:
    """Merge windowed events into days not yet tagged with ``export_id`` and return those days.

    Rows of expired days are already summarized, so new windows for those days are appended instead.
    """
    silver = get_daily_silver_table(events.sparkSession, silver_path)
    new_df = materialize(
        to_daily_rows(window_metrics(events, windowing, count_values=True))
    )
    days = get_partition_names(new_df, DAY_COLUMN)
    already_merged_df = silver.read(days).filter(isnotnull(backfill_action(export_id)))
    days -= get_partition_names(already_merged_df, DAY_COLUMN)

    if expired_days := days & silver.sealed():
        audit_entries = array(_note(export_id, lit("inserted")))
        silver.append(
            new_df.filter(partition_filter(DAY_COLUMN, expired_days)).withColumn(
                "backfills", audit_entries
            )
        )
    if retained_days := days - expired_days:
        pending_df = new_df.filter(partition_filter(DAY_COLUMN, retained_days))
        silver.replace_partitions(
            _merge_windows(silver.read(retained_days), pending_df, export_id)
        )
    return sorted(days)


def backfill_action(export_id: str) -> Column:
    """Return an export's action on a daily silver row: ``inserted``, ``updated`` or null."""
    return get(F.filter("backfills", lambda entry: entry["export_id"] == export_id), 0)[
        "action"
    ]


def _merge_windows(
    existing_df: DataFrame, new_df: DataFrame, export_id: str
) -> DataFrame:
    matched_df, unmatched_df = LookupTable(
        new_df.select(*SILVER_KEY), SILVER_KEY
    ).split(existing_df)
    action = when(count("*") > 1, "updated").otherwise("inserted")
    audit_entry = _note(export_id, action)
    has_value_counts = count("value_count") == count("*")
    exact_mean = when(has_value_counts, weighted_mean("avg_value", "value_count"))
    merged_df = (
        matched_df.withColumn("originals", streamed_metrics())
        .unionByName(new_df, allowMissingColumns=True)
        .groupBy(*SILVER_KEY, DAY_COLUMN)
        .agg(
            exact_mean.otherwise(weighted_mean("avg_value", "event_count")).alias(
                "avg_value"
            ),
            F.sum("event_count").alias("event_count"),
            when(has_value_counts, F.sum("value_count")).alias("value_count"),
            array_union(flatten(collect_set("backfills")), array(audit_entry)).alias(
                "backfills"
            ),
            flatten(collect_set("originals")).alias("originals"),
        )
    )
    return unmatched_df.unionByName(merged_df)


def _note(export_id: str, action: Column) -> Column:
    return struct(lit(export_id).alias("export_id"), action.alias("action"))


def _fingerprint(df: DataFrame) -> str:
    """Compute a content hash that is independent of row order."""
    columns = sorted(df.columns)
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")
    row_count, hash_sum = df.select(count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
