"""Plans for computing, auditing and maintaining the silver table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from adstrata.functions.times import utc_date
from adstrata.jobs import maintenance
from adstrata.jobs.retention import Retention
from adstrata.jobs.upkeep import compact_new_files
from adstrata.operators import silver_checks
from adstrata.operators.windows import Windowing, flatten_window, window_metrics
from adstrata.plans import tables
from adstrata.schemas import SILVER_COLUMNS
from adstrata.sources import catalog, files
from adstrata.sources.layers import DAY_COLUMN, to_daily_rows, get_daily_silver_table
from adstrata.sources.parquet import write_folder
from adstrata.sources.partitioned import PartitionedTable, rebalance_by_partition
from adstrata.sources.scratch import create_scratch_folder
from adstrata.streaming.replay import split_by_time


def window_metrics_batch(
    spark: SparkSession, data_dir: str, size: str = "1 minute"
) -> DataFrame:
    """Compute silver from the stored events in batch, including open windows and late events.

    Uses the streaming job's window aggregation, so the result matches a stream with perfect delivery.
    """
    return flatten_window(
        window_metrics(tables.ad_events(spark, data_dir), Windowing(size))
    )


def window_metrics_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly window metrics per event type from the typed events table.

    Any column, such as a campaign, can be the grouping key.
    """
    events = tables.read_typed_events(spark, data_dir)
    return flatten_window(
        window_metrics(events, Windowing("1 hour"), key="event_type", time="ts")
    )


def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replayed rows, conflicting rows and window sizes in silver for each day.

    Gold counts every stored row, so it overcounts by ``replayed_events``.
    """
    return silver_checks.audit_windows(tables.silver_history(spark, data_dir))


def silver_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping windows written for the same user by jobs with different window sizes.

    Gold double-counts their events. Each window is listed with the number of others it overlaps.
    """
    return silver_checks.find_overlaps(tables.silver_history(spark, data_dir))


def silver_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least 30 minutes in silver.

    No user has a window in these gaps, so the job was probably down and a backfill is needed.
    """
    return silver_checks.find_outages(tables.silver_history(spark, data_dir))


def silver_compaction(
    spark: SparkSession, data_dir: str, small_files: int = 64
) -> DataFrame:
    """Write silver as many small files, as a stream would, then compact it into daily partitions.

    Compaction deduplicates replayed rows. Rows that differ in any metric are all kept.
    """
    scratch_dir = create_scratch_folder(spark)
    history = tables.silver_history(spark, data_dir)
    appended_path = files.child(scratch_dir, "appended")
    compacted_path = files.child(scratch_dir, "compacted")
    rows_per_file = history.count() // small_files + 1
    write_folder(history, appended_path, "append", maxRecordsPerFile=rows_per_file)

    maintenance.compact_silver(spark, appended_path, compacted_path)
    return _with_day_first(get_daily_silver_table(spark, compacted_path))


def silver_incremental_compaction(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[str] = ("2026-02-16 12:00", "2026-03-02 22:00"),
) -> DataFrame:
    """Compact silver incrementally, appending only new rows on each run.

    The job runs at each timestamp in ``stops`` and at the end. The result matches a full compaction.
    """
    scratch_dir = create_scratch_folder(spark)
    appended_path = files.child(scratch_dir, "appended")
    compacted_path = files.child(scratch_dir, "compacted")
    for batch_df in split_by_time(
        tables.silver_history(spark, data_dir), "window.end", *stops
    ):
        write_folder(batch_df, appended_path, "append")
        compact_new_files(spark, appended_path, compacted_path)
    return _with_day_first(get_daily_silver_table(spark, compacted_path))


def silver_rebuild_day(
    spark: SparkSession, data_dir: str, day: str = "2026-03-02"
) -> DataFrame:
    """Return a copy of silver with one day recomputed from the stored events to repair an outage.

    Other days are unchanged. The rebuild runs twice to show that it is idempotent.
    """
    silver = _copy_partitioned_by_day(spark, data_dir)
    events = tables.ad_events(spark, data_dir)
    for _ in range(2):
        maintenance.rebuild_day(events, silver.path, date.fromisoformat(day))
    return flatten_window(silver.read().select(*SILVER_COLUMNS))


def silver_merge_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exported events into a copy of silver and report the ``action`` taken on each row.

    The merge runs twice to show that the export is applied only once.
    """
    silver = _copy_partitioned_by_day(spark, data_dir)
    export_df = tables.backfill_events(spark, data_dir)
    rejects_path = create_scratch_folder(spark)
    for _ in range(2):
        merge_result = maintenance.merge_backfill(export_df, silver.path, rejects_path)
    action = coalesce(maintenance.backfill_action(merge_result.export_id), lit("kept"))
    return flatten_window(silver.read().select(*SILVER_COLUMNS, action.alias("action")))


def silver_retention(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-02-16"
) -> DataFrame:
    """Compute gold from a copy of silver with rows before ``cutoff`` rolled up into a summary.

    Expiry runs twice to show that the second run is a no-op.
    """
    table = catalog.qualified_table_name(
        catalog.create_scratch_database(spark), "silver"
    )
    history = to_daily_rows(tables.silver_history(spark, data_dir))
    rebalance_by_partition(history, DAY_COLUMN).write.saveAsTable(
        table, "parquet", partitionBy=DAY_COLUMN
    )

    retention = Retention(spark, table, summary_path=create_scratch_folder(spark))
    for _ in range(2):
        retention.expire(cutoff)
    return retention.gold()


def _copy_partitioned_by_day(spark: SparkSession, data_dir: str) -> PartitionedTable:
    silver = get_daily_silver_table(
        spark, files.child(create_scratch_folder(spark), "silver")
    )
    silver.create(to_daily_rows(tables.silver_history(spark, data_dir)))
    return silver


def _with_day_first(silver: PartitionedTable) -> DataFrame:
    flattened_df = flatten_window(silver.read())
    day = utc_date("window_start").alias(DAY_COLUMN)
    return flattened_df.select(day, "window_start", "window_end", *SILVER_COLUMNS[1:])
