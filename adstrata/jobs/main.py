"""Deployment entry point that runs the streaming or batch job from settings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from adstrata.jobs.gold import refresh_gold
from adstrata.jobs.ingest import start_ingest
from adstrata.jobs.retention import Retention
from adstrata.jobs.upkeep import compact_and_merge_late_events, compact_new_files
from adstrata.settings import RetentionSettings, Settings
from adstrata.sources import catalog, files
from adstrata.sources.checkpoints import Checkpoint
from adstrata.sources.layers import get_daily_silver_table
from adstrata.streaming.progress import monitor_query

MODES = ("streaming", "batch")


def run(spark: SparkSession, mode: str, settings: Settings) -> None:
    """Run ``streaming`` (topic to silver) or ``batch`` (silver to gold) until it terminates."""
    if mode not in MODES:
        raise ValueError(f"mode must be {' or '.join(MODES)}, not {mode!r}")
    if mode == "streaming":
        monitor_query(_start_streaming(spark, settings))
    else:
        _run_batch(spark, settings)


def _start_streaming(spark: SparkSession, settings: Settings) -> StreamingQuery:
    return start_ingest(
        spark,
        settings.source,
        settings.paths.silver,
        settings.windowing,
        settings.run_options,
        start=settings.start,
        commit_log=settings.streaming.commit_log,
        distinct=settings.streaming.distinct,
        quarantine_path=settings.paths.quarantine,
        late_path=settings.paths.late,
        ledger=settings.ledger(spark),
        since=settings.streaming.since,
        until=settings.streaming.until,
    )


def _run_batch(spark: SparkSession, settings: Settings) -> None:
    """Run any configured silver compaction and retention, then refresh gold."""
    paths = settings.paths
    other_paths = (
        paths.checkpoint,
        paths.quarantine,
        paths.late,
        paths.ledger,
        *paths.all_silver,
    )
    for path in filter(None, other_paths):
        files.require_disjoint_paths(spark, path, paths.gold)
    if paths.compacted:
        _update_compacted(spark, settings)
    outputs = (paths.gold, settings.catalog, settings.ledger(spark))
    if settings.retention:
        retention = _apply_retention(spark, paths.compacted, settings.retention)
        retention.refresh_gold(*outputs)
    else:
        refresh_gold(spark, paths.compacted or paths.all_silver, *outputs)


def _update_compacted(spark: SparkSession, settings: Settings) -> None:
    paths = settings.paths
    for source_path in paths.earlier_silver:
        compact_new_files(spark, source_path, paths.compacted)
    if paths.late:
        checkpoint = Checkpoint(spark, paths.checkpoint)
        compact_and_merge_late_events(
            checkpoint, paths.silver, paths.late, paths.compacted, settings.windowing
        )
    else:
        compact_new_files(spark, paths.silver, paths.compacted)


def _apply_retention(
    spark: SparkSession, compacted_path: str, policy: RetentionSettings
) -> Retention:
    catalog.create_database(spark, policy.database)
    retention = Retention(
        spark,
        catalog.qualified_table_name(policy.database, policy.table),
        policy.summary,
    )
    retention.attach(get_daily_silver_table(spark, compacted_path))
    retention.expire(policy.cutoff(datetime.now(UTC)))
    return retention
