"""Persisted daily user sketches for estimating reach without scanning events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adstrata.functions.times import timestamp_literal
from adstrata.operators.sketches import build_daily_user_sketches
from adstrata.operators.windows import with_event_time
from adstrata.sources.partitioned import PartitionedTable

_SUMMARY_SCHEMA = "events bigint, sketch binary, event_date date"


def daily_summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the summary table, which holds one row of a few kilobytes per day."""
    return PartitionedTable(spark, path, "event_date", _SUMMARY_SCHEMA)


def write_daily_summaries(
    events: DataFrame, path: str, first_day: date | None = None
) -> None:
    """Write daily summaries from ``first_day`` onward, leaving earlier partitions unchanged.

    Each day's summary is overwritten, so a daily run with a few days' lookback picks up late events.
    """
    events = with_event_time(events)
    if first_day:
        events = events.filter(col("event_time") >= timestamp_literal(first_day))
    daily_summary_table(events.sparkSession, path).replace_partitions(
        build_daily_user_sketches(events)
    )
