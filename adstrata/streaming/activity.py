"""Streaming queries that run alongside the silver job: sessions, leaderboards, reach and alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adstrata.functions.times import duration_seconds
from adstrata.operators import activity
from adstrata.operators.sketches import estimate_hourly_reach
from adstrata.operators.windows import DEFAULT, Windowing
from adstrata.schemas import EVENTS
from adstrata.sources.checkpoints import Checkpoint
from adstrata.streaming import sinks
from adstrata.streaming.runner import RunOptions

VALUE_ALERTS_SCHEMA = f"{EVENTS}, usual_value double, ratio double"
LEADERBOARD_SCHEMA = "hour_start timestamp, position int, user_id bigint, avg_value double, event_count bigint"


def start_sessions(
    events: DataFrame,
    path: str,
    options: RunOptions,
    gap: str = "30 minutes",
    delay: str = "10 minutes",
) -> StreamingQuery:
    """Append each user's sessions as they close."""
    _get_checkpoint(events, options).require(session_gap_seconds=duration_seconds(gap))
    return sinks.append_to_folder(activity.sessions(events, gap, delay), path, options)


def start_hourly_gold(
    events: DataFrame, path: str, options: RunOptions, windowing: Windowing = DEFAULT
) -> StreamingQuery:
    """Append per-user gold metrics for each closed hourly window."""
    _get_checkpoint(events, options).require(
        hourly_gold_window_seconds=windowing.size_seconds
    )
    return sinks.append_to_folder(
        activity.hourly_gold(events, windowing), path, options
    )


def start_hourly_reach(
    events: DataFrame, path: str, options: RunOptions, delay: str = "10 minutes"
) -> StreamingQuery:
    """Append the event count and approximate distinct user count for each closed hourly window."""
    return sinks.append_to_folder(estimate_hourly_reach(events, delay), path, options)


def start_burst_alerts(
    events: DataFrame,
    path: str,
    options: RunOptions,
    per_minute: int = 20,
    delay: str = "1 minute",
) -> StreamingQuery:
    """Append one alert for each burst of bot-like activity, once it is known to have ended."""
    _get_checkpoint(events, options).require(burst_events_per_minute=per_minute)
    return sinks.append_to_folder(
        activity.detect_bursts(events, per_minute, delay), path, options
    )


def start_leaderboard(
    events: DataFrame,
    path: str,
    options: RunOptions,
    count: int = 5,
    delay: str = "10 minutes",
) -> StreamingQuery:
    """Append the ``count`` most active users for each closed hourly window.

    All rows for an hour are emitted in the same micro-batch, so per-batch rankings are complete.
    """
    metrics = activity.compute_hourly_user_metrics(events, delay)
    return _append_by_batch(
        metrics, lambda df: activity.get_most_active_users(df, count), path, options
    )


def start_value_alerts(
    events: DataFrame,
    path: str,
    options: RunOptions,
    gold: DataFrame,
    factor: float = 10.0,
) -> StreamingQuery:
    """Append events whose value exceeds ``factor`` times the user's revenue in ``gold``.

    Gold is snapshotted at startup, so a refresh can't break the stream. Restart to pick up changes.
    """
    baselines = activity.build_value_baselines(gold, options.state_partitions)
    return _append_by_batch(
        events, lambda df: activity.unusual_values(df, baselines, factor), path, options
    )


def _append_by_batch(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    options: RunOptions,
) -> StreamingQuery:
    """Append each micro-batch after a transform that Spark supports only on static DataFrames."""
    sinks.prepare_output_folders(_get_checkpoint(stream, options), path)

    @sinks.reusing_batch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(transform(batch_df), path, batch_id)

    return sinks.start_foreach_batch(stream, process_batch, options)


def _get_checkpoint(stream: DataFrame, options: RunOptions) -> Checkpoint:
    return Checkpoint(stream.sparkSession, options.checkpoint)
