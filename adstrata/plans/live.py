"""Plans that replay the recorded events through the streaming jobs that run alongside silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstrata import schemas
from adstrata.operators.windows import DEFAULT, PRODUCTION, Windowing, flatten_window
from adstrata.plans import tables
from adstrata.plans.recovery import RESTART_TIME
from adstrata.schemas import BATCH_COLUMN
from adstrata.sources.layers import read_silver
from adstrata.sources.upserts import UpsertTable
from adstrata.streaming import activity
from adstrata.streaming.replay import run_number_for_batch
from adstrata.streaming.silver import start_live_windows, start_silver


def stream_dedup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated events into one-minute silver windows.

    Events have no ID, so the deduplication key is user, value and event time. Each key is kept in
    state until its window closes.
    """
    replay = tables.replay_events(spark, data_dir)
    silver_path = replay.path("silver")
    replay.play_backlog(start_silver, silver_path, DEFAULT, distinct=True)
    return flatten_window(read_silver(spark, silver_path))


def stream_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's events over five-minute windows that slide every minute.

    Each event falls into five overlapping windows, which gives a smoother series than silver does.
    """
    replay = tables.replay_events(spark, data_dir)
    silver_path = replay.path("silver")
    windowing = Windowing("5 minutes", "10 minutes", slide="1 minute")
    replay.play_backlog(start_silver, silver_path, windowing)
    return flatten_window(read_silver(spark, silver_path))


def stream_window_upsert(
    spark: SparkSession, data_dir: str, stop: str = RESTART_TIME
) -> DataFrame:
    """Upsert open and closed windows; ``last_run`` is 2 for rows changed after ``stop``.

    The table serves readers who can't wait for the watermark: a window is visible as soon as its
    first event is processed.
    """
    replay = tables.replay_events(spark, data_dir)
    table_path = replay.path("windows")
    last_batch_ids = []
    for events in replay.deliveries("received_at", stop):
        start_live_windows(
            events, table_path, PRODUCTION, replay.options()
        ).awaitTermination()
        last_batch_ids.append(replay.checkpoint().last_committed_batch())
    live_windows = UpsertTable.find(spark, table_path).read()
    last_run = run_number_for_batch(BATCH_COLUMN, last_batch_ids).alias("last_run")
    return flatten_window(live_windows.select(*schemas.SILVER_COLUMNS, last_run))


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps longer than 30 minutes.

    Returns one row per closed session, with its mean value and event count.
    """
    replay = tables.replay_events(spark, data_dir)
    sessions_path = replay.path("sessions")
    replay.play_backlog(activity.start_sessions, sessions_path)
    return spark.read.parquet(sessions_path)


def stream_hourly_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold metrics per user and closed hourly window in the streaming query.

    The metrics are available as soon as the window closes, without waiting for the batch job.
    """
    replay = tables.replay_events(spark, data_dir)
    hourly_gold_path = replay.path("hours")
    replay.play_backlog(activity.start_hourly_gold, hourly_gold_path)
    return spark.read.parquet(hourly_gold_path)


def stream_approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and approximate distinct user count per closed hourly window.

    State holds one small sketch per open window, regardless of the number of users.
    """
    replay = tables.replay_events(spark, data_dir)
    hourly_reach_path = replay.path("hours")
    replay.play_backlog(activity.start_hourly_reach, hourly_reach_path)
    return spark.read.parquet(hourly_reach_path)


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each completed burst: consecutive minutes with 20 or more events each from one user.

    Humans rarely sustain that rate. Each alert has the burst's bounds, event count and peak rate.
    """
    replay = tables.replay_events(spark, data_dir)
    alerts_path = replay.path("alerts")
    replay.play_backlog(activity.start_burst_alerts, alerts_path)
    return spark.read.parquet(alerts_path)


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by event count for each closed hourly window.

    Each window is ranked once, with ties broken by ascending user ID.
    """
    replay = tables.replay_events(spark, data_dir)
    leaderboard_path = replay.path("leaderboard")
    replay.play_backlog(activity.start_leaderboard, leaderboard_path)
    return (
        spark.read.schema(activity.LEADERBOARD_SCHEMA)
        .parquet(leaderboard_path)
        .drop(BATCH_COLUMN)
    )


def stream_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on events whose value exceeds ten times the user's revenue in the published gold table.

    These outliers are often unit errors. Users without a valid revenue in gold trigger no alerts.
    """
    replay = tables.replay_events(spark, data_dir)
    alerts_path = replay.path("alerts")
    gold = tables.gold_snapshot(spark, data_dir)
    replay.play_backlog(activity.start_value_alerts, alerts_path, gold=gold)
    alerts = spark.read.schema(activity.VALUE_ALERTS_SCHEMA).parquet(alerts_path)
    return alerts.drop(BATCH_COLUMN)
