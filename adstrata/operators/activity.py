"""Streaming activity operators beyond basic window aggregation. All state is kept in the JVM.

They also accept batch DataFrames, where watermarks have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    isnotnull,
    session_window,
    spark_partition_id,
    window,
    window_time,
)

from adstrata.functions.numbers import is_finite
from adstrata.operators.ordering import get_top_n_per_group
from adstrata.operators.rollup import deduplicate_users, gold_aggregates
from adstrata.operators.windows import (
    DEFAULT,
    Windowing,
    silver_aggregates,
    window_metrics,
    with_watermark,
)
from adstrata.sources.scratch import materialize


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``user_id``."""
    return events.filter(isnotnull("user_id"))


def sessions(
    events: DataFrame, gap: str = "30 minutes", delay: str = "10 minutes"
) -> DataFrame:
    """Compute silver metrics per user session. A session ends ``gap`` after its last event."""
    return (
        with_watermark(filter_identified_events(events), delay)
        .groupBy("user_id", session_window("event_time", gap))
        .agg(*silver_aggregates())
        .select(
            "user_id",
            col("session_window.start").alias("session_start"),
            col("session_window.end").alias("session_end"),
            "avg_value",
            "event_count",
        )
    )


def detect_bursts(
    events: DataFrame, per_minute: int = 20, delay: str = "1 minute"
) -> DataFrame:
    """Find runs of consecutive minutes that each have at least ``per_minute`` events from a user.

    A burst is a session window over those minutes with a one-minute gap. In streaming mode, it is
    emitted once the following minute has closed below the threshold.
    """
    minute_metrics = window_metrics(
        filter_identified_events(events), Windowing("1 minute", delay)
    )
    burst_minutes = minute_metrics.filter(col("event_count") >= per_minute).select(
        "user_id",
        "event_count",
        col("window.start").alias("minute_start"),
        col("window.end").alias("minute_end"),
        window_time("window").alias("minute"),
    )
    return (
        burst_minutes.groupBy("user_id", session_window("minute", "1 minute"))
        .agg(
            F.min("minute_start").alias("burst_start"),
            F.max("minute_end").alias("burst_end"),
            F.sum("event_count").alias("event_count"),
            F.max("event_count").alias("peak_per_minute"),
        )
        .drop("session_window")
    )


def hourly_gold(events: DataFrame, windowing: Windowing = DEFAULT) -> DataFrame:
    """Roll up silver windows into gold metrics per user and hour."""
    return (
        window_metrics(events, windowing)
        .groupBy(window("window", "1 hour"), "user_id")
        .agg(F.count("*").alias("windows"), *gold_aggregates())
        .select(col("window.start").alias("hour_start"), "*")
        .drop("window")
    )


def compute_hourly_user_metrics(
    events: DataFrame, delay: str = "10 minutes"
) -> DataFrame:
    """Compute silver metrics per hour and identified user."""
    hourly_metrics = window_metrics(
        filter_identified_events(events), Windowing("1 hour", delay)
    )
    return hourly_metrics.select(col("window.start").alias("hour_start"), "*").drop(
        "window"
    )


def get_most_active_users(hours: DataFrame, count: int) -> DataFrame:
    """Return each hour's ``count`` most active users from :func:`compute_hourly_user_metrics`."""
    return get_top_n_per_group(
        hours, "hour_start", [desc("event_count"), asc("user_id")], count
    )


def build_value_baselines(
    gold: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return each user's baseline event value: their gold revenue, if finite and positive.

    The table is materialized, then cached partitioned and sorted by user, so per-batch joins don't
    shuffle or sort it again. ``num_partitions`` sets the join parallelism and defaults to the
    session's shuffle partitions. Size it for the largest batch.
    """
    baselines = filter_identified_events(deduplicate_users(gold)).select(
        col("user_id").cast("bigint"), col("total_revenue").alias("usual_value")
    )
    snapshot = materialize(
        baselines.filter(is_finite("usual_value") & (col("usual_value") > 0))
    )
    num_partitions = num_partitions or int(
        gold.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    cached = (
        snapshot.repartition(num_partitions, "user_id")
        .sortWithinPartitions("user_id")
        .persist()
    )
    cached.count()
    return cached


def unusual_values(events: DataFrame, usual: DataFrame, factor: float) -> DataFrame:
    """Return events whose value exceeds ``factor`` times the user's baseline.

    Only the maximum value per user and partition is joined to the baselines. The few matches are
    joined back to the events on user and partition ID, which avoids skew from hot users. ``events``
    is read twice and must be partitioned identically each time, as with a stored table or a
    cached batch.
    """
    candidates = filter_identified_events(events).filter(
        is_finite("value") & (col("value") > 0)
    )
    candidates = candidates.withColumn("_task", spark_partition_id())
    is_outlier = col("value") > factor * col("usual_value")
    max_values = candidates.groupBy("user_id", "_task").agg(
        F.max("value").alias("value")
    )
    flagged_users = (
        max_values.join(usual.hint("merge"), "user_id").filter(is_outlier).drop("value")
    )
    return (
        candidates.join(flagged_users, ["user_id", "_task"])
        .filter(is_outlier)
        .withColumn("ratio", col("value") / col("usual_value"))
        .drop("_task")
    )
