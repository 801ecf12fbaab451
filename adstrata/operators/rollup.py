"""Silver to gold: aggregate to one row per user.

Gold's ``total_revenue`` is, despite its name, the unweighted mean of a user's window means. It is
neither a sum nor the mean over events, and it changes with the window size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    try_divide,
    when,
)

from adstrata import schemas
from adstrata.functions.numbers import is_finite
from adstrata.functions.times import period_number
from adstrata.operators.joins import join_null_safe
from adstrata.operators.sizing import ROWS_PER_TASK, compute_num_tasks
from adstrata.operators.windows import DEFAULT, Windowing, filter_timed_events


def gold_aggregates() -> list[Column]:
    """Return aggregates over silver rows: the mean of non-null means and the total event count."""
    return [
        avg("avg_value").alias("total_revenue"),
        F.sum("event_count").alias("total_events"),
    ]


def roll_up(silver: DataFrame, key: str = "user_id") -> DataFrame:
    """Aggregate a silver table or stream to gold. Every row counts; null keys form one group."""
    return silver.groupBy(key).agg(*gold_aggregates())


def gold_partial_aggregates() -> list[Column]:
    """Return partial aggregates over silver rows that, unlike a mean, can be summed later."""
    return [
        F.sum("avg_value").alias("mean_sum"),
        count("avg_value").alias("mean_count"),
        F.sum("event_count").alias("total_events"),
    ]


def deduplicate_users(gold: DataFrame) -> DataFrame:
    """Deduplicate gold to one row per user. Republishing only ever creates exact duplicates."""
    return gold.select(*schemas.GOLD_COLUMNS).distinct()


def merge_gold(published_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert new gold rows into published gold, retaining users whose windows no longer exist.

    ``action`` records whether a user was inserted, updated or kept; ``old_revenue`` and
    ``old_events`` hold the previously published values.
    """
    existing_df = deduplicate_users(published_df).toDF(
        "user_id", "old_revenue", "old_events"
    )
    joined_df = join_null_safe(
        updates_df.withColumn("_fresh", lit(True)),
        existing_df.withColumn("_published", lit(True)),
        ["user_id"],
        "full",
    )
    is_retained = isnull("_fresh")
    is_inserted = isnull("_published")
    return joined_df.select(
        "user_id",
        when(is_retained, col("old_revenue"))
        .otherwise(col("total_revenue"))
        .alias("total_revenue"),
        when(is_retained, col("old_events"))
        .otherwise(col("total_events"))
        .alias("total_events"),
        when(is_retained, "kept")
        .when(is_inserted, "inserted")
        .otherwise("updated")
        .alias("action"),
        "old_revenue",
        "old_events",
    )


def compare_revenue_definitions(
    events: DataFrame, windowing: Windowing = DEFAULT
) -> DataFrame:
    """Compare gold's mean of window means with each user's event mean and sum of finite values."""
    windows_df = (
        filter_timed_events(events.filter(is_finite("value")))
        .groupBy(windowing.window(), "user_id")
        .agg(count("*").alias("events"), F.sum("value").alias("total"))
    )
    return windows_df.groupBy("user_id").agg(
        F.sum("events").alias("valued_events"),
        count("*").alias("windows"),
        avg(col("total") / col("events")).alias("window_mean"),
        (F.sum("total") / F.sum("events")).alias("event_mean"),
        F.sum("total").alias("value_sum"),
    )


def compare_window_sizes(
    events: DataFrame, sizes: Sequence[int], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute each user's gold metrics and silver row count for every window size, in seconds.

    Events are pre-aggregated in one pass into panes as long as the GCD of the sizes. The panes are
    partitioned by user and by a span as long as the LCM, so all window sizes share one shuffle.
    Events are counted first to size that shuffle. Spark would size it by compressed bytes, a poor
    proxy for the number of windows per task, so its default is only used for small inputs.
    """
    num_events = events.count()
    num_partitions_arg = (
        [compute_num_tasks(events.sparkSession, num_events, rows_per_task)]
        if num_events > rows_per_task
        else []
    )
    pane_seconds = math.gcd(*sizes)
    pane_start = period_number("event_time", pane_seconds) * pane_seconds
    panes_df = (
        events.filter(isnotnull("event_time"))
        .groupBy("user_id", pane_start.alias("second"))
        .agg(
            F.sum("value").alias("total"),
            count("value").alias("valued"),
            count("*").alias("n"),
        )
    )
    silver = (
        panes_df.withColumn(
            "span", col("second") - pmod("second", lit(math.lcm(*sizes)))
        )
        .repartition(*num_partitions_arg, "user_id", "span")
        .withColumn("window_seconds", explode(lit(list(sizes))))
        .withColumn("start", col("second") - pmod("second", "window_seconds"))
        .groupBy("user_id", "span", "window_seconds", "start")
        .agg(
            try_divide(F.sum("total"), F.sum("valued")).alias("avg_value"),
            F.sum("n").alias("event_count"),
        )
    )
    return silver.groupBy("window_seconds", "user_id").agg(
        count("*").alias("silver_rows"), *gold_aggregates()
    )
