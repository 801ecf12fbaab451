"""Approximate aggregates from bounded-size sketches, and deterministic user sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    window,
    xxhash64,
)

from adstrata.functions.numbers import is_finite
from adstrata.functions.times import utc_date
from adstrata.operators.windows import with_watermark

# 2**14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
_USER_SKETCH_BITS = 14
# The rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY of the row count.
_QUANTILE_ACCURACY = 2_000
# With this many counters, the error in a user's estimated count is under 0.05% of the row count.
_TRACKED_USERS = 6_000
# Per-task frequency sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def user_sketch() -> Column:
    """Return an aggregate that builds a HyperLogLog sketch of the non-null user IDs."""
    return hll_sketch_agg(col("user_id").cast("bigint"), _USER_SKETCH_BITS)


def estimated_users(sketch: Column | str) -> Column:
    """Estimate the distinct user count of a sketch, independent of insertion order."""
    # Union the sketch with itself, because an unmerged sketch uses an order-dependent estimator.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return each UTC day's exact count of ``events`` with a user ID, and a user ``sketch``."""
    return (
        events.dropna(subset=["user_id", "event_time"])
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(count("*").alias("events"), user_sketch().alias("sketch"))
    )


def estimate_active_users(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active users using only the daily sketches."""
    is_same_day = col("days_later") == 0
    merged_df = (
        daily_sketches_df.withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy(date_add("event_date", col("days_later")).alias("event_date"))
        .agg(
            F.sum(when(is_same_day, col("events"))).alias("events"),
            hll_union_agg(when(is_same_day, col("sketch"))).alias("day"),
            hll_union_agg("sketch").alias("week"),
        )
    )
    return merged_df.filter(isnotnull("events")).select(
        "event_date",
        "events",
        estimated_users("day").alias("day_users"),
        estimated_users("week").alias("week_users"),
    )


def estimate_hourly_reach(
    events: DataFrame, watermark_delay: str = "10 minutes"
) -> DataFrame:
    """Count events and estimate users per hour. Streaming state is one sketch per open window."""
    return (
        with_watermark(events, watermark_delay)
        .groupBy(window("event_time", "1 hour"))
        .agg(count("*").alias("events"), user_sketch().alias("sketch"))
        .select(
            col("window.start").alias("hour_start"),
            "events",
            estimated_users("sketch").alias("users"),
        )
    )


def daily_value_quantiles(events: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the finite values, with one row per UTC day and percent."""
    quantiles = [percent / 100 for percent in percents]
    daily_df = (
        events.filter(isnotnull("event_time") & is_finite("value"))
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("valued_events"),
            percentile_approx("value", quantiles, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    percent_estimates = inline(arrays_zip(lit(list(percents)), "estimates")).alias(
        "percent", "estimate"
    )
    return daily_df.select("*", percent_estimates).select(
        "event_date", "percent", "valued_events", "estimate"
    )


def frequent_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Find heavy hitters in one pass: users with at least ``share`` of the non-anonymous events.

    Only sketches are shuffled. Counts are approximate, so the threshold is 75% of ``share``: every
    user at or above ``share`` is reported, and no user below half of it.
    """
    if not 0.002 <= share <= 1:
        raise ValueError("the sketch can only resolve shares from 0.002 to 1")
    partial_sketches_df = (
        events.filter(isnotnull("user_id"))
        .withColumn("merge_group", pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .groupBy("merge_group")
        .agg(
            count("*").alias("events"),
            expr(f"approx_top_k_accumulate(user_id, {_TRACKED_USERS})").alias("sketch"),
        )
    )
    # A global combine fails on empty input; grouping by a constant returns no rows instead.
    merged_df = partial_sketches_df.groupBy(lit(True)).agg(
        F.sum("events").alias("all_events"),
        expr(f"approx_top_k_combine(sketch, {_TRACKED_USERS})").alias("sketch"),
    )
    top_users = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    return merged_df.select(
        inline(top_users).alias("user_id", "estimated_events"), "all_events"
    ).filter(col("estimated_events") >= 0.75 * share * col("all_events"))


def sample_users(rows: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Return all rows for about ``share`` of the users, sampled by hash of user ID and ``seed``."""
    normalized_hash = xxhash64(col("user_id").cast("bigint"), lit(seed)) / 2.0**64 + 0.5
    return rows.filter(isnotnull("user_id") & (normalized_hash <= share))
