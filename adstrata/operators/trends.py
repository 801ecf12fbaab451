"""Time series aggregations of silver and events by hour, day and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from adstrata import schemas
from adstrata.functions.numbers import (
    finite_or_null,
    sum_or_zero,
    effective_weight,
    weighted_mean,
)
from adstrata.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    duration_seconds,
    floor_time,
    period_number,
    utc_date,
    utc_week,
)
from adstrata.operators.joins import LookupTable
from adstrata.operators.rollup import gold_aggregates, gold_partial_aggregates
from adstrata.operators.windows import filter_bounded_windows
from adstrata.sources.scratch import materialize

# Trailing metrics are computed in time blocks of this many spans.
_SPANS_PER_BLOCK = 24


def hourly_silver(silver: DataFrame) -> DataFrame:
    """Aggregate windows of any size to one row per user and start hour.

    Replayed rows are deduplicated. The mean is over finite window means, weighted by event count.
    """
    return (
        filter_bounded_windows(silver)
        .select(*schemas.SILVER_COLUMNS)
        .distinct()
        .groupBy(floor_time("window.start", HOUR).alias("hour_start"), "user_id")
        .agg(
            count("*").alias("source_rows"),
            F.sum("event_count").alias("event_count"),
            weighted_mean(finite_or_null("avg_value"), "event_count").alias(
                "avg_value"
            ),
        )
    )


def gold_versions(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's gold metrics as of the end of each active day.

    A version applies from ``valid_from`` until ``valid_to``, which is null for the current one.
    Silver is aggregated by day first, so even the most active user has at most one row per day.
    """
    daily_df = (
        filter_bounded_windows(silver)
        .groupBy("user_id", utc_date("window.start").alias("valid_from"))
        .agg(*gold_partial_aggregates())
    )
    running_window = Window.partitionBy("user_id").orderBy("valid_from")
    revenue = try_divide(
        F.sum("mean_sum").over(running_window), F.sum("mean_count").over(running_window)
    )
    return daily_df.select(
        "user_id",
        "valid_from",
        lead("valid_from").over(running_window).alias("valid_to"),
        revenue.alias("total_revenue"),
        F.sum("total_events").over(running_window).alias("total_events"),
    )


def week_over_week(silver: DataFrame) -> DataFrame:
    """Compare each user's weekly revenue, event count and rank by events with the prior week.

    To avoid sorting users, ranks are derived from a histogram of the week's event totals. The
    histogram stays small because ``d`` distinct totals require about ``d * d / 2`` events.
    """
    weekly_df = materialize(
        _with_week_start(silver)
        .groupBy("week_start", "user_id")
        .agg(*gold_aggregates())
    )
    join_keys = ["week_start", "total_events"]
    rank_window = Window.partitionBy("week_start").orderBy(desc("total_events"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks_df = (
        weekly_df.groupBy(*join_keys)
        .count()
        .select(*join_keys, rank.alias("events_rank"))
    )

    user_window = Window.partitionBy("user_id").orderBy("week_start")
    is_consecutive_week = lag("week_start").over(user_window) == date_sub(
        "week_start", 7
    )
    lag_cols = {
        "prior_revenue": "total_revenue",
        "prior_events": "total_events",
        "prior_rank": "events_rank",
    }
    ranked_df = LookupTable(ranks_df, join_keys).join(weekly_df)
    return ranked_df.withColumns(
        {
            name: when(is_consecutive_week, lag(source_col).over(user_window))
            for name, source_col in lag_cols.items()
        }
    )


def trailing_figures(silver: DataFrame, span: str = "1 hour") -> DataFrame:
    """Compute row count, event count and mean over the trailing ``span`` per user and window end.

    Each user's series is partitioned into time blocks that are computed independently. Rows within
    ``span`` of a block's end are replicated to the next block, whose first results depend on them.
    """
    span_seconds = duration_seconds(span)
    finite_mean = finite_or_null("avg_value")
    window_totals_df = (
        filter_bounded_windows(silver)
        .groupBy("user_id", col("window.end").alias("window_end"))
        .agg(
            count("*").alias("rows"),
            F.sum("event_count").alias("events"),
            F.sum(finite_mean * col("event_count")).alias("weighted"),
            F.sum(effective_weight(finite_mean, "event_count")).alias("weight"),
        )
        .withColumn("micros", unix_micros("window_end"))
    )
    lookback_micros = span_seconds * MICROS_PER_SECOND - 1
    source_block = period_number("window_end", _SPANS_PER_BLOCK * span_seconds)
    last_frame_end = timestamp_micros(col("micros") + lookback_micros)
    last_block = period_number(last_frame_end, _SPANS_PER_BLOCK * span_seconds)
    trailing_window = (
        Window.partitionBy("user_id", "block")
        .orderBy("micros")
        .rangeBetween(-lookback_micros, 0)
    )
    trailing_sums = {
        name: F.sum(name).over(trailing_window)
        for name in ("rows", "events", "weighted", "weight")
    }
    return (
        window_totals_df.withColumn(
            "block", explode(sequence(source_block, last_block))
        )
        .select(
            "user_id",
            "window_end",
            "block",
            trailing_sums["rows"].alias("trailing_rows"),
            trailing_sums["events"].alias("trailing_events"),
            try_divide(trailing_sums["weighted"], trailing_sums["weight"]).alias(
                "trailing_mean"
            ),
        )
        .filter(col("block") == source_block)
        .drop("block")
    )


def retention_cohorts(silver: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week and compute each cohort's weekly retention."""
    users_df = (
        _with_week_start(silver)
        .groupBy("user_id")
        .agg(collect_set("week_start").alias("weeks"))
    )
    active_weeks_df = users_df.select(
        array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    # Every user is active in their first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks_df.groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def traffic_by_period(events: DataFrame) -> DataFrame:
    """Count events and exact distinct users and sum finite values by hour, by day and overall.

    Each grain is rolled up per user from the next finer one, so the events are shuffled only once.
    """
    additive_cols = ("events", "value_sum")
    per_user_df = events.filter(isnotnull("event_time")).select(
        col("event_time").alias("period_start"),
        "user_id",
        lit(1).alias("events"),
        finite_or_null("value").alias("value_sum"),
    )
    aggregates = [
        sum_or_zero("events").alias("events"),
        sum_or_zero(when(isnull("user_id"), col("events"))).alias("anonymous_events"),
        count("user_id").alias("users"),
        sum_or_zero("value_sum").alias("value_sum"),
    ]
    summary_df = None
    for grain, seconds in (("hour", HOUR), ("day", DAY), ("all", None)):
        period_cols = (
            [floor_time("period_start", seconds).alias("period_start")]
            if seconds
            else []
        )
        per_user_df = per_user_df.groupBy(*period_cols, "user_id").agg(
            *(F.sum(name).alias(name) for name in additive_cols)
        )
        grouped = (
            per_user_df.groupBy("period_start") if seconds else per_user_df.groupBy()
        )
        grain_df = grouped.agg(*aggregates).select(lit(grain).alias("grain"), "*")
        summary_df = (
            grain_df
            if summary_df is None
            else summary_df.unionByName(grain_df, allowMissingColumns=True)
        )
    return summary_df


def _with_week_start(silver: DataFrame) -> DataFrame:
    identified_df = filter_bounded_windows(silver).filter(isnotnull("user_id"))
    return identified_df.withColumn("week_start", utc_week("window.start"))
