"""Reports on the recorded events and silver, covering metric definitions and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adstrata.operators import arrivals, outliers, report, rollup, trends, watermarks
from adstrata.operators.windows import PROFILES
from adstrata.plans import tables

# The window sizes of the three profiles, in seconds.
WINDOW_SIZES = tuple(profile.size_seconds for profile in PROFILES)


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, returning each with its first arrival time and number of copies.

    Producers retry and events have no ID, so the deduplication key is user, value and event time.
    """
    return arrivals.drop_resent(tables.ad_events(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of event arrival delay.

    The high percentiles show how long the watermark delay needs to be.
    """
    return arrivals.delay_profile(tables.ad_events(spark, data_dir))


def watermark_sweep(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = (30, 60, 600, 3600)
) -> DataFrame:
    """Summarize the late data that each window size and watermark delay would drop.

    Returns one row per pair, with the dropped events, their value and the affected users. Each
    minute of arrivals is treated as one micro-batch.
    """
    return watermarks.losses_by_watermark(
        tables.ad_events(spark, data_dir), WINDOW_SIZES, delays
    )


def watermark_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silver output latency and peak state size for each windowing profile.

    This complements ``watermark_sweep`` by showing the cost of dropping fewer events.
    """
    return watermarks.costs_by_watermark(tables.ad_events(spark, data_dir))


def revenue_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold's revenue metric with each user's event-level mean and sum.

    Gold averages window means, which weights every minute equally regardless of its event count.
    """
    return rollup.compare_revenue_definitions(tables.ad_events(spark, data_dir))


def window_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's gold metrics and silver row count across the profiles' window sizes.

    Longer windows make silver smaller, but they also change the revenue metric.
    """
    return rollup.compare_window_sizes(tables.ad_events(spark, data_dir), WINDOW_SIZES)


def clipped_user_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean value after iterative sigma clipping.

    Refunds and unit errors would dominate a plain mean. Each of up to ten iterations drops values
    more than three standard deviations from the mean.
    """
    return outliers.clipped_means(tables.ad_events(spark, data_dir))


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events, distinct users and summed revenue by hour, by day and overall.

    This gives the report the time dimension that gold lacks. ``grain`` is the aggregation level.
    """
    return trends.traffic_by_period(tables.ad_events(spark, data_dir))


def silver_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up silver's mixed window sizes to one row per user and hour.

    This makes periods with different settings comparable without reading the raw events.
    """
    return trends.hourly_silver(tables.silver_history(spark, data_dir))


def gold_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily history (SCD Type 2) of each user's gold row, which overwrites discard.

    A version is valid from ``valid_from`` until ``valid_to``, so gold can be queried as of any day.
    """
    return trends.gold_versions(tables.silver_history(spark, data_dir))


def top_users_daily(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top users by revenue for each day.

    This applies the report's ranking to each day's windows separately.
    """
    return report.daily_leading_users(tables.silver_history(spark, data_dir), count)


def user_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's revenue, event count and rank week over week.

    The prior metrics are null if the user was inactive in the immediately preceding week.
    """
    return trends.week_over_week(tables.silver_history(spark, data_dir))


def user_trailing_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's trailing one-hour event count and mean value at each of their windows.

    Individual windows are noisy; this smooths them with a mean weighted by event count.
    """
    return trends.trailing_figures(tables.silver_history(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users of each weekly cohort who are active in subsequent weeks.

    A cohort consists of the users who first appear in silver in the same week.
    """
    return trends.retention_cohorts(tables.silver_history(spark, data_dir))
