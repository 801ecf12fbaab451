"""Data quality checks for silver: rows that gold would double-count, and gaps in time coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from adstrata import schemas
from adstrata.functions.numbers import is_finite, sum_or_zero
from adstrata.functions.times import (
    DAY,
    duration_seconds,
    period_number,
    seconds_between,
    utc_date,
)
from adstrata.operators.joins import LookupTable
from adstrata.operators.ordering import with_running_aggregate
from adstrata.operators.windows import filter_bounded_windows, flatten_window

_BOUND_COLUMNS = ("window_start", "window_end")


def audit_windows(silver: DataFrame) -> DataFrame:
    """Count replayed rows, conflicting keys and unusable means per day and window size.

    A replayed row is an exact duplicate of another. A (window, user) key conflicts if it is
    stored with different metric values.
    """
    row_count = col("count")
    versions_df = (
        filter_bounded_windows(silver).groupBy(*schemas.SILVER_COLUMNS).count()
    )
    key_stats_df = versions_df.groupBy(*schemas.SILVER_KEY).agg(
        F.sum(row_count).alias("rows"),
        count("*").alias("versions"),
        F.sum((row_count - 1) * col("event_count")).alias("replayed_events"),
        F.sum(when(~is_finite("avg_value"), row_count)).alias("unusable_means"),
    )
    return key_stats_df.groupBy(
        utc_date("window.start").alias("window_date"),
        seconds_between("window.start", "window.end").alias("window_seconds"),
    ).agg(
        F.sum("rows").alias("stored_rows"),
        count("*").alias("window_keys"),
        F.sum(col("rows") - col("versions")).alias("replayed_rows"),
        sum_or_zero("replayed_events").alias("replayed_events"),
        count_if(col("versions") > 1).alias("conflicting_keys"),
        sum_or_zero("unusable_means").alias("unusable_means"),
    )


def find_overlaps(silver: DataFrame) -> DataFrame:
    """Find windows that overlap others of the same user, with overlapping window and event counts.

    Usually a single job writes a single window size, so the distinct bounds are checked first,
    across all users. Only rows whose bounds overlap some other bounds are shuffled by user.
    """
    windows_df = _get_valid_windows(silver)
    overlap_lookup = LookupTable(
        _count_overlaps(windows_df, []).select(*_BOUND_COLUMNS), _BOUND_COLUMNS
    )
    return _count_overlaps(overlap_lookup.join(windows_df, "left_semi"), ["user_id"])


def _count_overlaps(windows_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count overlaps with a sweep line, avoiding a pairwise self-join.

    A window's overlap count is the windows started before its end, minus those ended by its start,
    minus itself. Both terms are running sums over the boundaries, with ends sorted before starts.
    """
    window_totals_df = windows_df.groupBy(*group_cols, *_BOUND_COLUMNS).agg(
        F.sum("event_count").alias("event_count")
    )
    start_flag = col("opens")
    boundaries_df = window_totals_df.withColumn(
        "opens", explode(lit([0, 1]))
    ).withColumns(
        {
            "at": when(start_flag == 1, col("window_start")).otherwise(
                col("window_end")
            ),
            "closes": 1 - start_flag,
            "opening_events": start_flag * col("event_count"),
            "closing_events": (1 - start_flag) * col("event_count"),
        }
    )
    running_sum_cols = {
        "started": "opens",
        "ended": "closes",
        "started_events": "opening_events",
        "ended_events": "closing_events",
    }
    day = period_number("at", DAY)
    running_sums_df = with_running_aggregate(
        boundaries_df,
        F.sum,
        running_sum_cols,
        group=group_cols,
        order=["at", "opens"],
        block=day,
    )

    def sum_overlapping(started_col: str, ended_col: str) -> Column:
        return F.sum(when(start_flag == 1, -col(ended_col)).otherwise(col(started_col)))

    overlapping_events = sum_overlapping("started_events", "ended_events") - col(
        "event_count"
    )
    return (
        running_sums_df.groupBy(*window_totals_df.columns)
        .agg(
            (sum_overlapping("started", "ended") - 1).alias("overlapping_windows"),
            overlapping_events.alias("overlapping_events"),
        )
        .filter(col("overlapping_windows") > 0)
    )


def find_outages(silver: DataFrame, at_least: str = "30 minutes") -> DataFrame:
    """Find gaps of ``at_least`` or longer that no window of any user covers.

    Windows that start less than ``at_least`` apart can't have such a gap between them, so silver
    is aggregated to one row per period of that length and only those rows are scanned in order.
    """
    min_gap_seconds = duration_seconds(at_least)
    periods_df = (
        _get_valid_windows(silver)
        .groupBy(period_number("window_start", min_gap_seconds))
        .agg(F.min("window_start").alias("gap_end"), F.max("window_end").alias("reach"))
    )
    preceding_window = Window.orderBy("gap_end").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        periods_df.select(
            F.max("reach").over(preceding_window).alias("gap_start"), "gap_end"
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_seconds") >= min_gap_seconds)
    )


def _get_valid_windows(silver: DataFrame) -> DataFrame:
    return flatten_window(silver).filter(col("window_start") < col("window_end"))
