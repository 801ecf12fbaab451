"""Gold to report: summary totals and rankings. Gold is never collected to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    row_number,
    struct,
    try_divide,
)

from adstrata.functions.numbers import (
    format_dollars,
    is_finite,
    nan_to_null,
    sum_or_zero,
)
from adstrata.functions.times import utc_date
from adstrata.operators.ordering import (
    sort_with_salt,
    get_top_n_per_group,
    with_global_row_number,
)
from adstrata.operators.rollup import deduplicate_users, gold_aggregates
from adstrata.operators.windows import filter_bounded_windows


def revenue_sort_order() -> list[Column]:
    """Return the sort order for all rankings: revenue descending, then user ID, nulls last."""
    return [desc_nulls_last("total_revenue"), asc_nulls_last("user_id")]


def headline(gold: DataFrame) -> DataFrame:
    """Summarize gold in one row: a ``has_data`` flag, user count, and revenue and event totals.

    Null and NaN revenues are skipped, so that a single user can't invalidate the total.
    """
    totals_df = gold.agg(
        F.count("*").alias("users"),
        sum_or_zero(nan_to_null("total_revenue")).alias("all_revenue"),
        sum_or_zero("total_events").cast("bigint").alias("all_events"),
    )
    return totals_df.select(
        (col("users") > 0).alias("has_data"),
        "users",
        "all_revenue",
        format_dollars("all_revenue").alias("all_revenue_text"),
        "all_events",
    )


def rank_users(gold: DataFrame) -> DataFrame:
    """Add each gold row's ``position`` by revenue. NaN revenues become null."""
    return with_global_row_number(
        _nullify_nan_revenue(gold), *revenue_sort_order(), asc("total_events")
    ).drop("of_rows")


def with_summary_totals(ranked_df: DataFrame) -> DataFrame:
    """Add the summary totals to every row, for clients that display a single table."""
    total_cols = ("all_revenue", "all_revenue_text", "all_events")
    totals = headline(ranked_df).select(struct(*total_cols)).scalar()
    return ranked_df.withColumn("_totals", totals).select(
        *ranked_df.columns, "_totals.*"
    )


def get_revenue_series(gold: DataFrame) -> DataFrame:
    """Return the chart series: every row's ``user_id`` and ``total_revenue``, in ranking order."""
    return sort_with_salt(
        _nullify_nan_revenue(gold).select("user_id", "total_revenue"),
        *revenue_sort_order(),
    )


def leading_users(gold: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` distinct users by revenue. Rows are numbered after the limit."""
    users_df = _nullify_nan_revenue(gold).select("user_id", "total_revenue").distinct()
    top_users_df = users_df.orderBy(*revenue_sort_order()).limit(count)
    return top_users_df.select(
        row_number().over(Window.orderBy(*revenue_sort_order())).alias("position"), "*"
    )


def daily_leading_users(silver: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` users by revenue for each UTC day, based on window start."""
    daily_df = (
        filter_bounded_windows(silver)
        .groupBy(utc_date("window.start").alias("window_date"), "user_id")
        .agg(*gold_aggregates())
        .dropna(subset="total_revenue")
    )
    return get_top_n_per_group(daily_df, "window_date", revenue_sort_order(), count)


def revenue_deciles(gold: DataFrame) -> DataFrame:
    """Group users with finite revenue into deciles, each with its cumulative revenue share."""
    ranked_df = with_global_row_number(
        deduplicate_users(gold).filter(is_finite("total_revenue")),
        *revenue_sort_order(),
    )
    decile = expr("1 + 10 * (position - 1) div of_rows").cast("int")
    deciles_df = ranked_df.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("users"),
        F.sum("total_revenue").alias("revenue"),
        F.sum("total_events").alias("events"),
        F.min("total_revenue").alias("min_revenue"),
    )
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = try_divide(
        F.sum("revenue").over(running_window), F.sum("revenue").over(full_window)
    )
    return deciles_df.withColumn("cumulative_share", cumulative_share)


def _nullify_nan_revenue(gold: DataFrame) -> DataFrame:
    return gold.withColumn("total_revenue", nan_to_null("total_revenue"))
