"""Event deduplication, arrival delay profiling and late-event reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, when

from adstrata.functions.numbers import sum_or_zero
from adstrata.functions.times import micros_between, utc_date
from adstrata.operators.ordering import (
    build_coarse_histogram,
    compute_exact_percentiles,
)
from adstrata.operators.windows import Windowing, window_metrics
from adstrata.sources.scratch import materialize


def drop_resent(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ``received_at`` and the number of ``copies``.

    Events have no ID, so the deduplication key is user, value and event time. Rows with a null
    event time can't be distinguished and are dropped.
    """
    return (
        events.filter(isnotnull("event_time"))
        .groupBy("user_id", "value", "event_time")
        .agg(F.min("received_at").alias("received_at"), count("*").alias("copies"))
    )


def delay_profile(
    events: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact arrival delay percentiles, in microseconds, for each arrival date."""
    delays = events.filter(isnotnull("event_time")).select(
        utc_date("received_at").alias("arrival_date"),
        micros_between("event_time", "received_at").alias("delay"),
    )
    histogram = materialize(build_coarse_histogram(delays, "arrival_date", "delay"))
    daily_stats = histogram.groupBy("arrival_date").agg(
        F.sum("size").alias("events"),
        sum_or_zero(when(col("high") < 0, col("size"))).alias("early_events"),
        F.max("high").alias("max_us"),
    )
    percentile_columns = {
        f"p{p}_us": F.max(when(col("percent") == p, col("delay"))) for p in percents
    }
    percentiles = (
        compute_exact_percentiles(delays, "arrival_date", "delay", percents, histogram)
        .groupBy("arrival_date")
        .agg(*(column.alias(name) for name, column in percentile_columns.items()))
    )
    return daily_stats.join(percentiles, "arrival_date").select(
        "arrival_date", "events", "early_events", *percentile_columns, "max_us"
    )


def reconcile(
    events: DataFrame,
    windowing: Windowing,
    *,
    silver: DataFrame,
    late_events: DataFrame,
    watermark: Column,
) -> DataFrame:
    """Reconcile each user's events: written to silver, dropped as late, or in an open window.

    ``silver``, ``late_events`` and ``watermark`` come from the streaming job. The three counts sum
    to ``batch_events``, recomputed from ``events``, only if no events were lost or duplicated.
    """
    sources = {
        "batch": window_metrics(events, windowing),
        "silver": silver,
        "late": window_metrics(late_events, windowing),
    }
    labelled_sources = (
        df.withColumn("record", lit(name)) for name, df in sources.items()
    )

    def get_source_column(source: str, column: str) -> Column:
        return when(col("record") == source, col(column))

    open_event_count = when(
        col("window.end") > watermark, get_source_column("batch", "event_count")
    )
    return (
        reduce(DataFrame.unionByName, labelled_sources)
        .groupBy("user_id")
        .agg(
            *(
                sum_or_zero(get_source_column(name, "event_count")).alias(
                    f"{name}_events"
                )
                for name in sources
            ),
            sum_or_zero(open_event_count).alias("open_events"),
            avg(get_source_column("batch", "avg_value")).alias("batch_revenue"),
            avg(get_source_column("silver", "avg_value")).alias("stream_revenue"),
        )
    )
