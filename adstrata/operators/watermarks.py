"""Watermark tuning from recorded arrivals: a short delay drops events, a long one adds latency.

Events received within the same ``batch_seconds`` interval are treated as one micro-batch.
Timestamps are handled as epoch microseconds in this module.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    try_divide,
    unix_micros,
    when,
)

from adstrata.functions.numbers import finite_or_null, sum_or_zero
from adstrata.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    duration_seconds,
    period_number,
)
from adstrata.operators.joins import LookupTable
from adstrata.operators.ordering import with_running_aggregate
from adstrata.operators.windows import PROFILES, Windowing
from adstrata.sources.scratch import materialize

_SETTING_COLUMNS = ["window_seconds", "delay_seconds"]
_BATCHES_PER_BLOCK = 10_000


def losses_by_watermark(
    events: DataFrame,
    sizes: Sequence[int],
    delays: Sequence[int],
    batch_seconds: int = MINUTE,
) -> DataFrame:
    """Summarize the late data that each window size and watermark delay (in seconds) would drop.

    Only the small subset of events later than the shortest delay is checked against every setting.
    """
    batched_events = _assign_batches(events, batch_seconds)
    batches = _compute_batch_progress(batched_events)
    setting_cols = _explode_settings(product(sizes, delays))
    losses = (
        batches.join(batched_events)
        .filter(col("time") < col("seen") - min(delays) * MICROS_PER_SECOND)
        .select("*", setting_cols)
        .filter(_closing_time() <= col("seen"))
        .groupBy(*_SETTING_COLUMNS)
        .agg(
            count("*").alias("lost_events"),
            F.sum(finite_or_null("value")).alias("lost_value"),
            count_distinct("user_id").alias("affected_users"),
        )
    )
    totals = batches.table.agg(sum_or_zero("events").alias("timed_events"))
    return (
        totals.select(setting_cols, "timed_events")
        .join(losses, _SETTING_COLUMNS, "left")
        .fillna(0)
    )


def costs_by_watermark(
    events: DataFrame,
    profiles: Sequence[Windowing] = PROFILES,
    batch_seconds: int = MINUTE,
) -> DataFrame:
    """Compute the silver output latency and peak state size for each windowing profile.

    A window is emitted at the end of the first batch containing an event at or after its closing
    time. Latency runs from an event's arrival until then; dropped events and events in windows that
    stay open are excluded. ``peak_state_rows`` is the maximum number of (window, user) state rows
    in any batch. Use it to choose the number of state partitions.
    """
    if any(profile.slide for profile in profiles):
        raise ValueError("costs are worked out for tumbling windows only")
    batched_events = _assign_batches(events, batch_seconds)
    batches = _compute_batch_progress(batched_events)
    settings = sorted({(p.size_seconds, duration_seconds(p.delay)) for p in profiles})
    on_time_events = (
        batches.join(batched_events)
        .select("*", _explode_settings(settings))
        .withColumn("closes_at", _closing_time())
        .filter(isnull("seen") | (col("closes_at") > col("seen")))
    )
    new_state_rows = materialize(_count_new_state_rows(on_time_events, batch_seconds))
    state_lifetimes = materialize(_with_closing_batch(new_state_rows, batches.table))
    return _compute_output_latency(state_lifetimes, batch_seconds).join(
        _compute_peak_state(state_lifetimes), _SETTING_COLUMNS
    )


def _assign_batches(events: DataFrame, batch_seconds: int) -> DataFrame:
    return events.filter(isnotnull("event_time")).select(
        "user_id",
        "value",
        unix_micros("event_time").alias("time"),
        unix_micros("received_at").alias("received"),
        period_number("received_at", batch_seconds).alias("batch"),
    )


def _compute_batch_progress(batched_events: DataFrame) -> LookupTable:
    """Compute each batch's event count, max event time (``newest``) and prior max (``seen``)."""
    batch_stats = materialize(
        batched_events.groupBy("batch").agg(
            F.max("time").alias("newest"), count("*").alias("events")
        )
    )
    progress = with_running_aggregate(
        batch_stats,
        F.max,
        {"seen": "newest"},
        order=["batch"],
        block=_block_id(),
        include_own=False,
    )
    return LookupTable(progress, ["batch"])


def _block_id() -> Column:
    return expr(f"batch div {_BATCHES_PER_BLOCK}")


def _explode_settings(settings: Iterable[tuple[int, int]]) -> Column:
    """Explode each row into one row per (window size, delay) pair."""
    pairs = (struct(lit(size), lit(delay)) for size, delay in settings)
    return inline(array(*pairs)).alias(*_SETTING_COLUMNS)


def _closing_time() -> Column:
    """Return the event time that closes a row's window: the window end plus the watermark delay."""
    size, delay = (
        col(name).cast("bigint") * MICROS_PER_SECOND for name in _SETTING_COLUMNS
    )
    return col("time") - pmod("time", size) + size + delay


def _count_new_state_rows(on_time_events: DataFrame, batch_seconds: int) -> DataFrame:
    """Count the state ``rows`` each batch creates per window, and the events aggregated into them.

    The result size scales with the time range, not the event volume. Arrival times are summed as
    two exact components: the batch number and the time remaining in that batch.
    """
    time_left = _batch_end_micros("batch", batch_seconds) - col("received")
    measures = {"events": lit(1), "batch_sum": col("batch"), "time_left": time_left}
    state_rows = on_time_events.groupBy(*_SETTING_COLUMNS, "closes_at", "user_id").agg(
        F.min("batch").alias("opened_in"),
        F.min("received").alias("first_received"),
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
    )
    return state_rows.groupBy(*_SETTING_COLUMNS, "closes_at", "opened_in").agg(
        count("*").alias("rows"),
        F.min("first_received").alias("first_received"),
        *(F.sum(name).alias(name) for name in measures),
    )


def _batch_end_micros(batch_col: str, batch_seconds: int) -> Column:
    return (col(batch_col) + 1) * batch_seconds * MICROS_PER_SECOND


def _with_closing_batch(new_state_rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``closed_in``: the first batch whose max event time is at or after ``closes_at``.

    Windows and batches are unioned and ordered by descending time, making this a running minimum.
    """
    window_rows = new_state_rows.withColumns(
        {"countdown": -col("closes_at"), "is_window": lit(True)}
    )
    batch_rows = batches.select(
        "batch", (-col("newest")).alias("countdown"), lit(False).alias("is_window")
    )
    timeline = with_running_aggregate(
        window_rows.unionByName(batch_rows, allowMissingColumns=True),
        F.min,
        {"closed_in": "batch"},
        order=["countdown", "is_window"],
        block=expr(f"countdown div {DAY * MICROS_PER_SECOND}"),
    )
    return timeline.filter("is_window").select(*new_state_rows.columns, "closed_in")


def _compute_output_latency(
    state_lifetimes: DataFrame, batch_seconds: int
) -> DataFrame:
    def when_emitted(name: str) -> Column:
        return when(isnotnull("closed_in"), col(name))

    batches_waited = col("closed_in") * col("events") - col("batch_sum")
    total_wait_seconds = (
        batches_waited * float(batch_seconds) + col("time_left") / MICROS_PER_SECOND
    )
    max_wait_micros = _batch_end_micros("closed_in", batch_seconds) - col(
        "first_received"
    )
    return state_lifetimes.groupBy(*_SETTING_COLUMNS).agg(
        sum_or_zero(when_emitted("rows")).alias("silver_rows"),
        sum_or_zero(when_emitted("events")).alias("silver_events"),
        try_divide(F.sum(total_wait_seconds), F.sum(when_emitted("events"))).alias(
            "mean_wait_seconds"
        ),
        (F.max(max_wait_micros) / MICROS_PER_SECOND).alias("max_wait_seconds"),
    )


def _compute_peak_state(state_lifetimes: DataFrame) -> DataFrame:
    """Compute peak state size, counting each row from its opening through its closing batch."""
    additions = struct(col("opened_in").alias("batch"), col("rows").alias("change"))
    evictions = struct(
        (col("closed_in") + 1).alias("batch"), (-col("rows")).alias("change")
    )
    changes = (
        state_lifetimes.select(*_SETTING_COLUMNS, inline(array(additions, evictions)))
        .filter(isnotnull("batch"))
        .groupBy(*_SETTING_COLUMNS, "batch")
        .agg(F.sum("change").alias("change"))
    )
    state_sizes = with_running_aggregate(
        changes,
        F.sum,
        {"held": "change"},
        group=_SETTING_COLUMNS,
        order=["batch"],
        block=_block_id(),
    )
    return state_sizes.groupBy(*_SETTING_COLUMNS).agg(
        F.max("held").alias("peak_state_rows")
    )
