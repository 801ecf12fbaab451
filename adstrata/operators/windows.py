"""Aggregate events into silver: the mean value and event count per key and time window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    window_time,
)
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from adstrata.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    duration_seconds,
    parse_timestamp,
)
from adstrata.operators.columns import with_struct_fields

_LAST_USABLE_SECOND = 2**63 // MICROS_PER_SECOND - 366 * DAY


@dataclass(frozen=True)
class Windowing:
    """Event-time window and watermark configuration.

    Windows are half-open and epoch-aligned. They are tumbling unless ``slide`` makes them overlap.
    A stream closes a window once it has seen an event ``delay`` past the window's end. Batch
    queries have no late rows, so ``delay`` doesn't affect them.
    """

    size: str = "1 minute"
    delay: str = "1 minute"
    slide: str | None = None

    def __post_init__(self) -> None:
        duration_seconds(self.delay)
        if not 0 < self.slide_seconds <= self.size_seconds:
            raise ValueError(
                f"windows need a positive size and slide, with no gaps: {self}"
            )

    @property
    def size_seconds(self) -> int:
        return duration_seconds(self.size)

    @property
    def slide_seconds(self) -> int:
        return duration_seconds(self.slide or self.size)

    def window(self, time: str = "event_time") -> Column:
        """Return the ``window`` struct column. Selecting it drops rows with a null timestamp."""
        return F.window(time, self.size, self.slide)


DEFAULT = Windowing("1 minute", "1 minute")
LOW_LATENCY = Windowing("30 seconds", "30 seconds")
PRODUCTION = Windowing("5 minutes", "10 minutes")
PROFILES = (LOW_LATENCY, DEFAULT, PRODUCTION)


def with_event_time(events: DataFrame, time: str = "event_time") -> DataFrame:
    """Convert ``time`` to a timestamp, defaulting to UTC. Unparseable strings become null."""
    data_type = events.schema[time].dataType
    if isinstance(data_type, TimestampType):
        return events
    if not isinstance(data_type, StringType | TimestampNTZType | DateType):
        raise TypeError(
            f"column {time} must hold timestamps or text, not {data_type.simpleString()}"
        )
    parsed = struct(parse_timestamp(col(time).cast("string")).alias("_instant"))
    return (
        with_struct_fields(events, parsed)
        .withColumn(time, col("_instant"))
        .drop("_instant")
    )


def filter_timed_events(events: DataFrame, time: str = "event_time") -> DataFrame:
    """Convert ``time`` to a timestamp and drop the events where it is null.

    Window bounds overflow at the minimum and maximum timestamps, so one such message would fail
    a stream on every restart. These timestamps, 292,000 years away, are clamped by up to a year.
    """
    min_time, max_time = (
        timestamp_seconds(lit(sign * _LAST_USABLE_SECOND)) for sign in (-1, 1)
    )
    timed_events = with_event_time(events, time).filter(isnotnull(time))
    return timed_events.withColumn(time, least(greatest(time, min_time), max_time))


def with_watermark(
    events: DataFrame, delay: str, time: str = "event_time"
) -> DataFrame:
    """Apply :func:`filter_timed_events` and, for streaming input, set a watermark on ``time``."""
    timed_events = filter_timed_events(events, time)
    return (
        timed_events.withWatermark(time, delay)
        if timed_events.isStreaming
        else timed_events
    )


def silver_aggregates(value: str = "value", count_values: bool = False) -> list[Column]:
    """Return aggregate expressions for the mean of non-null values and the count of all events.

    ``count_values`` adds the non-null value count, which allows means to be merged exactly.
    """
    aggregates = [avg(value).alias("avg_value"), count("*").alias("event_count")]
    return (
        [*aggregates, count(value).alias("value_count")] if count_values else aggregates
    )


def window_metrics(
    events: DataFrame,
    windowing: Windowing = DEFAULT,
    *,
    key: str = "user_id",
    value: str = "value",
    time: str = "event_time",
    count_values: bool = False,
) -> DataFrame:
    """Aggregate a table or stream into silver (``window``, key, ``avg_value``, ``event_count``).

    Events without a timestamp are dropped, and null keys form their own group. Partial aggregation
    runs before the shuffle, so a hot key shuffles one row per window and task, not one per event.
    """
    return (
        with_watermark(events.select(key, value, time), windowing.delay, time)
        .groupBy(windowing.window(time), key)
        .agg(*silver_aggregates(value, count_values))
    )


def distinct_window_metrics(
    events: DataFrame,
    windowing: Windowing = DEFAULT,
    *,
    count_values: bool = False,
    by_window_time: bool = False,
) -> DataFrame:
    """Aggregate events into silver after deduplicating on user, value and event time.

    A stream keeps an event in state while its window is open, which is exactly as long as a
    duplicate could still be counted. The late-data rule is therefore the same as in regular silver.
    Deduplication uses an aggregation, which unlike streaming ``dropDuplicates`` starts before
    the shuffle, so a retry storm doesn't overload a single task.

    A second shuffle groups the events by window. They are emitted from state out of time order,
    so their window bounds compress poorly; ``by_window_time`` shuffles one timestamp instead of
    both bounds. This produces the same rows but changes the state keys.
    """
    deduplicated = (
        with_watermark(events, windowing.delay)
        .groupBy(windowing.window(), "user_id", "value", unix_micros("event_time"))
        .count()
    )
    aggregates = silver_aggregates(count_values=count_values)
    if by_window_time:
        return _aggregate_by_window_time(deduplicated, windowing, aggregates)
    return deduplicated.groupBy("window", "user_id").agg(*aggregates)


def _aggregate_by_window_time(
    windowed: DataFrame, windowing: Windowing, aggregates: list[Column]
) -> DataFrame:
    """Aggregate by ``window`` and user, using each window's last microsecond as its grouping key."""
    end = timestamp_micros(unix_micros("window_time") + 1)
    start = timestamp_micros(
        unix_micros(end) - windowing.size_seconds * MICROS_PER_SECOND
    )
    bounds = struct(start.alias("start"), end.alias("end"))
    # Spark identifies window columns by metadata, so preserve it for chained streaming aggregations.
    window = bounds.alias("window", metadata=windowed.schema["window"].metadata)
    return (
        windowed.withColumn("window_time", window_time("window"))
        .groupBy("user_id", "window_time")
        .agg(*aggregates)
        .select(window, "*")
        .drop("window_time")
    )


def filter_bounded_windows(silver: DataFrame) -> DataFrame:
    """Return the silver rows whose window start and end are both non-null."""
    return silver.filter(isnotnull("window.start") & isnotnull("window.end"))


def flatten_window(silver: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    return silver.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "*",
    ).drop("window")
