"""Data quality checks for topic messages. They surface the errors that decoding turns into nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    unix_micros,
    when,
)

from adstrata.functions import payloads
from adstrata.functions.numbers import is_finite, sum_or_zero
from adstrata.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    duration_seconds,
    floor_time,
)
from adstrata.operators.codec import decode_messages, repair_messages
from adstrata.schemas import MESSAGE_COLUMNS, RAW_COLUMNS

# How far a producer's clock may run ahead of the broker's.
CLOCK_SKEW_TOLERANCE = "10 minutes"


def is_undecodable() -> Column:
    """Return true if every decoded field of a message is null."""
    return isnull("user_id") & isnull("value") & isnull("event_time")


def is_future_dated(tolerance: str = CLOCK_SKEW_TOLERANCE) -> Column:
    """Return true if event time exceeds broker time by more than ``tolerance``. Never null."""
    max_event_micros = (
        unix_micros("broker_time") + duration_seconds(tolerance) * MICROS_PER_SECOND
    )
    return coalesce(unix_micros("event_time") > max_event_micros, lit(False))


def with_rejection_reason(
    decoded_df: DataFrame, tolerance: str = CLOCK_SKEW_TOLERANCE
) -> DataFrame:
    """Add ``reason``: the first validation rule a decoded message fails, or null if it is valid."""
    reason = (
        when(is_undecodable(), "undecodable")
        .when(isnull("event_time"), "no_time")
        .when(is_future_dated(tolerance), "future_time")
        .when(isnull("user_id"), "no_user")
        .when(~is_finite("value"), "bad_value")
    )
    return decoded_df.withColumn("reason", reason)


def recover_messages(
    quarantined: DataFrame, tolerance: str = CLOCK_SKEW_TOLERANCE
) -> DataFrame:
    """Repair quarantined messages and return those that pass validation, with their event fields.

    The result can be merged into silver as a backfill to correct a producer error.
    """
    validated_df = with_rejection_reason(
        repair_messages(quarantined.select(*MESSAGE_COLUMNS)), tolerance
    )
    return validated_df.filter(isnull("reason")).drop("reason", *RAW_COLUMNS)


def hourly_quality(messages: DataFrame) -> DataFrame:
    """Count messages, payload bytes and null or non-finite fields per hour of broker time."""
    return (
        decode_messages(messages.withColumn("_bytes", octet_length("payload")))
        .groupBy(floor_time("broker_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            sum_or_zero("_bytes").alias("payload_bytes"),
            count_if(isnull("user_id")).alias("null_user"),
            count_if(isnull("value")).alias("null_value"),
            count_if(isnull("event_time")).alias("null_time"),
            count_if(is_undecodable()).alias("undecodable"),
            count_if(isnotnull("value") & ~is_finite("value")).alias("nonfinite_value"),
        )
    )


def keys_in_use(messages: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type: count, first/last seen and whether declared."""
    key_types = explode(payloads.key_types(col("payload"))).alias("field", "json_type")
    return (
        messages.select("broker_time", key_types)
        .groupBy("field", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("declared", col("field").isin(*payloads.DECLARED_KEYS))
    )


def audit_offsets(messages: DataFrame, block_offsets: int = 1 << 20) -> DataFrame:
    """Report each topic partition's message share, offset gaps and out-of-order timestamps.

    A partition is far too large to sort in one task, so adjacent messages are compared within
    blocks of ``block_offsets`` offsets. Each block is then reduced to a single offset range, and
    the same comparison is applied to adjacent blocks.
    """
    message_ranges_df = messages.select(
        "partition_id",
        expr(f"msg_offset div {block_offsets}").alias("block"),
        lit(1).alias("messages"),
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
        lit(0).alias("gaps"),
        col("broker_time").alias("first_time"),
        col("broker_time").alias("last_time"),
        lit(0).alias("time_reversals"),
    )
    partition_ranges_df = _merge_offset_ranges(
        _merge_offset_ranges(message_ranges_df, "partition_id", "block"), "partition_id"
    )
    expected_count = col("last_offset") - col("first_offset") + 1
    return partition_ranges_df.select(
        "partition_id",
        "messages",
        "first_offset",
        "last_offset",
        "gaps",
        (expected_count - col("messages")).alias("missing_offsets"),
        "time_reversals",
        (col("messages") / messages.select(count("*")).scalar()).alias("share"),
    )


def _merge_offset_ranges(ranges_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge each group's offset ranges, adding the gaps and time reversals at their boundaries."""
    offset_window = Window.partitionBy(*group_cols).orderBy("first_offset")
    boundary_checks = {
        "_gap": col("first_offset") > lag("last_offset").over(offset_window) + 1,
        "_reversal": col("first_time") < lag("last_time").over(offset_window),
    }
    return (
        ranges_df.withColumns(boundary_checks)
        .groupBy(*group_cols)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + count_if("_gap")).alias("gaps"),
            min_by("first_time", "first_offset").alias("first_time"),
            max_by("last_time", "last_offset").alias("last_time"),
            (F.sum("time_reversals") + count_if("_reversal")).alias("time_reversals"),
        )
    )
