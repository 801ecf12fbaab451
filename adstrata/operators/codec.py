"""Encode and decode event messages. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from adstrata.functions import payloads
from adstrata.operators.columns import with_struct_fields
from adstrata.operators.windows import with_event_time
from adstrata.schemas import EVENT_COLUMNS


def encode_events(events: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Encode each event as a message (``msg_key``, ``payload``) with a null key."""
    payload = payloads.encode_event(col("user_id"), col("value"), col(time_column))
    return with_event_time(events, time_column).select(
        lit(None).cast("binary").alias("msg_key"), payload.alias("payload")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``user_id``, ``value`` and ``event_time`` by strictly parsing each ``payload``.

    Every message produces one row. Missing or mistyped fields are null, and all three are null if
    the payload is not a JSON object, so malformed input never fails the job.
    """
    payload = col("payload")
    parsed = messages.withColumn("_parsed", payloads.parse_noncanonical_fields(payload))
    return with_struct_fields(
        parsed, payloads.decode_event(payload, col("_parsed"))
    ).drop("_parsed")


def decode_leniently(messages: DataFrame) -> DataFrame:
    """Decode like :func:`decode_messages`, but use the repaired event where available."""
    strict_event = struct(
        col("user_id").cast("bigint").alias("user_id"), "value", "event_time"
    )
    fields = when(_may_need_repair(), payloads.parse_top_level_fields(col("payload")))
    parsed = decode_messages(messages).select(
        *messages.columns, strict_event.alias("_strict"), fields.alias("_fields")
    )
    repaired_event = when(
        isnotnull("_fields"), payloads.parse_event_lenient(col("_fields"))
    )
    return with_struct_fields(parsed, coalesce(repaired_event, "_strict")).drop(
        "_strict", "_fields"
    )


def repair_messages(messages: DataFrame) -> DataFrame:
    """Return messages where lenient and strict decoding differ, each with its repaired event.

    Lenient decoding also accepts quoted numbers, case-insensitive keys, 64-bit user IDs, fractional
    epochs and epoch milliseconds. It is slower, so it only runs on messages it could change.
    """
    candidates = decode_messages(messages).filter(_may_need_repair())
    parsed = with_struct_fields(
        candidates.select(*messages.columns, struct(*EVENT_COLUMNS).alias("_strict")),
        struct(payloads.parse_top_level_fields(col("payload")).alias("_fields")),
    ).filter(isnotnull("_fields"))
    return (
        with_struct_fields(parsed, payloads.parse_event_lenient(col("_fields")))
        .filter(~struct(*EVENT_COLUMNS).eqNullSafe(col("_strict")))
        .drop("_strict", "_fields")
    )


def _may_need_repair() -> Column:
    return (
        isnull("user_id")
        | isnull("value")
        | isnull("event_time")
        | (unix_seconds("event_time") >= payloads.EPOCH_MILLIS_THRESHOLD)
    )
