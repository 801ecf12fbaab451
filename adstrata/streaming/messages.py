"""Streams that retain data the silver job discards: invalid messages and individual events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from adstrata.functions.times import utc_date
from adstrata.operators.codec import decode_messages
from adstrata.operators.message_checks import (
    CLOCK_SKEW_TOLERANCE,
    with_rejection_reason,
)
from adstrata.schemas import RAW_COLUMNS
from adstrata.sources.checkpoints import Checkpoint
from adstrata.streaming import sinks
from adstrata.streaming.runner import RunOptions

ARCHIVE_SCHEMA = (
    "msg_offset bigint, partition_id bigint, broker_time timestamp, "
    "user_id int, value double, event_time timestamp, arrival_date date"
)


def start_archive(
    messages: DataFrame, archive_path: str, options: RunOptions
) -> StreamingQuery:
    """Archive each decoded message once, by arrival date, so that windows can be recomputed.

    Partitioning uses broker time because producer timestamps can be missing or centuries off.
    """
    events = decode_messages(messages).drop(*RAW_COLUMNS)
    archive_df = events.withColumn("arrival_date", utc_date("broker_time"))
    return sinks.append_to_folder(
        archive_df, archive_path, options, partition_by="arrival_date"
    )


def start_validation(
    messages: DataFrame,
    events_path: str,
    quarantine_path: str,
    options: RunOptions,
    tolerance: str = CLOCK_SKEW_TOLERANCE,
) -> StreamingQuery:
    """Write valid messages as decoded events and quarantine raw invalid ones with a ``reason``."""
    checkpoint = Checkpoint(messages.sparkSession, options.checkpoint)
    sinks.prepare_output_folders(checkpoint, events_path, quarantine_path)
    is_invalid = isnotnull("reason")
    checked_df = with_rejection_reason(
        decode_messages(messages), tolerance
    ).withColumns({name: when(is_invalid, col(name)) for name in RAW_COLUMNS})

    @sinks.reusing_batch
    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(~is_invalid).drop("reason", *RAW_COLUMNS)
        invalid_df = batch_df.filter(is_invalid).select(*messages.columns, "reason")
        sinks.write_batch(valid_df, events_path, batch_id)
        sinks.write_batch(invalid_df, quarantine_path, batch_id)

    return sinks.start_foreach_batch(checked_df, route_batch, options)
