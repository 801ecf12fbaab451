"""Plans for the wire format: publishing, decoding and validating topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, unix_micros

from adstrata import schemas
from adstrata.functions.payloads import parse_declared_fields
from adstrata.functions.times import parse_timestamp
from adstrata.jobs.publish import publish_stream, publish_table
from adstrata.operators import codec, message_checks
from adstrata.plans import tables
from adstrata.sources.scratch import create_scratch_folder
from adstrata.sources.topics import FolderTopic
from adstrata.streaming.messages import ARCHIVE_SCHEMA, start_archive, start_validation

_OFFSET_COLUMNS = ("partition_id", "msg_offset")


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events to a topic and read back each message with its three parsed fields.

    Returns one row per message. Its fields match the source event, which shows that serialization
    is lossless.
    """
    topic = FolderTopic(create_scratch_folder(spark))
    publish_table(tables.ad_events(spark, data_dir), topic)
    return _read_messages_as_text(spark, topic)


def publish_event_stream(
    spark: SparkSession, data_dir: str, stop: str = "2026-03-12 18:00"
) -> DataFrame:
    """Publish the events as they arrive, restarting at ``stop`` without producing duplicates.

    Returns the same rows as ``publish_events``, but the job reads a stream instead of a table.
    """
    replay = tables.replay_events(spark, data_dir)
    topic = FolderTopic(replay.path("topic"))
    for events in replay.deliveries("received_at", stop):
        publish_stream(events, topic, replay.options()).awaitTermination()
    return _read_messages_as_text(spark, topic)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into an event, with nulls for unparseable fields.

    Returns one row per message. This is the streaming job's input, so check it first when a
    published event is missing from silver.
    """
    events = codec.decode_messages(tables.topic_messages(spark, data_dir))
    return events.select(*_OFFSET_COLUMNS, *_event_columns())


def coerce_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported event's ``time_text`` into a timestamp, or null if it is invalid.

    All rows are kept, so those that a backfill would reject can be inspected beforehand.
    """
    exported_events = tables.backfill_events(spark, data_dir)
    return exported_events.withColumn("event_time", parse_timestamp(col("time_text")))


def message_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use lenient decoding to recover events that strict decoding loses or parses incorrectly.

    Returns only messages where the two modes differ: quoted numbers, differently cased keys,
    64-bit user IDs and epoch milliseconds.
    """
    events = codec.repair_messages(tables.topic_messages(spark, data_dir))
    return events.select(*_OFFSET_COLUMNS, *_event_columns())


def message_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly null counts for the topic's decoded messages.

    The streaming job silently accepts malformed input, so a faulty producer is only visible here.
    """
    return message_checks.hourly_quality(tables.topic_messages(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and types observed in payloads, and when each was first seen.

    Returns one row per top-level key and JSON type. A new pair indicates producer schema drift.
    """
    return message_checks.keys_in_use(tables.topic_messages(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message counts, offset gaps and out-of-order timestamps per topic partition.

    Missing offsets suggest lost messages, and uneven counts indicate skew that slows reads.
    """
    return message_checks.audit_offsets(tables.topic_messages(spark, data_dir))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming validation on the topic, restart it, and return the quarantined messages.

    Each row reports the first failed check. Valid messages are decoded and stored separately.
    """
    quarantined = _validate_and_read_quarantine(spark, data_dir, runs=2)
    payload_bytes = octet_length("payload").cast("bigint")
    return quarantined.select(
        *_OFFSET_COLUMNS, "broker_time", "reason", payload_bytes.alias("payload_bytes")
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events recovered from quarantine, ready to be merged into silver.

    A message is recovered if lenient decoding parses it and the result passes validation.
    """
    events = message_checks.recover_messages(
        _validate_and_read_quarantine(spark, data_dir)
    )
    return events.select(*_OFFSET_COLUMNS, *_event_columns())


def event_archive(
    spark: SparkSession, data_dir: str, stop: str = "2026-03-24 18:00"
) -> DataFrame:
    """Archive the topic's events by arrival date, restarting at ``stop``, and read them back.

    Silver stores only means and counts, so the archive is needed to recompute windows later.
    """
    replay = tables.replay_topic(spark, data_dir)
    messages = replay.messages(replay.inbox)
    archive_path = replay.path("archive")
    for _ in replay.deliveries("broker_time", stop):
        start_archive(messages, archive_path, replay.options()).awaitTermination()
    archived_events = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)
    return archived_events.select(*_OFFSET_COLUMNS, "arrival_date", *_event_columns())


def _validate_and_read_quarantine(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    replay = tables.replay_topic(spark, data_dir)
    messages = replay.messages()
    valid_path = replay.path("events")
    quarantine_path = replay.path("quarantine")
    for _ in range(runs):
        start_validation(
            messages, valid_path, quarantine_path, replay.options()
        ).awaitTermination()
    return spark.read.schema(f"{schemas.MESSAGES}, reason string").parquet(
        quarantine_path
    )


def _read_messages_as_text(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Return each message's three parsed fields, followed by its payload as a string."""
    payload_text = col("payload").cast("string")
    parsed = topic.read(spark).select(
        parse_declared_fields(payload_text, "bigint").alias("fields"), payload_text
    )
    time_text = col("fields.timestamp").alias("time_text")
    return parsed.select("fields.user_id", "fields.value", time_text, "payload")


def _event_columns() -> list[Column | str]:
    """Return the decoded event columns. Time is in epoch microseconds as it can exceed year 9999."""
    return ["user_id", "value", unix_micros("event_time").alias("event_time_us")]
