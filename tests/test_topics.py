"""Tests for folder-backed topics and the jobs that consume them."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adstrata import schemas
from adstrata.jobs.ingest import start_ingest
from adstrata.jobs.maintenance import compact_silver
from adstrata.jobs.publish import publish_stream, publish_table
from adstrata.operators.codec import decode_messages
from adstrata.operators.windows import DEFAULT
from adstrata.plans import ingest, tables
from adstrata.sources.checkpoints import Checkpoint
from adstrata.sources.layers import read_silver
from adstrata.sources.ledger import BatchLedger
from adstrata.sources.topics import EARLIEST, LATEST, FolderTopic
from adstrata.streaming.handover import read_open_windows
from adstrata.streaming.messages import start_archive, start_validation
from adstrata.streaming.progress import batch_counts
from adstrata.streaming.silver import start_silver, start_silver_filling_in
from tests.building import (
    EVENTS_SCHEMA,
    MESSAGES_SCHEMA,
    at,
    event,
    make_dataframe,
    make_message,
    payload,
    window,
)
from tests.comparing import assert_rows_equal

EPOCH_MILLISECONDS = 1_767_261_600_000


def publish_and_ingest(feed, *messages, start=EARLIEST):
    feed.add(*messages, schema=MESSAGES_SCHEMA)
    topic = FolderTopic(feed.inbox)
    silver_path = feed.path("silver")
    start_ingest(
        feed.spark, topic, silver_path, DEFAULT, feed.options(), start=start
    ).awaitTermination()
    return read_silver(feed.spark, silver_path)


def test_publish_reports_message_count(spark, feed):
    events = [event("10:00"), event("10:00"), event(None, None, None)]
    table_topic = FolderTopic(feed.path("table"))
    stream_topic = FolderTopic(feed.path("stream"))
    assert publish_table(make_dataframe(spark, EVENTS_SCHEMA, events), table_topic) == 3
    assert publish_table(make_dataframe(spark, EVENTS_SCHEMA, []), table_topic) == 0
    feed.add(*events)
    query = publish_stream(feed.stream(), stream_topic, feed.options())
    query.awaitTermination()
    assert batch_counts(query.lastProgress).input_rows == 3
    for topic in (table_topic, stream_topic):
        assert [row.msg_key for row in topic.read(spark).collect()] == [None] * 3
    with pytest.raises(ValueError, match="a stream writes"):
        publish_table(make_dataframe(spark, EVENTS_SCHEMA, events), stream_topic)


@pytest.mark.parametrize("start", [LATEST, at("10:30")])
def test_starting_position_applies_only_to_new_checkpoint(feed, start):
    publish_and_ingest(feed, make_message(payload("12:00", 1), 5, "10:00"), start=start)
    new_messages = [
        make_message(payload("10:40", 2), 6, "10:40"),
        make_message(payload("11:00"), 7, "11:00"),
    ]
    silver_df = publish_and_ingest(feed, *new_messages, start=at("23:00"))
    assert_rows_equal(silver_df, [(window("10:40"), 2, 1.0, 1)])


def test_backfill_into_compacted_silver_recovers_from_lost_checkpoint(spark, feed):
    publish_and_ingest(
        feed, make_message(payload("10:00", 1)), make_message(payload("10:05", 2), 1)
    )
    compact_silver(spark, feed.path("silver"), feed.path("days"))
    future_payloads = [payload(EPOCH_MILLISECONDS + seconds, 9) for seconds in (0, 600)]
    feed.add(
        *(make_message(body, 2 + n) for n, body in enumerate(future_payloads)),
        schema=MESSAGES_SCHEMA,
    )
    for run_no in (2, 3):
        events = decode_messages(feed.stream(schemas.MESSAGES))
        options = feed.options(f"{run_no}")
        query = start_silver_filling_in(
            events, feed.path("days"), DEFAULT, options, run_no
        )
        query.awaitTermination()
    silver_df = read_silver(spark, feed.path("days"))
    assert_rows_equal(
        silver_df.select("user_id", "event_count"), [(1, 1), (2, 1), (9, 1)]
    )


def test_single_epoch_millis_timestamp_makes_all_subsequent_events_late(feed):
    publish_and_ingest(
        feed,
        make_message(payload("10:00", 1)),
        make_message(payload(EPOCH_MILLISECONDS, 9), 1),
    )
    silver_df = publish_and_ingest(
        feed, make_message(payload("10:03", 2), 2), make_message(payload("10:09", 2), 3)
    )
    assert_rows_equal(silver_df, [(window("10:00"), 1, 1.0, 1)])


def test_min_and_max_timestamps_do_not_fail_ingest(feed):
    timestamps = ["10:00", 2**63 // 10**6, -(2**63 // 10**6), "10:05"]
    silver_df = publish_and_ingest(
        feed, *(make_message(payload(ts), n) for n, ts in enumerate(timestamps))
    )
    assert_rows_equal(
        silver_df, [(window("10:00"), 1, 1.0, 1), (window("10:05"), 1, 1.0, 1)]
    )


def test_quarantined_future_timestamp_does_not_advance_watermark(spark, feed):
    future_message = make_message(payload(EPOCH_MILLISECONDS, 9), 1)
    subsequent_messages = [
        make_message(payload("10:03", 2), 2),
        make_message(payload("10:09", 2), 3),
    ]
    silver_path = feed.path("silver")
    quarantine_path = feed.path("quarantine")
    for messages in (
        [make_message(payload("10:00", 1)), future_message],
        subsequent_messages,
    ):
        feed.add(*messages, schema=MESSAGES_SCHEMA)
        job_args = (
            spark,
            FolderTopic(feed.inbox),
            silver_path,
            DEFAULT,
            feed.options(),
        )
        start_ingest(*job_args, quarantine_path=quarantine_path).awaitTermination()
    expected = [(window("10:00"), 1, 1.0, 1), (window("10:03"), 2, 1.0, 1)]
    assert_rows_equal(read_silver(spark, silver_path), expected)
    assert_rows_equal(
        spark.read.parquet(quarantine_path).drop("batch_id"), [future_message]
    )


def test_validation_routes_each_message_to_events_or_quarantine_exactly_once(
    spark, feed
):
    # The second payload is deliberately not UTF-8.
    valid_message = make_message(payload("10:00", 1, -2.0))
    invalid_message = make_message(b"\xff\x00", 1)
    feed.add(valid_message, invalid_message, schema=MESSAGES_SCHEMA)
    events_path = feed.path("events")
    quarantine_path = feed.path("quarantine")
    for _ in range(2):
        stream = feed.stream(schemas.MESSAGES)
        start_validation(
            stream, events_path, quarantine_path, feed.options()
        ).awaitTermination()
        feed.forget_last_commit()
    assert_rows_equal(
        spark.read.parquet(events_path).select(*schemas.EVENT_COLUMNS),
        [(1, -2.0, at("10:00"))],
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path).drop("batch_id"),
        [(*invalid_message, "undecodable")],
    )


def test_live_job_drops_late_event_that_backlog_run_counts(spark, tmp_path):
    event_and_arrival_times = [
        ("10:00", "10:00"),
        ("10:05", "10:05"),
        ("10:05:10", "10:15"),
    ]
    event_and_arrival_times += [("10:00:30", "10:25"), ("10:40", "10:40")]
    rows = [
        make_message(payload(event_time), n, arrival_time)
        for n, (event_time, arrival_time) in enumerate(event_and_arrival_times)
    ]
    make_dataframe(spark, MESSAGES_SCHEMA, rows).write.parquet(
        str(tmp_path / "topic_messages.parquet")
    )

    def collect_event_counts(plan, **kwargs):
        return [
            row.event_count
            for row in sorted(plan(spark, str(tmp_path), **kwargs).collect())
        ]

    assert collect_event_counts(ingest.silver_stream_local) == [2, 2]
    assert collect_event_counts(ingest.silver_stream_live, waves=4) == [1, 2]


def test_incremental_replay_reads_each_message_once_and_counts_reconcile(
    spark, feed, recorded_dir
):
    replay = tables.replay_topic(spark, recorded_dir)
    silver_path, late_path, quarantine_path, ledger_path = map(
        replay.path, ("silver", "late", "quarantine", "ledger")
    )
    job_args = (
        spark,
        replay.topic(replay.inbox),
        silver_path,
        DEFAULT,
        feed.options(drain=False),
    )
    query = start_ingest(
        *job_args,
        quarantine_path=quarantine_path,
        late_path=late_path,
        ledger=BatchLedger(spark, ledger_path),
    )
    replay.play_live(query, "broker_time", waves=12)

    def sum_event_counts(windows_df):
        return windows_df.select(F.sum("event_count")).first()[0]

    message_count = replay.rows().count()
    silver_count, *other_counts = (
        sum_event_counts(read_silver(spark, silver_path)),
        sum_event_counts(read_open_windows(Checkpoint(spark, feed.path("checkpoint")))),
        spark.read.parquet(late_path).count(),
        spark.read.parquet(quarantine_path).count(),
        decode_messages(replay.rows()).filter("event_time is null").count(),
    )
    assert (
        silver_count + sum(other_counts) == message_count
        and all(other_counts)
        and silver_count > 0.9 * message_count
    )
    assert (
        sum(progress.numInputRows for progress in query.recentProgress) == message_count
    )
    assert BatchLedger(spark, ledger_path).totals().first().rows_read == message_count


@pytest.mark.parametrize("kind", [pa.string(), pa.timestamp("us", "UTC")])
def test_custom_time_column_works_for_direct_and_topic_ingestion(spark, feed, kind):
    timestamps = ["2026-01-01T10:00:00", "2026-01-01T10:00:30", "2026-01-01T10:05:00"]
    rows = zip(
        [1, 1, 2],
        [10.0, 20.0, 1.0],
        timestamps if kind == pa.string() else map(at, timestamps),
    )
    schema = pa.schema(
        {"user_id": pa.int64(), "value": pa.float64(), "timestamp": kind}
    )
    feed.add(*rows, schema=schema)
    events = feed.stream(spark.read.parquet(feed.inbox).schema)
    topic = FolderTopic(feed.path("t"))
    direct_path = feed.path("direct")
    published_path = feed.path("published")

    start_silver(
        events, direct_path, DEFAULT, feed.options("a"), time="timestamp"
    ).awaitTermination()
    publish_stream(
        events, topic, feed.options("b"), time="timestamp"
    ).awaitTermination()
    start_ingest(
        spark, topic, published_path, DEFAULT, feed.options("c")
    ).awaitTermination()
    assert_rows_equal(
        read_silver(spark, direct_path, published_path),
        [(window("10:00"), 1, 15.0, 2)] * 2,
    )


def test_archiving_partitioned_dump_preserves_partition_ids(spark, feed):
    rows = [make_message(payload("10:00"), partition=partition) for partition in (3, 4)]
    make_dataframe(spark, MESSAGES_SCHEMA, rows).write.parquet(
        feed.path("dump"), partitionBy="partition_id"
    )
    options = feed.options()
    stream = FolderTopic(feed.path("dump")).read_stream(
        spark, "earliest", options.checkpoint
    )
    start_archive(stream, feed.path("archive"), options).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(feed.path("archive")).select("partition_id"), [(3,), (4,)]
    )
