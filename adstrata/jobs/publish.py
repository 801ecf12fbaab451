"""Jobs that encode events and publish them to a topic."""

from __future__ import annotations

import logging
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adstrata.operators.codec import encode_events
from adstrata.sources.checkpoints import Checkpoint
from adstrata.sources.ledger import BatchLedger
from adstrata.sources.topics import FolderTopic, Topic
from adstrata.streaming.progress import count_input
from adstrata.streaming.runner import RunOptions, start_query
from adstrata.streaming.sinks import prepare_output_folders

log = logging.getLogger(__name__)


def publish_table(
    events: DataFrame,
    topic: Topic,
    *,
    time: str = "event_time",
    ledger: BatchLedger | None = None,
) -> int:
    """Publish one message per row of a batch DataFrame and return the message count.

    ``time`` names a timestamp or string column.
    """
    start_time = monotonic()
    sent_count = topic.send(encode_events(events, time))
    log.info("sent %d messages to %s", sent_count, topic)
    if ledger:
        ledger.record_run("publish", sent_count, sent_count, monotonic() - start_time)
    return sent_count


def publish_stream(
    events: DataFrame, topic: Topic, options: RunOptions, *, time: str = "event_time"
) -> StreamingQuery:
    """Publish one message per row of a stream, reporting each batch's count as ``input_rows``."""
    if isinstance(topic, FolderTopic):
        prepare_output_folders(
            Checkpoint(events.sparkSession, options.checkpoint), topic.path
        )
    writer = topic.stream_writer(count_input(encode_events(events, time)))
    return start_query(events.sparkSession, writer, options)
