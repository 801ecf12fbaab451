"""Streaming job that ingests a topic into the silver layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from adstrata.operators.codec import decode_messages
from adstrata.operators.message_checks import is_future_dated
from adstrata.operators.windows import Windowing
from adstrata.schemas import MESSAGE_COLUMNS, RAW_COLUMNS
from adstrata.sources.ledger import BatchLedger
from adstrata.sources.topics import StartPosition, Topic
from adstrata.streaming import silver
from adstrata.streaming.handover import filter_events_between
from adstrata.streaming.runner import RunOptions
from adstrata.streaming.side_outputs import (
    SideOutput,
    share_via_shuffle,
    start_silver_with_side_outputs,
)


def start_ingest(
    spark: SparkSession,
    source: Topic,
    silver_path: str,
    windowing: Windowing,
    options: RunOptions,
    *,
    start: StartPosition | None = None,
    commit_log: bool | None = None,
    distinct: bool = False,
    quarantine_path: str | None = None,
    late_path: str | None = None,
    ledger: BatchLedger | None = None,
    since: datetime | str | None = None,
    until: datetime | str | None = None,
) -> StreamingQuery:
    """Decode a topic's messages and append each user's closed windows to silver.

    Each message is read and decoded once, regardless of the number of outputs.

    Args:
        start: Starting position when no checkpoint exists. By default, the job skips the backlog
            of a broker source and reads the backlog of a file source.
        commit_log: Write to one flat directory with Spark's commit log. Otherwise each batch gets
            a subdirectory that any Parquet reader can consume. Both modes write each window
            exactly once. The commit log is the default, but is unavailable with side outputs.
        distinct: Deduplicate resent events.
        quarantine_path: Output path for messages dated well after their arrival. The watermark is
            shared by all users, so one far-future timestamp, such as epoch milliseconds parsed as
            seconds, would close every window and make all subsequent events late.
        late_path: Output path for late events dropped because their window had closed.
        ledger: Ledger that records each batch's input message and output row counts.
        since, until: Event-time range to process, allowing a cutover from one job to another.
    """
    has_side_outputs = quarantine_path or late_path or ledger
    if commit_log and has_side_outputs:
        raise ValueError(
            "a job that sets rows aside or keeps a ledger can't write a commit log"
        )
    messages = source.read_stream(
        spark, start or source.default_start, options.checkpoint
    )
    decoded_df = decode_messages(messages)
    sink_args = (silver_path, windowing, options)

    def select_events(accepted_df: DataFrame) -> DataFrame:
        return filter_events_between(
            accepted_df.drop(*RAW_COLUMNS), windowing, since, until
        )

    if not has_side_outputs:
        start_sink = (
            silver.start_silver_by_batch if commit_log is False else silver.start_silver
        )
        return start_sink(select_events(decoded_df), *sink_args, distinct=distinct)

    is_quarantined = is_future_dated() if quarantine_path else lit(False)
    pruned_df = decoded_df.withColumns(
        {name: when(is_quarantined, col(name)) for name in RAW_COLUMNS}
    )
    shared_df = share_via_shuffle(pruned_df, options)
    quarantined_df = shared_df.filter(is_quarantined).select(*MESSAGE_COLUMNS)
    return start_silver_with_side_outputs(
        select_events(shared_df.filter(~is_quarantined)),
        *sink_args,
        distinct=distinct,
        aside=SideOutput(quarantined_df, quarantine_path) if quarantine_path else None,
        late_path=late_path,
        ledger=ledger,
        source=shared_df,
    )
