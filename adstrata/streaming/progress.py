"""Row count logging for running jobs. Use a ledger for exact, durable counts."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

log = logging.getLogger(__name__)

_INPUT, _OUTPUT = "events_in", "windows_out"


@dataclass(frozen=True)
class BatchCounts:
    """Micro-batch metrics: events read, silver rows written and events aggregated in those rows."""

    batch_id: int
    milliseconds: int
    input_rows: int = 0
    output_rows: int = 0
    output_events: int = 0


def count_input(events: DataFrame) -> DataFrame:
    """Observe the input event count, including late events and those without a timestamp.

    Before a shuffle this adds no overhead but can overcount: tasks recomputed after executor
    loss count their rows again.
    """
    return events.observe(_INPUT, F.count("*").alias("input_rows"))


def count_output(silver: DataFrame) -> DataFrame:
    """Observe the number of silver rows and their total event count."""
    return silver.observe(
        _OUTPUT,
        F.count("*").alias("output_rows"),
        F.sum("event_count").alias("output_events"),
    )


def batch_counts(progress: StreamingQueryProgress) -> BatchCounts:
    """Extract the observed counts from a micro-batch progress report."""
    rows = (
        row
        for name, row in progress.observedMetrics.items()
        if name in (_INPUT, _OUTPUT)
    )
    counts = {name: count or 0 for row in rows for name, count in row.asDict().items()}
    return BatchCounts(progress.batchId, progress.batchDuration, **counts)


def monitor_query(query: StreamingQuery, log_interval_seconds: float = 5.0) -> None:
    """Log each batch's counts until the query terminates. Stop the query if interrupted."""
    last_logged_batch_id, is_active = -1, True
    try:
        while is_active:
            # Poll in Python instead of blocking in the JVM so that signals can be handled.
            next_log_time = time.monotonic() + log_interval_seconds
            while (is_active := query.isActive) and time.monotonic() < next_log_time:
                time.sleep(0.05)
            for progress in query.recentProgress:
                if (
                    progress.batchId > last_logged_batch_id
                    and "addBatch" in progress.durationMs
                ):
                    log.info("%s", batch_counts(progress))
                    last_logged_batch_id = progress.batchId
        query.awaitTermination()
    finally:
        query.stop()
