"""Incremental gold updates from a silver stream, without reprocessing history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adstrata.operators.rollup import roll_up
from adstrata.streaming import sinks
from adstrata.streaming.runner import RunOptions


def start_incremental_gold(
    silver: DataFrame, gold_path: str, options: RunOptions
) -> StreamingQuery:
    """Upsert gold rows only for users with new silver rows. See ``read_gold``.

    Running totals are kept in streaming state, so each batch writes full aggregates and retries
    are idempotent.

    Stream ``silver`` from a folder with a commit log. Without one, a batch retried upstream
    appears under new file names and would be double-counted.
    """
    return sinks.start_upsert_stream(roll_up(silver), gold_path, ["user_id"], options)
