"""Cutover between silver jobs without dropping or double-counting events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from adstrata import schemas
from adstrata.functions.times import timestamp_literal, utc
from adstrata.operators.windows import Windowing, silver_aggregates, with_event_time
from adstrata.sources import files
from adstrata.sources.checkpoints import Checkpoint, CheckpointMismatch
from adstrata.sources.parquet import has_output
from adstrata.streaming import sinks


def filter_events_between(
    events: DataFrame,
    windowing: Windowing,
    since: datetime | str | None = None,
    until: datetime | str | None = None,
) -> DataFrame:
    """Filter by event time, from ``since`` (inclusive) to ``until`` (exclusive).

    Both must align with a window boundary, or two jobs would each write a partial window.
    """
    for boundary in filter(None, (since, until)):
        if utc(boundary).timestamp() % windowing.size_seconds:
            raise ValueError(f"{boundary} lies inside a window of {windowing.size}")
    events = with_event_time(events)
    if since:
        events = events.filter(col("event_time") >= timestamp_literal(since))
    if until:
        events = events.filter(col("event_time") < timestamp_literal(until))
    return events


def split_at_cutover(
    events: DataFrame, cutover: datetime | str, old: Windowing, new: Windowing
) -> tuple[DataFrame, DataFrame]:
    """Split events between the old and new jobs when the window size changes at ``cutover``."""
    return filter_events_between(events, old, until=cutover), filter_events_between(
        events, new, since=cutover
    )


def read_open_windows(checkpoint: Checkpoint) -> DataFrame:
    """Read a stopped silver job's open, unemitted windows from its state store as silver rows."""
    settings = checkpoint.pinned("settings") or {}
    if "window_seconds" not in settings:
        raise CheckpointMismatch(
            f"{checkpoint.path} is not the checkpoint of a silver job"
        )
    if checkpoint.last_committed_batch() is None:
        return checkpoint.spark.createDataFrame([], schemas.SILVER)
    if settings["distinct"]:
        events = checkpoint.state(operator=1).select("key.*")
        return events.groupBy(*schemas.SILVER_KEY).agg(*silver_aggregates())
    state = checkpoint.state(operator=0)
    fields = ["total double", "valued bigint", "events bigint", "value_count bigint"]
    agg_buffer = col("value").cast(
        f"struct<{', '.join(fields[: len(state.schema['value'].dataType)])}>"
    )
    return state.select(
        "key.*",
        try_divide(agg_buffer["total"], agg_buffer["valued"]).alias("avg_value"),
        agg_buffer["events"].alias("event_count"),
    )


def decommission_silver_job(
    spark: SparkSession, checkpoint_path: str, final_path: str
) -> sinks.BatchReport:
    """Decommission a stopped silver job and flush its open windows to ``final_path``.

    Read that folder together with the job's silver output. The checkpoint can't be resumed
    afterwards because it would emit duplicate windows. This operation is idempotent.
    """
    checkpoint = Checkpoint(spark, checkpoint_path)
    if checkpoint.last_planned_batch() != checkpoint.last_committed_batch():
        raise CheckpointMismatch(
            f"{checkpoint_path} has an unfinished batch: drain the job first"
        )
    if not checkpoint.pinned("retired") and has_output(spark, final_path):
        raise ValueError(
            f"{final_path} is in use: the open windows need a folder of their own"
        )
    open_windows = read_open_windows(checkpoint)
    target_path = files.qualify_path(spark, final_path)
    if checkpoint.pin("retired", lambda: target_path) != target_path:
        raise CheckpointMismatch(
            f"{checkpoint_path} was already retired to another folder"
        )
    return sinks.write_batch(open_windows, final_path, 0)
