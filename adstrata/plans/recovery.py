"""Plans that replay the recorded events to simulate silver job crashes, restarts and migrations."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from adstrata import schemas
from adstrata.jobs.upkeep import compact_and_merge_late_events
from adstrata.operators.arrivals import reconcile
from adstrata.operators.windows import DEFAULT, PRODUCTION, flatten_window
from adstrata.plans import tables
from adstrata.sources.layers import read_silver
from adstrata.sources.ledger import BatchLedger
from adstrata.streaming import handover
from adstrata.streaming import silver as streams
from adstrata.streaming.replay import Replay, run_number_for_batch
from adstrata.streaming.side_outputs import (
    start_silver_with_late_events,
    start_silver_with_ledger,
)
from adstrata.streaming.sinks import BatchReport

# The end of a delivery delay in the recorded data, when many events are still in flight.
RESTART_TIME = "2026-03-12 18:00"


def stream_replayed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between writing and committing a batch, then restart and return silver.

    The retried batch overwrites its own output, so the result matches an uninterrupted run.
    """
    replay = tables.replay_events(spark, data_dir)
    job_args = (replay.backlog(), replay.path("silver"), DEFAULT, replay.options())
    failed_batches: list[BatchReport] = []

    def fail_after_write(report: BatchReport) -> None:
        if report.rows:
            failed_batches.append(report)
            raise RuntimeError(
                f"drill: crashing after batch {report.batch_id} was stored"
            )

    try:
        streams.start_silver_by_batch(
            *job_args, on_batch=fail_after_write
        ).awaitTermination()
    except StreamingQueryException:
        if not failed_batches:
            raise
    streams.start_silver_by_batch(*job_args).awaitTermination()
    return flatten_window(read_silver(spark, replay.path("silver")))


def stream_lost_checkpoint(
    spark: SparkSession, data_dir: str, lost_at: str = RESTART_TIME
) -> DataFrame:
    """Reprocess all events after checkpoint loss; ``run_no`` is the run that wrote each silver row.

    The first run's checkpoint is lost at ``lost_at``. The second run inserts only the windows
    missing from silver and leaves existing ones unchanged.
    """
    replay = tables.replay_events(spark, data_dir)
    silver_path = replay.path("silver")
    for run_no, events in enumerate(replay.deliveries("received_at", lost_at), start=1):
        options = replay.options(f"checkpoint-{run_no}")
        streams.start_silver_filling_in(
            events, silver_path, DEFAULT, options, run_no
        ).awaitTermination()
    silver = spark.read.schema(f"{schemas.SILVER}, run_no int").parquet(silver_path)
    return flatten_window(silver.select(*schemas.SILVER_COLUMNS, "run_no"))


def silver_window_change(
    spark: SparkSession, data_dir: str, cutover: str = RESTART_TIME
) -> DataFrame:
    """Migrate silver from one-minute to five-minute windows at event time ``cutover``.

    The old job's open windows are flushed when it is decommissioned, so every event is counted by
    exactly one of the two jobs.
    """
    replay = tables.replay_events(spark, data_dir)
    pre_cutover, post_cutover = handover.split_at_cutover(
        replay.backlog(), cutover, DEFAULT, PRODUCTION
    )
    old_path, flush_path, new_path = (
        replay.path(f"silver-{suffix}") for suffix in ("old", "old-final", "new")
    )
    old_options = replay.options("checkpoint-old")
    new_options = replay.options("checkpoint-new")

    streams.start_silver(pre_cutover, old_path, DEFAULT, old_options).awaitTermination()
    handover.decommission_silver_job(spark, old_options.checkpoint, flush_path)
    streams.start_silver(
        post_cutover, new_path, PRODUCTION, new_options
    ).awaitTermination()
    return flatten_window(read_silver(spark, old_path, flush_path, new_path))


def stream_late_rows(
    spark: SparkSession, data_dir: str, stop: str = RESTART_TIME
) -> DataFrame:
    """Return the late events that arrive for already closed windows after a restart at ``stop``.

    The job excludes them from silver. The side output shows what the watermark drops.
    """
    late_events = _run_and_capture_late_events(
        tables.replay_events(spark, data_dir), stop
    )
    return late_events.select(
        *schemas.EVENT_COLUMNS, "received_at", col("window.start").alias("window_start")
    )


def stream_batch_reconcile(
    spark: SparkSession, data_dir: str, stop: str = RESTART_TIME
) -> DataFrame:
    """Reconcile each user's streaming metrics against a batch recomputation.

    Late events and events in open windows explain the differences. The stored, late and open
    counts sum to the total only if the stream neither lost nor duplicated events.
    """
    replay = tables.replay_events(spark, data_dir)
    late_events = _run_and_capture_late_events(replay, stop)
    checkpoint = replay.checkpoint()
    return reconcile(
        replay.rows(),
        DEFAULT,
        silver=read_silver(spark, replay.path("silver")),
        late_events=late_events,
        watermark=checkpoint.watermark(checkpoint.last_committed_batch()),
    )


def silver_late_correction(
    spark: SparkSession, data_dir: str, stop: str = RESTART_TIME
) -> DataFrame:
    """Compact the streaming job's silver output and merge in the late events.

    Each late event's window is upserted, so every closed window matches a full recomputation from
    all events.
    """
    replay = tables.replay_events(spark, data_dir)
    _run_and_capture_late_events(replay, stop)
    silver_path, late_path, corrected_path = (
        replay.path(name) for name in ("silver", "late", "corrected")
    )
    compact_and_merge_late_events(
        replay.checkpoint(), silver_path, late_path, corrected_path, DEFAULT
    )
    return flatten_window(read_silver(spark, corrected_path))


def stream_open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production job's open windows, read from its checkpointed state.

    These windows are not yet counted in gold and would be flushed if the job were decommissioned.
    """
    replay = tables.replay_events(spark, data_dir)
    silver_path = replay.path("silver")
    replay.play_backlog(streams.start_silver, silver_path, PRODUCTION)
    return flatten_window(handover.read_open_windows(replay.checkpoint()))


def stream_row_counts(
    spark: SparkSession, data_dir: str, stop: str = RESTART_TIME
) -> DataFrame:
    """Return the production job's reported input and output row counts, before and after ``stop``.

    There is one row per run. Input events and output window rows are counted separately, since
    there are many times more events than window rows.
    """
    replay = tables.replay_events(spark, data_dir)
    silver_path = replay.path("silver")
    ledger = BatchLedger(spark, replay.path("ledger"))
    last_batch_ids = []
    for events in replay.deliveries("received_at", stop):
        query = start_silver_with_ledger(
            events, silver_path, ledger, PRODUCTION, replay.options()
        )
        query.awaitTermination()
        last_batch_ids.append(replay.checkpoint().last_committed_batch())
    batches_by_run = ledger.batches().groupBy(
        run_number_for_batch("batch_id", last_batch_ids).alias("run_no")
    )
    return batches_by_run.agg(
        F.sum("rows_read").alias("input_rows"),
        F.sum("rows_written").alias("output_rows"),
        F.sum("events_written").alias("output_events"),
    )


def _run_and_capture_late_events(replay: Replay, stop: str) -> DataFrame:
    silver_path = replay.path("silver")
    late_path = replay.path("late")
    for events in replay.deliveries("received_at", stop):
        query = start_silver_with_late_events(
            events, silver_path, late_path, DEFAULT, replay.options()
        )
        query.awaitTermination()
    return replay.spark.read.schema(
        f"{schemas.EVENTS}, window {schemas.WINDOW}"
    ).parquet(late_path)
