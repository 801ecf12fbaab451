"""Scripted timelines for the silver streams. Window size and watermark delay are one minute."""

import logging
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from adstrata.operators.windows import DEFAULT, PRODUCTION, Windowing
from adstrata.session import session_settings
from adstrata.sources.checkpoints import Checkpoint, CheckpointMismatch
from adstrata.sources.layers import read_silver
from adstrata.sources.ledger import BatchLedger
from adstrata.streaming import handover, sinks
from adstrata.streaming import silver as streams
from adstrata.streaming.progress import batch_counts
from adstrata.streaming.runner import MOUNTED_CHECKPOINT_CONF, process_available_data
from adstrata.streaming.side_outputs import (
    start_silver_with_late_events,
    start_silver_with_ledger,
)
from tests.building import NAN, at, get_parquet_mtimes, event, window
from tests.comparing import assert_rows_equal

EVENT_BATCHES = [
    [event("10:00:10", 1, 10.0), event("10:00:40", 1, 20.0)],
    [event("10:02:00", 2, 1.0)],
    [event("10:00:50", 1, 60.0)],
    [event("10:00:55", 1, 99.0), event("10:01:05", 3, 7.0)],
    [event("10:05:00", 2, 3.0)],
]
FIRST_WINDOW_ROW = (window("10:00"), 1, 15.0, 2)
LATER_WINDOW_ROWS = [(window("10:01"), 3, 7.0, 1), (window("10:02"), 2, 1.0, 1)]

parametrize_sinks = pytest.mark.parametrize(
    "start", [streams.start_silver, streams.start_silver_by_batch]
)


def drain(feed, start=streams.start_silver, windowing=DEFAULT, options=None, **kwargs):
    query = start(
        feed.stream(),
        feed.path("silver"),
        windowing,
        options or feed.options(),
        **kwargs,
    )
    query.awaitTermination()
    return query


def read_silver_output(feed):
    return read_silver(feed.spark, feed.path("silver"))


@pytest.fixture
def cached_batches(monkeypatch):
    """Record the IDs of the micro-batches that a sink caches for reuse."""
    batch_ids = []
    original_reusing_batch = sinks.reusing_batch

    def spy_reusing_batch(action):
        def record_and_run(batch_df, batch_id):
            batch_ids.append(batch_id)
            action(batch_df, batch_id)

        return original_reusing_batch(record_and_run)

    monkeypatch.setattr(sinks, "reusing_batch", spy_reusing_batch)
    return batch_ids


@pytest.mark.parametrize(
    ("start", "on_disk"),
    [(streams.start_silver, True), (streams.start_silver_by_batch, False)],
)
def test_restart_preserves_watermark_and_open_windows(feed, start, on_disk):
    expected_per_run = [
        [],
        [FIRST_WINDOW_ROW],
        [FIRST_WINDOW_ROW],
        [FIRST_WINDOW_ROW],
        [FIRST_WINDOW_ROW, *LATER_WINDOW_ROWS],
    ]
    for events, expected in zip(EVENT_BATCHES, expected_per_run):
        feed.add(*events)
        drain(feed, start, options=feed.options(state_on_disk=on_disk))
        assert_rows_equal(read_silver_output(feed), expected)


def test_job_resumes_with_file_context_checkpoint_manager(spark, feed):
    [(conf_key, manager_class)] = MOUNTED_CHECKPOINT_CONF.items()
    with session_settings(
        spark, {conf_key: manager_class.replace("FileSystem", "FileContext")}
    ):
        for events in EVENT_BATCHES[:2]:
            feed.add(*events)
            drain(feed, options=feed.options(state_on_disk=True))
    assert_rows_equal(read_silver_output(feed), [FIRST_WINDOW_ROW])


def test_long_running_query_emits_closed_windows_while_active(feed):
    options = feed.options(drain=False, interval="100 milliseconds")
    query = streams.start_silver(feed.stream(), feed.path("silver"), DEFAULT, options)
    try:
        for events in EVENT_BATCHES:
            feed.add(*events)
            process_available_data(query)
        assert query.isActive
        assert_rows_equal(
            read_silver_output(feed), [FIRST_WINDOW_ROW, *LATER_WINDOW_ROWS]
        )
    finally:
        query.stop()


def test_event_behind_watermark_is_counted_while_its_window_is_open(feed):
    feed.add(event("10:02:30", 1))
    drain(feed)
    feed.add(
        event("10:01:10", 2, 5.0),
        event("10:00:59", 2),
        event(None, 2),
        event("10:04", 3),
    )
    batches = map(batch_counts, drain(feed).recentProgress)
    counts = [
        (b.batch_id, b.input_rows, b.output_rows, b.output_events) for b in batches
    ]
    assert_rows_equal(
        read_silver_output(feed),
        [(window("10:01"), 2, 5.0, 1), (window("10:02"), 1, 1.0, 1)],
    )
    assert_rows_equal(counts, [(2, 4, 0, 0), (3, 0, 2, 2)])


def test_ledger_retains_batches_beyond_progress_buffer_and_counts_replays_once(
    spark, feed
):
    ledger = BatchLedger(spark, feed.path("ledger"))
    for events in EVENT_BATCHES:
        feed.add(*events, event(None))
    with session_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        for _ in range(2):
            job_args = (
                feed.stream(files_per_batch=1),
                feed.path("silver"),
                ledger,
                DEFAULT,
            )
            start_silver_with_ledger(*job_args, feed.options()).awaitTermination()
            feed.forget_last_commit()
    [totals] = ledger.totals().collect()
    assert totals[:4] == ("silver", 6, 12, read_silver_output(feed).count())
    assert 0 < totals.seconds_p50 <= totals.seconds_max < totals.seconds


def test_silver_can_be_partitioned_by_day(feed):
    feed.add(*EVENT_BATCHES[0], *EVENT_BATCHES[1])
    drain(feed, by_day=True)
    assert get_parquet_mtimes(feed.path("silver/window_date=2026-01-01"))
    assert_rows_equal(read_silver_output(feed), [FIRST_WINDOW_ROW])


def test_batches_are_reported_and_empty_batches_write_nothing(feed):
    reports = []
    feed.add(*EVENT_BATCHES[0], *EVENT_BATCHES[1])
    drain(feed, streams.start_silver_by_batch, on_batch=reports.append)
    assert [(report.batch_id, report.rows) for report in reports] == [(0, 0), (1, 1)]
    assert all(report.seconds > 0 for report in reports)
    assert [entry.name for entry in Path(feed.path("silver")).iterdir()] == [
        "batch_id=1"
    ]


@pytest.mark.parametrize(
    "start",
    [
        streams.start_silver,
        streams.start_silver_by_batch,
        streams.start_silver_filling_in,
    ],
)
def test_batch_replay_is_idempotent(feed, start):
    kwargs = {"run_no": 1} if start is streams.start_silver_filling_in else {}
    feed.add(*EVENT_BATCHES[0], *EVENT_BATCHES[1])
    drain(feed, start, **kwargs)
    feed.forget_last_commit()
    assert [
        progress.batchId for progress in drain(feed, start, **kwargs).recentProgress
    ] == [1]
    assert_rows_equal(read_silver_output(feed), [FIRST_WINDOW_ROW])


@parametrize_sinks
def test_rejects_new_checkpoint_for_existing_output(feed, start):
    feed.add(*EVENT_BATCHES[0], *EVENT_BATCHES[1])
    drain(feed, start)
    with pytest.raises(CheckpointMismatch, match="holds output"):
        drain(feed, start, options=feed.options("another"))


def test_checkpoint_rejects_window_size_change(feed):
    feed.add(*EVENT_BATCHES[0])
    drain(feed)
    drain(feed, windowing=Windowing("60 seconds", "5 minutes"))
    with pytest.raises(CheckpointMismatch, match="window_seconds"):
        drain(feed, windowing=PRODUCTION)


def test_starting_query_leaves_session_conf_unchanged(spark, feed):
    conf_before = spark.conf.getAll
    feed.add(*EVENT_BATCHES[0])
    drain(feed, streams.start_silver_by_batch)
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_each_event_appears_once_across_silver_late_output_and_state(
    spark, feed, files_per_batch
):
    rng = random.Random(5)
    user_ids = iter(range(10_000))
    for minute in range(12):
        seconds = [60 * minute - rng.randrange(600) for _ in range(20)]
        feed.add(
            *(
                event(at("10:00") + timedelta(seconds=s), next(user_ids))
                for s in seconds
            )
        )
    events = feed.stream(files_per_batch=files_per_batch)
    options = feed.options()
    start_silver_with_late_events(
        events, feed.path("silver"), feed.path("late"), DEFAULT, options
    ).awaitTermination()

    late_df = spark.read.parquet(feed.path("late"))
    destination_dfs = [
        read_silver_output(feed),
        late_df,
        handover.read_open_windows(Checkpoint(spark, options.checkpoint)),
    ]
    ids_per_destination = [
        [row.user_id for row in df.collect()] for df in destination_dfs
    ]
    assert all(ids_per_destination)
    assert sorted(user_id for ids in ids_per_destination for user_id in ids) == list(
        range(240)
    )


def test_batch_is_reread_only_when_it_contains_late_events(
    feed, cached_batches, caplog
):
    caplog.set_level(logging.INFO, sinks.log.name)
    silver_path = feed.path("silver")
    late_path = feed.path("late")
    late_events = [event("10:00", None, None), event("10:00", 1, NAN)] * 2
    input_batches = [
        [*EVENT_BATCHES[0], *EVENT_BATCHES[1]],
        [*late_events, event(None), *EVENT_BATCHES[4]],
        [],
    ]
    for events in input_batches:
        feed.add(*events)
        job_args = (feed.stream(), silver_path, late_path, DEFAULT, feed.options())
        start_silver_with_late_events(*job_args).awaitTermination()
    assert_rows_equal(
        read_silver_output(feed), [FIRST_WINDOW_ROW, (window("10:02"), 2, 1.0, 1)]
    )
    assert_rows_equal(
        feed.spark.read.parquet(late_path).drop("window", "batch_id"), late_events
    )

    writes = [record.args for record in caplog.records if record.name == sinks.log.name]
    assert [batch_id for batch_id, _, path, _ in writes if path == silver_path] == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert [batch_id for batch_id, _, path, _ in writes if path == late_path] == [2]
    assert cached_batches == [0, 2, 4]


def test_batch_replay_does_not_duplicate_late_events(spark, feed):
    job_args = (feed.path("silver"), feed.path("late"), DEFAULT, feed.options())
    for events in ([*EVENT_BATCHES[0], *EVENT_BATCHES[1]], EVENT_BATCHES[2]):
        feed.add(*events)
        start_silver_with_late_events(feed.stream(), *job_args).awaitTermination()
        feed.forget_last_commit()
        start_silver_with_late_events(feed.stream(), *job_args).awaitTermination()
    assert_rows_equal(read_silver_output(feed), [FIRST_WINDOW_ROW])
    assert_rows_equal(
        spark.read.parquet(feed.path("late")).drop("window", "batch_id"),
        EVENT_BATCHES[2],
    )


def test_deduplicates_across_batches_and_evicts_state_when_window_closes(feed):
    feed.add(event("10:00:10", 1, 0.0), event("10:00:20", 1, 6.0), event("10:01:30", 2))
    drain(feed, distinct=True)
    feed.add(
        event("10:00:10", 1, -0.0, "10:02"),
        event("10:00:05", 1, 3.0),
        event("10:09", 2),
    )
    query = drain(feed, distinct=True)
    assert_rows_equal(
        read_silver_output(feed),
        [(window("10:00"), 1, 3.0, 3), (window("10:01"), 2, 1.0, 1)],
    )
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 1


def test_deduplicated_window_closes_when_watermark_reaches_window_end(feed):
    timeline = [
        ([event("10:00:59.999999", 1, 2.0), event("10:01:59.999", 2)], []),
        ([event("10:00", 1, 4.0), event("10:02", 2)], [(window("10:00"), 1, 3.0, 2)]),
        (
            [event("10:00:59.999999", 1, 2.0), event("10:00", 3)],
            [(window("10:00"), 1, 3.0, 2)],
        ),
    ]
    for events, expected in timeline:
        feed.add(*events)
        drain(feed, distinct=True)
        assert_rows_equal(read_silver_output(feed), expected)
    open_windows_df = handover.read_open_windows(
        Checkpoint(feed.spark, feed.path("checkpoint"))
    )
    assert_rows_equal(
        open_windows_df, [(window("10:01"), 2, 1.0, 1), (window("10:02"), 2, 1.0, 1)]
    )


def test_resumes_deduplication_checkpoint_keyed_by_window_bounds(feed):
    feed.add(*EVENT_BATCHES[0])
    keyed_by_bounds_df = streams.silver_rows(feed.stream(), DEFAULT, distinct=True)
    sinks.append_to_folder(
        keyed_by_bounds_df, feed.path("silver"), feed.options()
    ).awaitTermination()
    state_df = Checkpoint(feed.spark, feed.path("checkpoint")).state(operator=0)
    assert state_df.select("key.*").columns == ["window", "user_id"]
    feed.add(*EVENT_BATCHES[0], *EVENT_BATCHES[1])
    drain(feed, distinct=True)
    assert_rows_equal(read_silver_output(feed), [FIRST_WINDOW_ROW])


def test_backfill_inserts_missing_windows_without_changing_existing_rows(feed):
    feed.add(event("10:00:10", None, 10.0), event("10:05", 1))
    drain(feed, streams.start_silver_filling_in, run_no=1)
    mtimes_before = get_parquet_mtimes(feed.path("silver"))
    feed.add(event("10:00:20", None, 99.0), event("09:00", 2, 4.0))
    drain(
        feed, streams.start_silver_filling_in, options=feed.options("another"), run_no=2
    )
    assert_rows_equal(
        read_silver_output(feed),
        [(window("10:00"), None, 10.0, 1), (window("09:00"), 2, 4.0, 1)],
    )
    assert mtimes_before.items() < get_parquet_mtimes(feed.path("silver")).items()


def test_backfill_of_empty_table_skips_caching_and_writes_each_window_once(
    feed, cached_batches
):
    edge_cases = [
        event("10:00", None, 2.0),
        event("10:00", 1, None),
        event("10:00", 2, NAN),
        event(None),
    ]
    expected = [
        (window("10:00"), user_id, value, 2) for user_id, value, *_ in edge_cases[:3]
    ]
    feed.add()
    drain(feed, streams.start_silver_filling_in, run_no=1)
    assert not get_parquet_mtimes(feed.path("silver"))

    feed.add(*edge_cases, *edge_cases, event("10:05"))
    drain(feed, streams.start_silver_filling_in, run_no=1)
    assert_rows_equal(read_silver_output(feed), expected)
    assert cached_batches == []

    feed.add(*edge_cases, event("2025-12-31 10:00", None, 4.0))
    drain(
        feed, streams.start_silver_filling_in, options=feed.options("another"), run_no=2
    )
    assert_rows_equal(
        read_silver_output(feed),
        [*expected, (window("2025-12-31 10:00"), None, 4.0, 1)],
    )


def test_backfill_looks_up_existing_rows_only_for_batches_that_can_close_a_window(
    feed, cached_batches
):
    edge_cases = [
        event("10:01", None, 2.0),
        event("10:01", 1, None),
        event("10:01", 2, NAN),
        event(None),
    ]
    feed.add(*EVENT_BATCHES[0], *EVENT_BATCHES[1], event("1969-12-31 23:59:30"))
    drain(feed, streams.start_silver_filling_in, run_no=1)
    for events in (edge_cases, edge_cases, [], [event("10:03")]):
        feed.add(*events)

    job_args = (
        feed.stream(files_per_batch=1),
        feed.path("silver"),
        DEFAULT,
        feed.options("another"),
    )
    query = streams.start_silver_filling_in(*job_args, run_no=2)
    query.awaitTermination()
    backfilled_rows = [
        (window("10:01"), user_id, value, 2) for user_id, value, *_ in edge_cases[:3]
    ]
    assert_rows_equal(read_silver_output(feed), [FIRST_WINDOW_ROW, *backfilled_rows])
    evicted_counts = [
        progress.stateOperators[0].numRowsRemoved for progress in query.recentProgress
    ]
    assert evicted_counts == [0, 1, 0, 0, 0, 3]
    assert cached_batches == [1, 5]


def test_live_table_preserves_existing_files_and_is_idempotent_on_replay(feed):
    feed.add(event("2025-12-31 10:00", 1, 5.0), event("10:00:40", None, 10.0))
    drain(feed, streams.start_live_windows)
    mtimes_before = get_parquet_mtimes(feed.path("silver"))
    feed.add(event("10:00:10", None, 20.0))
    drain(feed, streams.start_live_windows)
    feed.forget_last_commit()
    assert drain(feed, streams.start_live_windows).lastProgress.numInputRows == 1
    assert_rows_equal(
        read_silver_output(feed),
        [(window("2025-12-31 10:00"), 1, 5.0, 1), (window("10:00"), None, 15.0, 2)],
    )
    assert (
        mtimes_before
        and mtimes_before.items() < get_parquet_mtimes(feed.path("silver")).items()
    )


def test_decommission_flushes_open_windows_once_and_blocks_restart(spark, feed):
    feed.add(
        *EVENT_BATCHES[0],
        event("10:02", 2, 1.0),
        event("10:02", 2, None),
        event("10:02", 3, None),
    )
    drain(feed)
    with pytest.raises(ValueError, match="in use"):
        handover.decommission_silver_job(
            spark, feed.path("checkpoint"), feed.path("silver")
        )
    for _ in range(2):
        handover.decommission_silver_job(
            spark, feed.path("checkpoint"), feed.path("final")
        )
    assert_rows_equal(
        read_silver(spark, feed.path("silver"), feed.path("final")),
        [FIRST_WINDOW_ROW, (window("10:02"), 2, 1.0, 2), (window("10:02"), 3, None, 1)],
    )
    with pytest.raises(CheckpointMismatch, match="retired"):
        drain(feed)


def test_decommission_rejects_job_with_uncommitted_batch(spark, feed):
    def fail_batch(_):
        raise RuntimeError("made-up crash")

    feed.add(*EVENT_BATCHES[0])
    with pytest.raises(StreamingQueryException):
        drain(feed, streams.start_silver_by_batch, on_batch=fail_batch)
    with pytest.raises(CheckpointMismatch, match="unfinished"):
        handover.decommission_silver_job(
            spark, feed.path("checkpoint"), feed.path("final")
        )


def test_cutover_must_align_with_boundaries_of_both_window_sizes(feed):
    with pytest.raises(ValueError, match="inside a window"):
        handover.split_at_cutover(feed.stream(), at("10:01"), DEFAULT, PRODUCTION)
