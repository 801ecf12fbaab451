"""Test that larger replays use more tasks rather than larger tasks, without changing results."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adstrata.operators import activity
from adstrata.operators.sizing import compute_num_tasks
from adstrata.operators.windows import DEFAULT, flatten_window
from adstrata.plans import live, tables
from adstrata.session import session_settings
from adstrata.sources.layers import read_silver
from adstrata.streaming import sinks
from adstrata.streaming.replay import Replay
from adstrata.streaming.silver import start_silver
from tests.building import (
    EVENTS_SCHEMA,
    GOLD_SCHEMA,
    NAN,
    make_arrow_table,
    at,
    event,
    window,
)
from tests.comparing import assert_rows_equal

USERS = range(50)


@pytest.fixture
def record(tmp_path, monkeypatch):
    """Set replay to ten rows per task and return a function that writes ten events per file."""
    monkeypatch.setattr(tables, "Replay", partial(Replay, rows_per_task=10))

    def write_events(events):
        events_dir = tmp_path / "ad_events.parquet"
        events_dir.mkdir()
        for offset in range(0, len(events), 10):
            chunk = make_arrow_table(EVENTS_SCHEMA, events[offset : offset + 10])
            pq.write_table(chunk, events_dir / f"{offset}.parquet")
        return str(tmp_path)

    return write_events


@pytest.fixture
def started(monkeypatch):
    """Capture the streaming queries started during the test."""
    queries = []
    original_start_query = sinks.start_query

    def start_query_spy(*args):
        queries.append(original_start_query(*args))
        return queries[-1]

    monkeypatch.setattr(sinks, "start_query", start_query_spy)
    return queries


def state_partitions(query):
    return [
        operator.numShufflePartitions for operator in query.lastProgress.stateOperators
    ]


def count_scan_tasks(spark, query):
    tracker = spark.sparkContext.statusTracker()
    first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(str(query.runId))))
    return tracker.getStageInfo(min(first_job.stageIds)).numTasks


@pytest.mark.parametrize("tasks_per_core", [1, 3])
def test_state_is_unloaded_when_partitions_exceed_cores(spark, record, tasks_per_core):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    options = tables.replay_events(
        spark, record([event("10:00")] * 10 * num_tasks)
    ).options()
    assert (options.state_partitions, options.unload_state) == (
        num_tasks,
        tasks_per_core > 1,
    )


def test_replay_row_count_uses_aggregate_pushdown(spark, record, monkeypatch, capsys):
    replay = tables.replay_events(spark, record([event("10:00")] * 200))
    dataframe_cls = type(replay.rows())
    original_count = dataframe_cls.count
    original_conf = spark.conf.getAll

    def explain_and_count(df):
        df.groupBy().count().explain("formatted")
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", explain_and_count)
    assert replay.tasks == 20
    assert "PushedAggregation: [COUNT(*)]" in capsys.readouterr().out
    assert spark.conf.getAll == original_conf


def test_task_sizing_counts_null_and_duplicate_rows_across_row_groups(spark, record):
    data_dir = record([event("10:00", None, NAN)] * 100)
    events_dir = Path(data_dir, "ad_events.parquet")
    null_table = make_arrow_table(EVENTS_SCHEMA, [(None, None, None, None)] * 101)
    pq.write_table(
        null_table,
        events_dir / "nulls.parquet",
        row_group_size=7,
        write_statistics=False,
    )
    pq.write_table(make_arrow_table(EVENTS_SCHEMA, []), events_dir / "empty.parquet")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        assert tables.replay_events(spark, data_dir).tasks == 21


@pytest.mark.parametrize("has_file", [False, True])
def test_empty_replay_uses_minimum_task_count(spark, record, has_file):
    replay = tables.replay_events(spark, record([]))
    if has_file:
        spark.createDataFrame([], replay.schema).write.parquet(
            replay.recording, "append"
        )
    assert replay.tasks == compute_num_tasks(spark, 0)


def test_unloaded_state_persists_across_runs(spark, feed):
    runs = {"10:00": False, "10:00:10": True, "10:00:20": True, "11:00": False}
    for time, unload in runs.items():
        feed.add(event(time))
        options = feed.options(state_on_disk=True, unload_state=unload)
        start_silver(
            feed.stream(), feed.path("silver"), DEFAULT, options
        ).awaitTermination()
    silver_df = flatten_window(read_silver(spark, feed.path("silver")))
    assert_rows_equal(silver_df, [(*window("10:00"), 1, 1.0, 3)])


def test_scan_tasks_scale_with_backlog_size(spark, record):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    replay = tables.replay_events(spark, record([event("10:00")] * 10 * num_tasks))
    replay.play_backlog(sinks.append_to_folder, replay.path("copy"))
    assert (
        len(list(Path(replay.path("copy").split(":")[-1]).glob("*.parquet")))
        == num_tasks
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_sliding_window_state_partitions_scale_with_event_count(spark, record, started):
    events = [
        event("10:04", user_id, value) for value in (1.0, 3.0) for user_id in USERS
    ]
    windows_df = live.stream_sliding_windows(spark, record([event("11:00"), *events]))
    window_starts = [at("10:00") + timedelta(minutes=minute) for minute in range(5)]
    expected = [
        (*window(start, 300), user_id, 2.0, 2)
        for start in window_starts
        for user_id in USERS
    ]
    assert_rows_equal(windows_df, expected)
    assert state_partitions(*started) == [11]


def test_deduplicates_across_tasks_with_state_partitions_sized_by_event_count(
    spark, record, started
):
    value_by_user = {user_id: 2.0 for user_id in USERS} | {None: None, -1: NAN}
    events = [
        event("10:00", user_id, value) for user_id, value in value_by_user.items()
    ]
    windows_df = live.stream_dedup_windows(
        spark, record([*events, event("11:00"), *events])
    )
    assert_rows_equal(
        windows_df,
        [
            (*window("10:00"), user_id, value, 1)
            for user_id, value in value_by_user.items()
        ],
    )
    assert state_partitions(*started) == [11, 11]


def test_value_alert_join_partitions_scale_with_backlog_size(
    spark, record, monkeypatch
):
    partition_counts = []
    original_unusual_values = activity.unusual_values

    def unusual_values_spy(events_df, baseline_df, factor):
        alerts_df = original_unusual_values(events_df, baseline_df, factor)
        partition_counts.extend(
            df.rdd.getNumPartitions() for df in (events_df, baseline_df, alerts_df)
        )
        return alerts_df

    monkeypatch.setattr(activity, "unusual_values", unusual_values_spy)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    data_dir = record(
        [event("10:00", 1, 50.0), *[event("10:00", 1, 20.0)] * 9] * num_tasks
    )
    pq.write_table(
        make_arrow_table(GOLD_SCHEMA, [(1, 2.0, 5)]),
        tables.table_path(data_dir, "gold_snapshot"),
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        alerts_df = live.stream_value_alerts(spark, data_dir)
    assert_rows_equal(alerts_df, [(*event("10:00", 1, 50.0), 2.0, 25.0)] * num_tasks)
    assert partition_counts == [num_tasks] * 3


def test_sessions_are_merged_across_scan_tasks(spark, record, started):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    events = [
        event(at("10:00") + timedelta(seconds=second))
        for second in range(10 * num_tasks - 1)
    ]
    sessions_df = live.stream_sessions(spark, record([*events, event("23:00", 2)]))
    session_end = at("10:30") + timedelta(seconds=len(events) - 1)
    assert_rows_equal(sessions_df, [(1, at("10:00"), session_end, 1.0, len(events))])
    assert (count_scan_tasks(spark, *started), state_partitions(*started)) == (
        num_tasks,
        [num_tasks],
    )
