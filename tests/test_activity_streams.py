"""Tests for streaming state across restarts: sessions, bursts, hourly aggregates and incremental gold."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adstrata import schemas
from adstrata.operators.activity import unusual_values, build_value_baselines
from adstrata.session import session_settings
from adstrata.sources.checkpoints import CheckpointMismatch
from adstrata.sources.layers import read_gold
from adstrata.streaming import activity
from adstrata.streaming.gold import start_incremental_gold
from tests.building import (
    GOLD_SCHEMA,
    NAN,
    SILVER_SCHEMA,
    at,
    get_parquet_mtimes,
    event,
    make_dataframe,
    window,
)
from tests.comparing import assert_rows_equal


def run_incrementally(feed, start_query, *batches, **kwargs):
    """Run the streaming query once per input batch and return its cumulative output."""
    for events in batches:
        feed.add(*events)
        start_query(
            feed.stream(), feed.path("out"), feed.options(), **kwargs
        ).awaitTermination()
    return feed.spark.read.parquet(feed.path("out")).drop("batch_id")


def test_event_from_later_run_merges_two_sessions(feed):
    sessions_df = run_incrementally(
        feed,
        activity.start_sessions,
        [event("10:00", 1, 3.0), event("10:35", 1, 6.0)],
        [event("10:30", 1, 9.0), event("11:15", 2), event("23:00", None)],
    )
    assert_rows_equal(sessions_df, [(1, at("10:00"), at("11:05"), 6.0, 3)])


def test_burst_spans_runs_and_is_emitted_after_it_ends(feed):
    def repeat_event(time, count):
        return [event(time)] * count

    initial_alerts_df = run_incrementally(
        feed,
        activity.start_burst_alerts,
        repeat_event("10:00", 20) + repeat_event("10:01", 15) + [event("10:02:30", 2)],
        repeat_event("10:01:30", 15)
        + repeat_event("10:02", 20)
        + [event("10:04:59.999999", 2)],
    )
    assert initial_alerts_df.isEmpty()
    final_alerts_df = run_incrementally(
        feed, activity.start_burst_alerts, [event("10:05", 2)], [event("11:00", 2)]
    )
    assert_rows_equal(final_alerts_df, [(1, at("10:00"), at("10:03"), 70, 30)])


def test_hourly_gold_aggregates_minute_windows_closed_in_different_runs(feed):
    hourly_df = run_incrementally(
        feed,
        activity.start_hourly_gold,
        [event("10:00", 1, 10.0), event("10:00:30", 1, 20.0), event("10:59", 1, 60.0)],
        [event("10:58:30", 1, None), event("11:01", 1)],
    )
    assert_rows_equal(hourly_df, [(at("10:00"), 1, 3, 37.5, 4)])


def test_leaderboard_ranks_users_after_hourly_window_closes(feed):
    feed.add(event("10:10", 3), event("10:20", 3), event("10:59", 2))
    activity.start_leaderboard(
        feed.stream(), feed.path("out"), feed.options()
    ).awaitTermination()
    remaining_events = [event("10:30", 2), event("10:40", 1), event("11:10", 1)]
    leaderboard_df = run_incrementally(
        feed, activity.start_leaderboard, remaining_events, count=2
    )
    assert_rows_equal(
        leaderboard_df, [(at("10:00"), 1, 2, 1.0, 2), (at("10:00"), 2, 3, 1.0, 2)]
    )


def test_hourly_reach_deduplicates_users_across_runs(feed):
    hourly_df = run_incrementally(
        feed,
        activity.start_hourly_reach,
        [event("09:00", None), event("10:00", 1), event("10:01", 2)],
        [event("10:02", 1), event("10:03", None), event("11:10", 1)],
    )
    assert_rows_equal(hourly_df, [(at("09:00"), 1, 0), (at("10:00"), 4, 2)])


def test_value_alerts_are_idempotent_on_replay(spark, feed):
    gold_df = make_dataframe(
        spark, GOLD_SCHEMA, [(1, 2.0, 5), (1, 2.0, 5), (2, NAN, 1), (None, 1.0, 1)]
    )
    events = [event(None, 1, 50.0), event("10:00", 1, 20.0), event("10:00", 2, 99.0)]
    run_incrementally(
        feed,
        activity.start_value_alerts,
        [*events, event("10:00", None, 99.0)],
        gold=gold_df,
    )
    feed.forget_last_commit()
    alerts_df = run_incrementally(feed, activity.start_value_alerts, [], gold=gold_df)
    assert_rows_equal(alerts_df, [(1, 50.0, None, at("10:00"), 2.0, 25.0)])


def test_alert_batches_do_not_leak_checkpoints_or_shuffle_gold(spark, feed, capsys):
    gold_df = spark.range(20_000).selectExpr(
        "id user_id", "2D total_revenue", "1L total_events"
    )
    baselines = build_value_baselines(gold_df)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().split(":")[-1])
    for user in range(10):
        feed.add(event("10:00", user, 50.0), event("10:00", user, 5.0))
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query_args = (feed.stream(files_per_batch=1), feed.path("out"), feed.options())
        activity.start_value_alerts(*query_args, gold_df).awaitTermination()
        unusual_values(spark.read.parquet(feed.inbox), baselines, 10).explain()
    assert spark.read.parquet(feed.path("out")).count() == 10
    assert (
        len(set(checkpoint_dir.glob("rdd-*")) - checkpoints_before) == 1
    ), "only the copy of gold at the start"
    plan_above_gold_scan = (
        capsys.readouterr().out.split("InMemoryTableScan")[0].split("FileScan")[-1]
    )
    assert "Exchange" not in plan_above_gold_scan


def test_incremental_gold_writes_only_changed_users_and_is_idempotent_on_replay(
    spark, feed
):
    def run_query():
        silver_df = feed.stream(schemas.SILVER)
        query = start_incremental_gold(silver_df, feed.path("gold"), feed.options())
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    users = [None, *range(1999)]
    changed_users = [None, *range(19)]
    feed.add(
        *((window("10:00"), user, 10.0, 2) for user in users), schema=SILVER_SCHEMA
    )
    run_query()
    files_before = get_parquet_mtimes(feed.path("gold"))
    feed.add(
        *((window("10:01"), user, 30.0, 5) for user in changed_users),
        schema=SILVER_SCHEMA,
    )
    assert run_query() == 20
    feed.forget_last_commit()
    assert run_query() == 20

    expected = [
        (user, 20.0, 7) if user in changed_users else (user, 10.0, 2) for user in users
    ]
    assert_rows_equal(read_gold(spark, feed.path("gold")), expected)
    files_after = get_parquet_mtimes(feed.path("gold"))
    assert files_before.items() < files_after.items()
    new_files = (
        Path(feed.path("gold"), name)
        for name in files_after.keys() - files_before.keys()
    )
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 20
    with pytest.raises(CheckpointMismatch):
        start_incremental_gold(
            feed.stream(schemas.SILVER), feed.path("gold"), feed.options("new")
        )
