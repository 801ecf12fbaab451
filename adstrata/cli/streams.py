"""Commands for auxiliary streaming queries that run alongside the silver job.

Each query takes its source, windowing and trigger from the deployment settings. It has its own
output and checkpoint, so it can be started and stopped independently.
"""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adstrata import schemas
from adstrata.cli.common import (
    Commands,
    add_path_options,
    add_settings_option,
    duration,
    session,
)
from adstrata.operators.codec import decode_messages
from adstrata.sources import files
from adstrata.sources.layers import read_gold, stream_committed_silver
from adstrata.sources.topics import EARLIEST, StartPosition
from adstrata.streaming import activity, messages, silver
from adstrata.streaming.gold import start_incremental_gold
from adstrata.streaming.progress import monitor_query
from adstrata.streaming.runner import RunOptions


def add_commands(commands: Commands) -> None:
    streams = commands.group("stream", "Run a further stream beside the silver job.")

    def add(name: str, start: Callable[[Namespace], StreamingQuery]) -> ArgumentParser:
        parser = streams.add(
            name, lambda args: monitor_query(start(args)), inspect.getdoc(start)
        )
        add_settings_option(parser)
        add_path_options(
            parser, output="the folder to write", checkpoint="this stream's own"
        )
        return parser

    add("archive", _start_archive)
    add_path_options(
        add("validate", _start_validation),
        quarantine="where bad messages are set aside",
    )
    add("refill", _start_recovery).add_argument(
        "--run-no", required=True, type=int, help="labels its rows"
    )
    add("gold", _start_incremental_gold)
    add("live", _start_live_windows)
    add("sliding", _start_sliding_windows).add_argument(
        "--slide", required=True, type=duration
    )
    add("sessions", _start_sessions).add_argument(
        "--gap", type=duration, default="30 minutes"
    )
    add("hourly-gold", _start_hourly_gold)
    add("reach", _start_hourly_reach)
    add("leaderboard", _start_leaderboard).add_argument("--count", type=int, default=5)
    add("burst-alerts", _start_burst_alerts).add_argument(
        "--per-minute", type=int, default=20
    )
    add("value-alerts", _start_value_alerts).add_argument(
        "--factor", type=float, default=10.0
    )


def _start_archive(args: Namespace) -> StreamingQuery:
    """Archive all decoded events, partitioned by arrival date, so that windows can be recomputed."""
    return messages.start_archive(
        _read_messages(args), args.output, _build_run_options(args)
    )


def _start_validation(args: Namespace) -> StreamingQuery:
    """Write valid messages as events and quarantine invalid ones with a rejection reason."""
    return messages.start_validation(
        _read_messages(args), args.output, args.quarantine, _build_run_options(args)
    )


def _start_recovery(args: Namespace) -> StreamingQuery:
    """Replay the full topic after checkpoint loss and backfill rows missing from compacted silver."""
    events_df = _events(args, EARLIEST)
    windowing = args.settings.windowing
    options = _build_run_options(args)
    return silver.start_silver_filling_in(
        events_df, args.output, windowing, options, args.run_no
    )


def _start_incremental_gold(args: Namespace) -> StreamingQuery:
    """Update gold incrementally from new silver rows."""
    silver_df = stream_committed_silver(session(args), args.settings.paths.silver)
    return start_incremental_gold(silver_df, args.output, _build_run_options(args))


def _start_live_windows(args: Namespace) -> StreamingQuery:
    """Continuously update a table of all windows, including those still open."""
    windowing = args.settings.windowing
    options = _build_run_options(args)
    return silver.start_live_windows(_events(args), args.output, windowing, options)


def _start_sliding_windows(args: Namespace) -> StreamingQuery:
    """Append sliding windows at the given slide interval."""
    windowing = replace(args.settings.windowing, slide=args.slide)
    return silver.start_silver(
        _events(args), args.output, windowing, _build_run_options(args)
    )


def _start_sessions(args: Namespace) -> StreamingQuery:
    """Append per-user session windows, each closed by an inactivity gap."""
    return activity.start_sessions(
        *_build_job_args(args), args.gap, args.settings.windowing.delay
    )


def _start_hourly_gold(args: Namespace) -> StreamingQuery:
    """Append per-user gold metrics for each closed hourly window."""
    return activity.start_hourly_gold(*_build_job_args(args), args.settings.windowing)


def _start_hourly_reach(args: Namespace) -> StreamingQuery:
    """Append the event count and approximate distinct user count for each closed hourly window."""
    return activity.start_hourly_reach(
        *_build_job_args(args), args.settings.windowing.delay
    )


def _start_leaderboard(args: Namespace) -> StreamingQuery:
    """Append the most active users for each closed hourly window."""
    return activity.start_leaderboard(
        *_build_job_args(args), args.count, args.settings.windowing.delay
    )


def _start_burst_alerts(args: Namespace) -> StreamingQuery:
    """Append an alert for each run of consecutive minutes in which a user has a bot-like event rate."""
    return activity.start_burst_alerts(
        *_build_job_args(args), args.per_minute, args.settings.windowing.delay
    )


def _start_value_alerts(args: Namespace) -> StreamingQuery:
    """Append events whose value exceeds the user's revenue in gold by the given factor."""
    gold_df = read_gold(session(args), args.settings.paths.gold)
    return activity.start_value_alerts(*_build_job_args(args), gold_df, args.factor)


def _build_job_args(args: Namespace) -> tuple[DataFrame, str, RunOptions]:
    return _events(args), args.output, _build_run_options(args)


def _events(args: Namespace, start: StartPosition | None = None) -> DataFrame:
    decoded_df = decode_messages(_read_messages(args, start))
    return decoded_df.select(
        *schemas.EVENT_COLUMNS, decoded_df["broker_time"].alias("received_at")
    )


def _read_messages(args: Namespace, start: StartPosition | None = None) -> DataFrame:
    source = args.settings.source
    checkpoint = _build_run_options(args).checkpoint
    return source.read_stream(session(args), start or args.settings.start, checkpoint)


def _build_run_options(args: Namespace) -> RunOptions:
    files.require_disjoint_paths(
        session(args), args.settings.paths.checkpoint, args.checkpoint
    )
    return replace(args.settings.run_options, checkpoint=args.checkpoint)
