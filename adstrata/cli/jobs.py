"""Commands for the main pipeline: publishing, silver, gold and reporting."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from dataclasses import replace
from datetime import date

from adstrata.cli.common import (
    Commands,
    add_path_options,
    add_result_options,
    add_settings_option,
    duration,
    write_or_show,
    session,
)
from adstrata.jobs import main
from adstrata.jobs.gold import publish_gold
from adstrata.jobs.health import check_health
from adstrata.jobs.ingest import start_ingest
from adstrata.jobs.publish import publish_stream, publish_table
from adstrata.jobs.reach import daily_summary_table, write_daily_summaries
from adstrata.jobs.report import build_report
from adstrata.operators.sketches import estimate_active_users
from adstrata.operators.windows import Windowing
from adstrata.sources.layers import read_events
from adstrata.sources.ledger import BatchLedger
from adstrata.sources.parquet import stream_folder
from adstrata.sources.topics import FolderTopic, KafkaTopic
from adstrata.streaming.progress import monitor_query
from adstrata.streaming.runner import RunOptions


def add_commands(commands: Commands) -> None:
    parser = commands.add("run", _run)
    parser.add_argument("--mode", required=True, choices=main.MODES)
    add_settings_option(parser)

    _add_ingest_options(commands.add("ingest", _ingest))

    parser = commands.add("publish-gold", _publish_gold)
    add_path_options(
        parser, silver="the silver folder to read", gold="the gold folder to replace"
    )
    parser.add_argument("--database", required=True, help="created if missing")
    parser.add_argument("--table", required=True, help="created if missing")

    parser = commands.add("publish", _publish)
    add_path_options(parser, events="Parquet with user_id, value and a time")
    parser.add_argument(
        "--time-column", default="event_time", help="text or a timestamp"
    )
    add_settings_option(parser)
    parser.add_argument(
        "--checkpoint", metavar="PATH", help="stream the files as they arrive"
    )

    parser = commands.add("report", _report)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--path", help="a gold folder")
    source_group.add_argument("--table", help="a gold table in the catalog")
    parser.add_argument("--rows", type=int, default=20, help="users to show")
    parser.add_argument(
        "--output", metavar="PATH", help="a new folder for the whole ranking"
    )

    parser = commands.add("active-users", _estimate_active_users)
    add_path_options(
        parser, events="stored events", summaries="where one summary per day is kept"
    )
    parser.add_argument(
        "--first-day", type=date.fromisoformat, help="keep the days before it"
    )
    add_result_options(parser)

    parser = commands.add("totals", _totals)
    add_path_options(parser, ledger="where the jobs record their batches")
    add_result_options(parser)

    parser = commands.add("health", _check_health)
    add_settings_option(parser)
    parser.add_argument(
        "--max-lag", type=duration, help="how far the watermark may be behind"
    )


def _add_ingest_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--source", required=True, help="a Kafka topic, or a folder of messages"
    )
    options.add_argument(
        "--bootstrap-servers", help="the brokers, if the source is a topic"
    )
    add_path_options(
        options, output="the silver folder", checkpoint="where the job keeps its place"
    )
    options.add_argument(
        "--window", required=True, type=duration, help="such as '5 minutes'"
    )
    options.add_argument(
        "--watermark", required=True, type=duration, help="such as '10 minutes'"
    )
    options.add_argument(
        "--start", help="earliest, latest or a time; for a new checkpoint only"
    )
    options.add_argument("--drain", action="store_true", help="stop when caught up")
    options.add_argument("--interval", type=duration, help="time between batches")
    options.add_argument(
        "--state-partitions", type=int, help="tasks that share the state"
    )


def _run(args: Namespace) -> None:
    """Run the streaming job (topic to silver) or the batch job (silver to gold)."""
    main.run(session(args), args.mode, args.settings)


def _ingest(args: Namespace) -> None:
    """Run the streaming job without a settings file, for use with a scheduler.

    Closed windows are appended to the output exactly once, using Spark's commit log.
    """
    brokers = args.bootstrap_servers
    source = KafkaTopic(brokers, args.source) if brokers else FolderTopic(args.source)
    windowing = Windowing(args.window, args.watermark)
    options = RunOptions(
        args.checkpoint, args.drain, args.interval, args.state_partitions
    )
    monitor_query(
        start_ingest(
            session(args), source, args.output, windowing, options, start=args.start
        )
    )


def _publish_gold(args: Namespace) -> None:
    """Run the batch job without a settings file and publish gold as a table for SQL clients."""
    publish_gold(session(args), args.silver, args.gold, args.database, args.table)


def _publish(args: Namespace) -> None:
    """Publish Parquet events to the topic, as a single batch or as a file stream."""
    spark, topic = session(args), args.settings.source
    events_df = read_events(spark, args.events)
    time_column = args.time_column
    if args.checkpoint:
        options = replace(args.settings.run_options, checkpoint=args.checkpoint)
        stream_df = stream_folder(spark, args.events, events_df.schema)
        monitor_query(publish_stream(stream_df, topic, options, time=time_column))
    else:
        publish_table(
            events_df, topic, time=time_column, ledger=args.settings.ledger(spark)
        )


def _report(args: Namespace) -> None:
    """Print summary metrics and the top users from gold."""
    report = build_report(session(args), args.path, args.table)
    print(report.summary())
    report.series().show(args.rows)
    if args.output:
        report.table().write.parquet(args.output)


def _estimate_active_users(args: Namespace) -> None:
    """Refresh the daily user summaries and estimate daily and weekly active users."""
    spark = session(args)
    write_daily_summaries(
        read_events(spark, args.events), args.summaries, args.first_day
    )
    write_or_show(
        estimate_active_users(daily_summary_table(spark, args.summaries).read()), args
    )


def _totals(args: Namespace) -> None:
    """Show lifetime batch counts, row counts and durations for each job."""
    write_or_show(BatchLedger(session(args), args.ledger).totals(), args)


def _check_health(args: Namespace) -> int:
    """Check the topic, the tables and the stream's watermark; fail if any is unhealthy."""
    results = check_health(session(args), args.settings, args.max_lag)
    for result in results:
        print(
            f"{result.part:<8}{'ok' if result.healthy else 'FAILED':<8}{result.detail}"
        )
    return 0 if all(result.healthy for result in results) else 1
