"""Commands for repairing and maintaining the silver layer."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from adstrata.cli.common import (
    Commands,
    add_path_options,
    add_result_options,
    add_settings_option,
    write_or_show,
    session,
)
from adstrata.functions.times import utc
from adstrata.jobs import maintenance
from adstrata.jobs.gold import upsert_gold
from adstrata.jobs.restatement import RestatementPaths, restate
from adstrata.jobs.retention import Retention
from adstrata.jobs.upkeep import compact_new_files
from adstrata.operators.windows import DEFAULT, Windowing
from adstrata.sources import files
from adstrata.sources.layers import (
    read_events,
    read_gold,
    read_silver,
    get_daily_silver_table,
)
from adstrata.sources.versions import VersionedFolder
from adstrata.streaming.handover import decommission_silver_job

_COMPACTED_SILVER_HELP = "a compacted silver, with a folder per day"


def add_commands(commands: Commands) -> None:
    parser = commands.add("compact", _compact)
    add_path_options(
        parser, source="the silver folder to read", target="the table by day to write"
    )
    parser.add_argument(
        "--incremental",
        action="store_true",
        help="add only the files that are new since last time",
    )

    parser = commands.add("rebuild-day", _rebuild_day)
    add_path_options(
        parser,
        events="stored events, such as the archive",
        silver=_COMPACTED_SILVER_HELP,
    )
    parser.add_argument("--day", required=True, type=date.fromisoformat, help="in UTC")
    parser.add_argument(
        "--window", type=Windowing, default=DEFAULT, help="1 minute unless given"
    )

    parser = commands.add("backfill", _backfill)
    add_path_options(
        parser,
        export="the missed events",
        silver=_COMPACTED_SILVER_HELP,
        rejects="for unreadable times",
    )
    parser.add_argument(
        "--window", type=Windowing, default=DEFAULT, help="1 minute unless given"
    )
    parser.add_argument(
        "--time-column", default="time_text", help="text or a timestamp"
    )

    parser = commands.add("expire", _expire)
    parser.add_argument(
        "--table", required=True, help="silver as a catalog table by day"
    )
    add_path_options(parser, summary="where the totals of expired rows are kept")
    parser.add_argument(
        "--before", required=True, type=utc, metavar="TIME", help="the cut-off"
    )
    parser.add_argument(
        "--silver", metavar="PATH", help="a compacted silver to define it by"
    )
    parser.add_argument("--gold", metavar="PATH", help="replace this gold afterwards")

    parser = commands.add("restate", _restate)
    add_settings_option(parser)
    add_path_options(
        parser, silver="for the restated windows", rejects="for the rejected messages"
    )
    add_result_options(parser)

    parser = commands.add("retire", _retire)
    add_path_options(
        parser,
        checkpoint="of the stopped job",
        final="a new folder for its open windows",
    )

    parser = commands.add("upsert-gold", _upsert_gold)
    add_path_options(
        parser,
        silver="the silver folder to read",
        versions="the folder to which each merge adds a version",
        initial="the gold to merge into while there is no version",
    )


def _compact(args: Namespace) -> None:
    """Compact a silver folder into a date-partitioned table, deduplicating replayed rows."""
    compact = compact_new_files if args.incremental else maintenance.compact_silver
    compact(session(args), args.source, args.target)


def _rebuild_day(args: Namespace) -> None:
    """Recompute one daily partition of a compacted silver table from stored events."""
    events_df = read_events(session(args), args.events)
    maintenance.rebuild_day(events_df, args.silver, args.day, args.window)


def _backfill(args: Namespace) -> None:
    """Merge exported events into a compacted silver table, exactly once."""
    export_df = session(args).read.parquet(args.export)
    time_column = args.time_column
    maintenance.merge_backfill(
        export_df, args.silver, args.rejects, args.window, time=time_column
    )


def _expire(args: Namespace) -> None:
    """Expire old rows from a silver catalog table, rolling them up into a per-user summary."""
    spark = session(args)
    retention = Retention(spark, args.table, args.summary)
    if args.silver:
        retention.attach(get_daily_silver_table(spark, args.silver))
    retention.expire(args.before)
    if args.gold:
        retention.refresh_gold(args.gold)


def _restate(args: Namespace) -> None:
    """Rebuild gold from the full topic, including repaired and late events and dropping duplicates."""
    spark, settings = session(args), args.settings
    for silver_path in settings.paths.all_silver:
        files.require_disjoint_paths(spark, silver_path, args.silver)
    paths = RestatementPaths(args.rejects, args.silver, settings.paths.gold)
    write_or_show(restate(settings.source.read(spark), paths, settings.windowing), args)


def _retire(args: Namespace) -> None:
    """Decommission a stopped streaming job and write out its open windows."""
    decommission_silver_job(session(args), args.checkpoint, args.final)


def _upsert_gold(args: Namespace) -> None:
    """Upsert recomputed gold into a versioned table, retaining users who are no longer in silver."""
    spark = session(args)
    initial_df = read_gold(spark, args.initial)
    upsert_gold(
        read_silver(spark, args.silver),
        VersionedFolder(spark, args.versions),
        initial_df,
    )
