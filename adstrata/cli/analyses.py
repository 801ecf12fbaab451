"""Commands that analyze a single layer: the topic, stored events, silver or gold."""

from __future__ import annotations

from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from adstrata.cli.common import (
    Commands,
    add_path_options,
    add_result_options,
    duration,
    write_or_show,
    session,
    settings_file,
)
from adstrata.functions.times import utc
from adstrata.models.invalid_traffic import score_users
from adstrata.models.returning import predict_returns
from adstrata.models.segments import segment_users
from adstrata.models.traffic import forecast_traffic
from adstrata.models.value import forecast_values
from adstrata.operators import (
    arrivals,
    codec,
    message_checks,
    outliers,
    report,
    rollup,
    silver_checks,
    sketches,
    trends,
    watermarks,
)
from adstrata.operators.windows import Windowing, window_metrics, with_event_time
from adstrata.sources.layers import read_events, read_gold, read_silver
from adstrata.sources.topics import FolderTopic

_AS_OF_OPTION = {
    "required": True,
    "type": utc,
    "metavar": "TIME",
    "help": "where the future begins",
}
_COUNT_OPTION = {"type": int, "default": 20, "help": "users to return"}
_SECONDS_OPTION = {"required": True, "type": int, "nargs": "+", "metavar": "SECONDS"}
_WINDOW_OPTION = {
    "dest": "windowing",
    "type": Windowing,
    "metavar": "SIZE",
    "help": "1 minute by default",
}


class _AnalysisGroup:
    """A group of analysis commands that share an input source."""

    def __init__(
        self,
        commands: Commands,
        add_input_options: Callable[[ArgumentParser], None],
        read_input: Callable[[Namespace], DataFrame],
    ):
        self._commands = commands
        self._add_input = add_input_options
        self._read = read_input

    def add(
        self,
        name: str,
        operator: Callable[..., DataFrame],
        description: str,
        **options: dict[str, Any],
    ) -> None:
        """Register an operator as a command. Options that are set become kwargs, keyed by ``dest``."""
        param_names = set()

        def run(args: Namespace) -> None:
            kwargs = {
                key: value for key, value in vars(args).items() if key in param_names
            }
            write_or_show(operator(self._read(args), **kwargs), args)

        parser = self._commands.add(name, run, description)
        self._add_input(parser)
        for key, spec in options.items():
            flag = f"--{key.replace('_', '-')}"
            param_names.add(
                parser.add_argument(flag, **{"default": SUPPRESS} | spec).dest
            )
        add_result_options(parser)


def add_commands(commands: Commands) -> None:
    layers = commands.group(
        "analyze", "Check or analyse a topic, events, silver or gold."
    )
    _add_topic_commands(
        layers.group("topic", "What senders really send, and what decoding loses.")
    )
    _add_event_commands(
        layers.group("events", "Lateness, traffic and models, from stored events.")
    )
    _add_silver_commands(
        layers.group("silver", "Faults in the stored windows, and trends over them.")
    )
    _add_gold_commands(
        layers.group("gold", "Totals, rankings and segments of the users.")
    )


def _add_topic_commands(commands: Commands) -> None:
    def add_input_options(parser: ArgumentParser) -> None:
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--settings", type=settings_file, metavar="FILE", help="name the topic"
        )
        source_group.add_argument(
            "--path", help="a folder of messages, such as a quarantine"
        )

    def read_input(args: Namespace) -> DataFrame:
        return (FolderTopic(args.path) if args.path else args.settings.source).read(
            session(args)
        )

    add = _AnalysisGroup(commands, add_input_options, read_input).add
    add(
        "decode",
        codec.decode_messages,
        "The event in every message, with nulls for bad input.",
    )
    add(
        "repair",
        codec.repair_messages,
        "The events that strict decoding loses or misreads.",
    )
    add(
        "recover",
        message_checks.recover_messages,
        "The repaired events that pass validation.",
    )
    add(
        "quality",
        message_checks.hourly_quality,
        "How much decodes to nulls, hour by hour.",
    )
    add(
        "keys", message_checks.keys_in_use, "The keys and types in use, and since when."
    )
    add(
        "offsets",
        message_checks.audit_offsets,
        "Load, gaps and backward times per partition.",
    )


def _add_event_commands(commands: Commands) -> None:
    def read_input(args: Namespace) -> DataFrame:
        return with_event_time(read_events(session(args), args.path))

    add = _AnalysisGroup(commands, _add_path_option, read_input).add
    add(
        "windows",
        window_metrics,
        "Silver, with nothing late or withheld.",
        window=_WINDOW_OPTION,
    )
    add("resent", arrivals.drop_resent, "Each event once, with its number of copies.")
    add(
        "delays",
        arrivals.delay_profile,
        "Exact percentiles of how late events arrive, by day.",
    )
    add(
        "watermark-losses",
        watermarks.losses_by_watermark,
        "What each window size would have lost under each watermark delay.",
        sizes=_SECONDS_OPTION,
        delays=_SECONDS_OPTION,
    )
    add(
        "watermark-costs",
        watermarks.costs_by_watermark,
        "Waits and state under each profile.",
    )
    add(
        "window-sizes",
        rollup.compare_window_sizes,
        "Each user's gold figures at several window sizes.",
        sizes=_SECONDS_OPTION,
    )
    add(
        "revenue",
        rollup.compare_revenue_definitions,
        "Gold's mean of means beside the true mean and sum.",
        window=_WINDOW_OPTION,
    )
    add(
        "clipped",
        outliers.clipped_means,
        "Each user's mean value without outliers.",
        deviations={"type": float},
    )
    add(
        "traffic",
        trends.traffic_by_period,
        "Events, users and revenue by hour, day and overall.",
    )
    add(
        "quantiles",
        sketches.daily_value_quantiles,
        "Estimated quantiles of each day's values.",
        percents={"type": int, "nargs": "+", "default": [50, 90, 99]},
    )
    add("heavy-users", sketches.frequent_users, "The hot users.", share={"type": float})
    add(
        "abnormal-users",
        score_users,
        "A score for invalid traffic.",
        threshold={"type": float},
    )
    add(
        "forecast-traffic",
        forecast_traffic,
        "Next week's hourly event counts.",
        as_of=_AS_OF_OPTION | {"dest": "start"},
    )
    add(
        "forecast-returns",
        predict_returns,
        "Who is likely to come back next week.",
        as_of=_AS_OF_OPTION,
    )
    add(
        "forecast-values",
        forecast_values,
        "Each user's mean value next week.",
        as_of=_AS_OF_OPTION,
    )


def _add_silver_commands(commands: Commands) -> None:
    add = _AnalysisGroup(
        commands, _add_path_option, lambda args: read_silver(session(args), args.path)
    ).add
    add(
        "audit",
        silver_checks.audit_windows,
        "Replayed rows, conflicts and window sizes by day.",
    )
    add(
        "overlaps",
        silver_checks.find_overlaps,
        "Windows of a user that cover the same time.",
    )
    add(
        "outages",
        silver_checks.find_outages,
        "The stretches for which silver has nothing.",
        at_least={"type": duration},
    )
    add(
        "hourly",
        trends.hourly_silver,
        "Windows of any size as one row per user and hour.",
    )
    add(
        "history",
        trends.gold_versions,
        "Each user's gold figures as of every active day.",
    )
    add(
        "top-users",
        report.daily_leading_users,
        "Each day's leading users.",
        count=_COUNT_OPTION,
    )
    add(
        "weekly-change",
        trends.week_over_week,
        "Each user's week beside the week before.",
    )
    add(
        "trailing",
        trends.trailing_figures,
        "Each user's moving figures.",
        span={"type": duration},
    )
    add(
        "cohorts",
        trends.retention_cohorts,
        "How many of each week's new users come back.",
    )
    add(
        "sample",
        sketches.sample_users,
        "The whole history of a stable share of the users, for trial runs.",
        share={"type": float, "required": True},
        seed={"type": int},
    )


def _add_gold_commands(commands: Commands) -> None:
    add = _AnalysisGroup(
        commands, _add_path_option, lambda args: read_gold(session(args), args.path)
    ).add
    add("headline", report.headline, "Users, revenue and events added up.")
    add(
        "top-users",
        report.leading_users,
        "The users with the highest revenue.",
        count=_COUNT_OPTION,
    )
    add(
        "deciles",
        report.revenue_deciles,
        "The share of revenue in each tenth of the users.",
    )
    add("segments", segment_users, "Four segments by revenue and activity.")


def _add_path_option(options: ArgumentParser) -> None:
    add_path_options(options, path="the Parquet folder to read")
