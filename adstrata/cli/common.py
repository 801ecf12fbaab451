"""Shared CLI helpers for command registration, Spark session creation and result output."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adstrata.functions.times import duration_seconds
from adstrata.settings import Settings, load_settings

# A command handler that returns an exit status; None means success.
Action = Callable[[Namespace], int | None]


class Commands:
    """Registers subcommands on an argument parser."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self, name: str, action: Action, description: str | None = None
    ) -> ArgumentParser:
        """Add a command. ``description`` defaults to the action's docstring."""
        parser = self._add_parser(name, description or inspect.getdoc(action))
        parser.set_defaults(action=action)
        return parser

    def group(self, name: str, description: str) -> Commands:
        """Add a command group with its own subcommands."""
        return Commands(self._add_parser(name, description))

    def _add_parser(self, name: str, description: str) -> ArgumentParser:
        return self._parsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )


def session(args: Namespace) -> SparkSession:
    return (
        SparkSession.builder.appName("adstrata")
        .config("spark.ui.enabled", args.spark_ui)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .getOrCreate()
    )


def add_path_options(parser: ArgumentParser, **descriptions: str) -> None:
    """Add a required path option for each keyword, using its value as the help text."""
    for name, description in descriptions.items():
        parser.add_argument(
            f"--{name}", required=True, metavar="PATH", help=description
        )


def add_settings_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--settings",
        required=True,
        type=settings_file,
        metavar="FILE",
        help="in TOML or JSON",
    )


def add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="PATH", help="a new folder for the whole result"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write a DataFrame to Parquet or show it, based on the options from :func:`add_result_options`."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def duration(text: str) -> str:
    """Validate a duration argument such as ``5 minutes`` before Spark starts."""
    duration_seconds(text)
    return text


def settings_file(path: str) -> Settings:
    """Load a settings file argument before Spark starts."""
    try:
        return load_settings(path)
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error
