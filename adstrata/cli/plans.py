"""Commands to list the available plans and run one against a directory of input tables."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adstrata.cli.common import Commands, add_result_options, write_or_show, session
from adstrata.plans import (
    analysis,
    estimates,
    gold,
    ingest,
    live,
    messages,
    recovery,
    silver,
)

Plan = Callable[[SparkSession, str], DataFrame]


def available_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in (
            messages,
            ingest,
            recovery,
            live,
            silver,
            gold,
            analysis,
            estimates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def add_commands(commands: Commands) -> None:
    parser = commands.add("plans", _plans)
    parser.add_argument("name", nargs="?", choices=available_plans(), metavar="NAME")

    parser = commands.add("plan", _plan)
    parser.add_argument("name", choices=available_plans(), metavar="NAME")
    parser.add_argument("data_dir", metavar="DATA_DIR")
    add_result_options(parser)


def _plans(args: Namespace) -> None:
    """List the plans that can be run against a directory of input tables, or describe one."""
    descriptions = {
        name: inspect.getdoc(plan) for name, plan in available_plans().items()
    }
    if args.name:
        print(descriptions[args.name])
        return
    width = max(map(len, descriptions))
    for name, description in descriptions.items():
        print(f"{name:<{width}}  {description.splitlines()[0]}")


def _plan(args: Namespace) -> None:
    """Run a plan and show its first rows or write the full result."""
    write_or_show(available_plans()[args.name](session(args), args.data_dir), args)
