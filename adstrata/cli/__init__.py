"""Command-line interface. The master, storage and connectors are set in the Spark configuration."""

from __future__ import annotations

import argparse
import logging
import signal
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from adstrata.cli import analyses, jobs, maintenance, plans, streams
from adstrata.cli.common import Commands
from adstrata.jobs.report import ReportError
from adstrata.sources.checkpoints import CheckpointMismatch


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adstrata").setLevel(logging.INFO)
    try:
        return args.action(args) or 0
    except KeyboardInterrupt:
        return 128 + signal.SIGINT
    except (AnalysisException, CheckpointMismatch, ReportError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adstrata", description=__doc__)
    parser.add_argument(
        "--spark-ui", action="store_true", help="let Spark serve its web page"
    )
    commands = Commands(parser)
    for module in (jobs, maintenance, streams, analyses, plans):
        module.add_commands(commands)
    return parser
