"""Test data builders and a file stream harness. Times default to UTC and dates to 2026-01-01."""

from __future__ import annotations

import json
import math
import os
import shlex
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adstrata import cli, schemas
from adstrata.functions.times import utc
from adstrata.sources.parquet import stream_folder
from adstrata.streaming.runner import RunOptions

NAN, INF = math.nan, math.inf

_TIME = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_DOUBLE = pa.float64()
_WINDOW_TYPE = pa.struct({"start": _TIME, "end": _TIME})

EVENTS_SCHEMA = pa.schema(
    {"user_id": _LONG, "value": _DOUBLE, "event_time": _TIME, "received_at": _TIME}
)
EXPORT_SCHEMA = pa.schema(
    {"user_id": _LONG, "value": _DOUBLE, "time_text": pa.string()}
)
GOLD_SCHEMA = pa.schema(
    {"user_id": _LONG, "total_revenue": _DOUBLE, "total_events": _LONG}
)
SILVER_SCHEMA = pa.schema(
    {
        "window": _WINDOW_TYPE,
        "user_id": _LONG,
        "avg_value": _DOUBLE,
        "event_count": _LONG,
    }
)
MESSAGES_SCHEMA = pa.schema(
    {
        "msg_offset": _LONG,
        "partition_id": _LONG,
        "broker_time": _TIME,
        "msg_key": pa.binary(),
        "payload": pa.binary(),
    }
)


def at(time: str | datetime | None) -> datetime | None:
    if not isinstance(time, str):
        return time
    return utc(f"2026-01-01 {time}" if time[2] == ":" else time)


def window(start: str | datetime, seconds: int = 60) -> tuple[datetime, datetime]:
    return at(start), at(start) + timedelta(seconds=seconds)


def event(time, user_id=1, value=1.0, received_at=None) -> tuple:
    return user_id, value, at(time), at(received_at or time or "10:00")


def make_message(payload, offset=0, broker_time="10:00", partition=0) -> tuple:
    body = payload.encode() if isinstance(payload, str) else payload
    return offset, partition, at(broker_time), None, body


def payload(time, user_id=1, value=1.0) -> str:
    timestamp = time if isinstance(time, int) else at(time).isoformat()
    return json.dumps({"user_id": user_id, "value": value, "timestamp": timestamp})


def make_arrow_table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def get_parquet_mtimes(directory: str | Path) -> dict[str, int]:
    """Map each Parquet file under ``directory`` to its mtime, for detecting rewritten files."""
    parquet_files = Path(directory).rglob("*.parquet")
    return {
        str(file.relative_to(directory)): file.stat().st_mtime_ns
        for file in parquet_files
    }


def run_cli(command: str) -> int:
    """Run a CLI command in the test Spark session and return its exit code."""
    return cli.main(shlex.split(command))


class FileStreamHarness:
    """Manages the input, output, and checkpoint directories for a file-source streaming test."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self.inbox = self.path("inbox")
        os.mkdir(self.inbox)

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def add(self, *rows: tuple, schema: pa.Schema = EVENTS_SCHEMA) -> None:
        """Add one input file. Spark reads files in mtime order, so each is dated a second later."""
        file_index = len(os.listdir(self.inbox))
        staging_file = self.folder / "draft"
        pq.write_table(make_arrow_table(schema, rows), staging_file)
        os.utime(staging_file, (1_800_000_000 + file_index,) * 2)
        staging_file.rename(Path(self.inbox, f"{file_index}.parquet"))

    def send(self, *payloads: str) -> None:
        """Add one input file containing a message for each payload."""
        self.add(
            *(make_message(body, n) for n, body in enumerate(payloads)),
            schema=MESSAGES_SCHEMA,
        )

    def settings(self, *extra_dirs: str, **streaming) -> str:
        """Write a job config that reads the inbox and includes ``extra_dirs``; return its path."""
        defaults = {"drain": True, "state_partitions": 2, "state_on_disk": False}
        paths = {
            name: self.path(name)
            for name in ("silver", "gold", "checkpoint", *extra_dirs)
        }
        config = {
            "source": {"path": self.inbox},
            "paths": paths,
            "streaming": defaults | streaming,
        }
        config_path = self.folder / "settings.json"
        config_path.write_text(json.dumps(config))
        return str(config_path)

    def stream(
        self, schema: str = schemas.EVENTS, files_per_batch: int | None = None
    ) -> DataFrame:
        return stream_folder(self.spark, self.inbox, schema, files_per_batch)

    def options(self, checkpoint: str = "checkpoint", **overrides) -> RunOptions:
        defaults = {"drain": True, "state_partitions": 2, "state_on_disk": False}
        return RunOptions(self.path(checkpoint), **defaults | overrides)

    def forget_last_commit(self) -> None:
        """Delete the last commit to simulate a crash between writing a batch and committing it."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)
