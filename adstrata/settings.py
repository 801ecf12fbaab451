"""Deployment settings: source topic, storage paths and windowing."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from adstrata.functions.times import duration_seconds, utc
from adstrata.operators.windows import DEFAULT, Windowing
from adstrata.sources.catalog import CatalogTable, qualified_table_name
from adstrata.sources.ledger import BatchLedger
from adstrata.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopic,
    KafkaTopic,
    StartPosition,
    Topic,
)
from adstrata.streaming.runner import RunOptions


@dataclass(frozen=True)
class PathSettings:
    """Folder paths on storage shared by all executors.

    Attributes:
        quarantine: Optional path where the streaming job quarantines future-dated messages.
        late: Optional path where it stores events that arrived too late for their window.
        compacted: A table partitioned by day that the batch job updates, including late events,
            and then reads instead of the stream's small files.
        ledger: Optional path where the jobs record metrics for each batch.
        earlier_silver: Silver paths of retired streaming jobs, which are still included in gold.
    """

    silver: str
    gold: str
    checkpoint: str
    quarantine: str | None = None
    late: str | None = None
    compacted: str | None = None
    ledger: str | None = None
    earlier_silver: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.earlier_silver, str):
            raise ValueError("paths.earlier_silver must be a list of folders")

    @property
    def all_silver(self) -> list[str]:
        return [*self.earlier_silver, self.silver]


@dataclass(frozen=True)
class StreamingSettings:
    """Streaming job settings. See ``Windowing``, ``RunOptions`` and ``start_ingest``."""

    window: str = DEFAULT.size
    watermark: str = DEFAULT.delay
    start: StartPosition | None = None
    since: datetime | str | None = None
    until: datetime | str | None = None
    commit_log: bool = False
    distinct: bool = False
    drain: bool = False
    interval: str | None = None
    state_partitions: int | None = None
    state_on_disk: bool = True

    def __post_init__(self) -> None:
        Windowing(self.window, self.watermark)
        if self.start not in (None, EARLIEST, LATEST):
            utc(self.start)
        for timestamp in filter(None, (self.since, self.until)):
            utc(timestamp)


@dataclass(frozen=True)
class RetentionSettings:
    """Retention policy for compacted silver. The batch job rolls up expired days into a summary.

    Attributes:
        database, table: The catalog table holding the retained days; created if missing.
        summary: The path for per-user totals over the expired days.
    """

    keep: str
    database: str
    table: str
    summary: str

    def __post_init__(self) -> None:
        duration_seconds(self.keep)
        qualified_table_name(self.database, self.table)

    def cutoff(self, now: datetime) -> datetime:
        """Return the latest UTC midnight that is at least ``keep`` before ``now``."""
        retention_start = utc(now) - timedelta(seconds=duration_seconds(self.keep))
        return utc(retention_start.date())


@dataclass(frozen=True)
class Settings:
    """Top-level settings, with one attribute per section of the config file."""

    source: Topic
    paths: PathSettings
    streaming: StreamingSettings = field(default_factory=StreamingSettings)
    catalog: CatalogTable | None = None
    retention: RetentionSettings | None = None

    def __post_init__(self) -> None:
        if self.retention and not self.paths.compacted:
            raise ValueError("retention works on compacted silver: set paths.compacted")
        paths = self.paths
        if self.streaming.commit_log and (
            paths.quarantine or paths.late or paths.ledger
        ):
            raise ValueError(
                "streaming.commit_log rules out paths.quarantine, .late and .ledger"
            )

    @property
    def windowing(self) -> Windowing:
        return Windowing(self.streaming.window, self.streaming.watermark)

    @property
    def start(self) -> StartPosition:
        """The start position. By default, a new job skips a Kafka backlog but reads a folder's."""
        return self.streaming.start or self.source.default_start

    def ledger(self, spark: SparkSession) -> BatchLedger | None:
        return BatchLedger(spark, self.paths.ledger) if self.paths.ledger else None

    @property
    def run_options(self) -> RunOptions:
        return RunOptions(
            self.paths.checkpoint,
            drain=self.streaming.drain,
            interval=self.streaming.interval,
            state_partitions=self.streaming.state_partitions,
            state_on_disk=self.streaming.state_on_disk,
        )


def load_settings(path: str) -> Settings:
    """Read settings from a TOML or JSON file."""
    parsers = {".toml": tomllib.loads, ".json": json.loads}
    config_file = Path(path)
    if config_file.suffix not in parsers:
        raise ValueError(
            f"settings must be in a {' or '.join(parsers)} file, not {path}"
        )
    return parse_settings(
        parsers[config_file.suffix](config_file.read_text(encoding="utf-8"))
    )


def parse_settings(sections: Mapping[str, Mapping[str, Any]]) -> Settings:
    """Build settings from nested mappings. Unknown keys are rejected as likely typos."""
    section_classes = {
        "source": FolderTopic if "path" in sections.get("source", {}) else KafkaTopic,
        "paths": PathSettings,
        "streaming": StreamingSettings,
        "catalog": CatalogTable,
        "retention": RetentionSettings,
    }
    if unknown_sections := sections.keys() - section_classes.keys():
        raise ValueError(
            f"unknown sections in the settings: {sorted(unknown_sections)}"
        )
    try:
        return Settings(
            **{
                name: section_classes[name](**values)
                for name, values in sections.items()
            }
        )
    except TypeError as error:
        raise ValueError(f"invalid settings: {error}") from error
