"""Access to a streaming checkpoint: Spark's logs and state, plus the job's own metadata."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis

from adstrata.sources import files


class CheckpointMismatch(RuntimeError):
    """Raised when running from a checkpoint would lose or double-count events."""


@dataclass(frozen=True)
class Checkpoint:
    spark: SparkSession
    path: str

    def pin(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return the value stored under ``name``, persisting ``default_factory()`` on first use."""
        if not files.exists(self.spark, self._note(name)):
            files.create_text(
                self.spark, self._note(name), json.dumps(default_factory())
            )
        return self.pinned(name)

    def pinned(self, name: str) -> Any:
        """Return the value stored under ``name``, or None if there is none."""
        metadata_path = self._note(name)
        if not files.exists(self.spark, metadata_path):
            return None
        return json.loads(files.read_text(self.spark, metadata_path))

    def identity(self) -> str:
        """Return this checkpoint's unique ID, needed because batch IDs start at 0 in each one."""
        return self.pin("id", lambda: uuid.uuid4().hex)

    def require(self, **settings: Any) -> None:
        """Persist the settings that the state depends on, and raise if they differ on restart."""
        stored_settings = self.pin("settings", lambda: settings)
        if stored_settings != settings:
            raise CheckpointMismatch(
                f"the checkpoint {self.path} belongs to a job with {stored_settings}, not {settings}"
            )

    def last_planned_batch(self) -> int | None:
        return _get_latest_log_id(self.spark, files.child(self.path, "offsets"))

    def last_committed_batch(self) -> int | None:
        return _get_latest_log_id(self.spark, files.child(self.path, "commits"))

    @contextmanager
    def unread_batches(self, bookmark_path: str) -> Iterator[range]:
        """Yield the committed batch IDs not yet read by the consumer tracked at ``bookmark_path``.

        They are marked as read if the block exits without an error. Otherwise the next call yields
        the same range, even if the job has advanced, so the consumer can identify its partial work.
        """
        started_log, completed_log = (
            files.child(bookmark_path, log) for log in ("begun", "done")
        )
        start, stop = (
            _get_latest_log_id(self.spark, log) or 0
            for log in (completed_log, started_log)
        )
        last_committed = self.last_committed_batch()
        if start == stop and last_committed is not None and last_committed >= start:
            stop = last_committed + 1
            files.create_text(self.spark, files.child(started_log, str(stop)), "")
        yield range(start, stop)
        if stop > start:
            files.create_text(self.spark, files.child(completed_log, str(stop)), "")

    def watermark_millis(self, batch_id: int | None) -> int:
        """Return the watermark used by a batch in epoch milliseconds, or 0 before any batch."""
        if batch_id is None or batch_id < 0:
            return 0
        metadata, _offsets = self._planned(batch_id)
        return metadata["batchWatermarkMs"]

    def watermark(self, batch_id: int | None) -> Column:
        """Return the watermark used by a batch as a timestamp literal."""
        return timestamp_millis(lit(self.watermark_millis(batch_id)))

    def reads_input(self, batch_id: int) -> bool:
        """Return whether a batch advances any source offset. If not, it only closes windows."""
        if batch_id == 0:
            return True
        (_, start_offsets), (_, end_offsets) = self._planned(
            batch_id - 1
        ), self._planned(batch_id)
        return start_offsets != end_offsets

    def moves_watermark(self, batch_id: int) -> bool:
        """Return whether the watermark advanced since the previous batch. If not, no window closes."""
        return self.watermark_millis(batch_id) > self.watermark_millis(batch_id - 1)

    def state(self, operator: int) -> DataFrame:
        """Read a stateful operator's ``key`` and ``value`` rows. The last operator has ID 0."""
        return (
            self.spark.read.format("statestore")
            .option("operatorId", operator)
            .load(self.path)
        )

    def _planned(self, batch_id: int) -> tuple[dict[str, Any], list[str]]:
        """Read a batch's metadata and per-source end offsets from Spark's write-ahead offset log."""
        entry = files.read_text(
            self.spark, files.child(self.path, "offsets", str(batch_id))
        )
        _version, metadata, *offsets = entry.splitlines()
        return json.loads(metadata), offsets

    def _note(self, name: str) -> str:
        return files.child(self.path, "job", f"{name}.json")


def _get_latest_log_id(spark: SparkSession, log_path: str) -> int | None:
    """Return the highest numeric file name in a log folder, or None if there is none."""
    return max(
        (int(name) for name in files.list_names(spark, log_path) if name.isdigit()),
        default=None,
    )
