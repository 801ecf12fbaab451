"""Replay recorded data through a streaming job to check its behavior on real traffic."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from adstrata.functions.times import timestamp_literal
from adstrata.operators.sizing import ROWS_PER_TASK, compute_num_tasks
from adstrata.session import session_settings
from adstrata.sources import files
from adstrata.sources.checkpoints import Checkpoint
from adstrata.sources.parquet import (
    AGGREGATE_PUSHDOWN_CONF,
    stream_folder,
    write_folder,
)
from adstrata.sources.scratch import create_scratch_folder
from adstrata.sources.topics import EARLIEST, FolderTopic
from adstrata.streaming.runner import RunOptions, process_available_data


def split_by_time(
    df: DataFrame, time_col: str, *cutoffs: datetime | str
) -> Iterator[DataFrame]:
    """Yield one time slice per cutoff, then the remaining rows, including null timestamps."""
    for cutoff in cutoffs:
        yield df.filter(col(time_col) < timestamp_literal(cutoff))
        df = df.filter((col(time_col) >= timestamp_literal(cutoff)) | isnull(time_col))
    yield df


def run_number_for_batch(batch_col: str, last_batch_ids: Sequence[int]) -> Column:
    """Map each batch ID to its 1-based run number, given the last batch ID of every run."""
    return sum(
        ((col(batch_col) > last_id).cast("int") for last_id in last_batch_ids), lit(1)
    )


class Replay:
    """A harness that replays a recorded table and provides scratch storage for streaming jobs."""

    def __init__(
        self,
        spark: SparkSession,
        recording: str,
        schema: str,
        rows_per_task: int = ROWS_PER_TASK,
    ):
        self.spark = spark
        self.recording = recording
        self.schema = schema
        self._rows_per_task = rows_per_task
        self._folder = create_scratch_folder(spark)
        self.inbox = self.path("inbox")
        files.make_folder(spark, self.inbox)

    def path(self, name: str) -> str:
        return files.child(self._folder, name)

    @cached_property
    def tasks(self) -> int:
        """Number of tasks for a batch and its state. One batch may contain the whole recording."""
        with session_settings(self.spark, AGGREGATE_PUSHDOWN_CONF):
            return compute_num_tasks(
                self.spark, self.rows().count(), self._rows_per_task
            )

    def options(self, checkpoint: str = "checkpoint", drain: bool = True) -> RunOptions:
        """Build run options that scale state partition count, rather than size, with the recording.

        State is unloaded if partitions outnumber cores, so at most one store per core stays open.
        """
        unload_state = self.tasks > self.spark.sparkContext.defaultParallelism
        return RunOptions(
            self.path(checkpoint),
            drain=drain,
            state_partitions=self.tasks,
            unload_state=unload_state,
        )

    def topic(self, path: str | None = None) -> FolderTopic:
        """Return a topic backed by the recording, or by ``path`` (e.g. ``inbox``) if given."""
        return FolderTopic(path or self.recording)

    def messages(self, path: str | None = None) -> DataFrame:
        """Stream :meth:`topic` from the earliest message."""
        return self.topic(path).read_stream(
            self.spark, EARLIEST, self.path("checkpoint")
        )

    def checkpoint(self, name: str = "checkpoint") -> Checkpoint:
        return Checkpoint(self.spark, self.path(name))

    def rows(self) -> DataFrame:
        """Read the recording as a static DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.recording)

    def backlog(self) -> DataFrame:
        """Stream the recording without copying it, with all data available immediately."""
        return stream_folder(self.spark, self.recording, self.schema)

    def play_backlog(
        self, start_job: Callable[..., StreamingQuery], *args, **kwargs
    ) -> None:
        """Run ``start_job(backlog, *args, options=options, **kwargs)`` to completion.

        Each task aggregates its whole input before the shuffle, so use at least as many read tasks
        as state partitions. Spark reads that setting from the caller's session on every batch.
        """
        min_partitions = max(self.tasks, self.spark.sparkContext.defaultParallelism)
        with session_settings(
            self.spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
        ):
            start_job(
                self.backlog(), *args, options=self.options(), **kwargs
            ).awaitTermination()

    def even_stops(self, time_col: str, num_slices: int) -> list[datetime]:
        """Return the cutoffs that split the recording into ``num_slices`` equal time intervals."""
        epoch_seconds = unix_seconds(time_col)
        start, end = (
            self.rows().select(F.min(epoch_seconds), F.max(epoch_seconds)).first()
        )
        if start is None:
            return []
        interval = (end - start) / num_slices
        return [
            datetime.fromtimestamp(start + i * interval, UTC)
            for i in range(1, num_slices)
        ]

    def deliveries(
        self, time_col: str, *cutoffs: datetime | str
    ) -> Iterator[DataFrame]:
        """Deliver one time slice per cutoff to ``inbox``, followed by the remaining rows.

        Yields the inbox stream after each delivery. The recording is scanned only once.
        """
        staging_path = create_scratch_folder(self.spark)
        slice_cases = (
            when(col(time_col) < timestamp_literal(cutoff), i)
            for i, cutoff in enumerate(cutoffs)
        )
        sliced_df = self.rows().withColumn(
            "part", coalesce(*slice_cases, lit(len(cutoffs)))
        )
        write_folder(sliced_df, staging_path, "append", "part")
        for slice_id in range(len(cutoffs) + 1):
            slice_path = files.child(staging_path, f"part={slice_id}")
            names = files.list_names(self.spark, slice_path)
            for name in names:
                target_path = files.child(self.inbox, f"{slice_id}-{name}")
                files.rename(self.spark, files.child(slice_path, name), target_path)
            if not names:
                write_folder(self.rows().limit(0), self.inbox, "append")
            yield stream_folder(self.spark, self.inbox, self.schema)

    def play_live(self, query: StreamingQuery, time_col: str, waves: int) -> None:
        """Feed the recording to a running query in ``waves`` equal time slices, then stop it."""
        try:
            for _ in self.deliveries(time_col, *self.even_stops(time_col, waves)):
                process_available_data(query)
        finally:
            query.stop()
