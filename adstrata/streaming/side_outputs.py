"""Silver streaming job with side outputs and per-batch audit records, using a single source scan.

A streaming query has only one sink, so side-output rows are unioned with the window aggregates and
split out again at write time. All outputs therefore share the same micro-batches and checkpoint.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from adstrata.functions.numbers import sum_or_zero
from adstrata.operators.windows import Windowing, filter_timed_events
from adstrata.sources.ledger import BatchRecord, BatchLedger
from adstrata.streaming import sinks
from adstrata.streaming.runner import RunOptions
from adstrata.streaming.silver import get_validated_checkpoint, silver_rows


@dataclass(frozen=True)
class SideOutput:
    """Source rows that a silver job writes to a separate output path."""

    rows: DataFrame
    path: str


def share_via_shuffle(df: DataFrame, options: RunOptions) -> DataFrame:
    """Add a shuffle so that multiple query branches can share a stream without recomputing it.

    The shuffle keeps each input partition's rows together, and Spark reuses the exchange. Rows are
    packed into one column to stop per-branch predicate pushdown and column pruning, which would
    prevent that reuse.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = options.state_partitions or shuffle_partitions
    partition_id = (spark_partition_id() % num_partitions).alias("task")
    packed_df = df.select(array(struct("*")).alias("packed"), partition_id)
    return packed_df.repartitionById(num_partitions, "task").select(inline("packed"))


def start_silver_with_late_events(
    events: DataFrame,
    silver_path: str,
    late_path: str,
    windowing: Windowing,
    options: RunOptions,
) -> StreamingQuery:
    """Start a silver stream that writes events dropped by the watermark to ``late_path``."""
    job_args = (share_via_shuffle(events, options), silver_path, windowing, options)
    return start_silver_with_side_outputs(*job_args, late_path=late_path)


def start_silver_with_ledger(
    events: DataFrame,
    silver_path: str,
    ledger: BatchLedger,
    windowing: Windowing,
    options: RunOptions,
) -> StreamingQuery:
    """Start a silver stream that records each batch's input and output counts in the ledger."""
    job_args = (share_via_shuffle(events, options), silver_path, windowing, options)
    return start_silver_with_side_outputs(*job_args, ledger=ledger)


def start_silver_with_side_outputs(
    events: DataFrame,
    silver_path: str,
    windowing: Windowing,
    options: RunOptions,
    *,
    distinct: bool = False,
    aside: SideOutput | None = None,
    late_path: str | None = None,
    ledger: BatchLedger | None = None,
    source: DataFrame | None = None,
) -> StreamingQuery:
    """Start a stream that writes silver and optional side outputs, partitioned by batch ID.

    Derive all input DataFrames from a single :func:`share_via_shuffle` result.

    Args:
        late_path: Output path for all dropped late events, each with the ``window`` it missed.
            They are selected with the previous batch's watermark, the same one Spark uses to drop
            them. Also adds ``value_count`` to silver so that they can be merged in exactly.
        ledger: Ledger in which each batch is recorded before it commits. Rows are counted in the
            result stage, where task retries are not double-counted.
        source: Rows to count as input, if ``events`` is only a subset of what was read.
    """
    state_layout = {"count_values": True} if late_path else {}
    checkpoint = get_validated_checkpoint(
        events, windowing, options, distinct, **state_layout
    )
    side_outputs = {"aside": aside} if aside else {}
    if late_path:
        side_outputs["late"] = SideOutput(
            filter_timed_events(events).select("*", windowing.window()), late_path
        )
    sinks.prepare_output_folders(
        checkpoint, silver_path, *(output.path for output in side_outputs.values())
    )

    windows_df = combined_df = silver_rows(
        events, windowing, checkpoint, distinct=distinct, **state_layout
    )
    branches = [
        output.rows.select(struct("*").alias(name))
        for name, output in side_outputs.items()
    ]
    if ledger:
        branches.append((source or events).select(lit(True).alias("read")))
    for branch in branches:
        combined_df = combined_df.unionByName(branch, allowMissingColumns=True)

    def write_outputs(batch_df: DataFrame, batch_id: int) -> None:
        # Count side-output rows while writing the windows, so empty side outputs need no extra pass.
        output_counts = Observation()
        observed_df = batch_df.observe(
            output_counts,
            *(count(name).alias(name) for name in ("window", *side_outputs)),
        )
        closed_windows_df = observed_df.filter(isnotnull("window")).select(
            *windows_df.columns
        )
        sinks.write_batch(closed_windows_df, silver_path, batch_id)
        for name, output in side_outputs.items():
            if output_counts.get[name]:
                output_df = batch_df.filter(isnotnull(name)).select(f"{name}.*")
                sinks.write_batch(output_df, output.path, batch_id)

    def build_output_filter(batch_id: int) -> Column:
        should_write = isnull("read") if ledger else lit(True)
        if late_path:
            is_late = col("late.window.end") <= checkpoint.watermark(batch_id - 1)
            should_write &= isnull("late") | is_late
        return should_write

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        batch_counts = Observation()
        if ledger:
            batch_df = batch_df.observe(
                batch_counts,
                count("read").alias("rows_read"),
                count("window").alias("rows_written"),
                sum_or_zero("event_count").alias("events_written"),
            )
        # A no-data batch only closes windows and has no side-output rows, so skip caching it.
        may_have_side_rows = side_outputs and checkpoint.reads_input(batch_id)
        action = (
            sinks.reusing_batch(write_outputs) if may_have_side_rows else write_outputs
        )
        action(batch_df.filter(build_output_filter(batch_id)), batch_id)
        if ledger:
            metrics = batch_counts.get | {"seconds": time.monotonic() - start_time}
            ledger.record(
                BatchRecord("silver", checkpoint.identity(), batch_id, **metrics)
            )

    return sinks.start_foreach_batch(combined_df, process_batch, options)
