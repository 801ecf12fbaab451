"""Readers and storage layouts for the events, silver and gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnull, struct, when

from adstrata import schemas
from adstrata.functions.times import utc_date
from adstrata.sources import files
from adstrata.sources.parquet import COMMIT_LOG, has_output, read_folder
from adstrata.sources.partitioned import PartitionedTable
from adstrata.sources.replacing import read_with_swap_fallback, resolve_readable_folder
from adstrata.sources.upserts import UpsertTable

DAY_COLUMN = "window_date"

# Partition dates are clamped to this range, so that producers with incorrect clocks can't create
# an unbounded number of partitions.
FIRST_DAY = date(1969, 12, 31)
LAST_DAY = date(2100, 1, 1)

# Daily silver has three extra columns for corrections. ``value_count`` is the number of values in
# the mean, if known. ``backfills`` lists the exports merged into the row and the action taken for
# each. ``originals`` holds the metrics that the stream originally wrote for a backfilled row.
CORRECTABLE_SILVER = (
    f"{schemas.SILVER}, value_count bigint, "
    "backfills array<struct<export_id: string, action: string>>, "
    "originals array<struct<avg_value: double, event_count: bigint>>"
)
CORRECTABLE_COLUMNS = (*schemas.SILVER_COLUMNS, "value_count", "backfills", "originals")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read stored events, using ``broker_time`` as ``received_at`` for events from a topic."""
    events = read_folder(spark, path, schemas.EVENTS)
    if "received_at" in events.columns:
        return events
    return events.withColumnRenamed("broker_time", "received_at")


def read_silver(
    spark: SparkSession, *paths: str, columns: Sequence[str] = schemas.SILVER_COLUMNS
) -> DataFrame:
    """Read and union one or more silver folders, regardless of their storage layout."""
    dfs = (_read_layer(spark, path, schemas.SILVER) for path in paths)
    return reduce(DataFrame.union, (df.select(*columns) for df in dfs))


def stream_silver(
    spark: SparkSession, path: str, schema: str = schemas.SILVER
) -> DataFrame:
    """Stream a silver folder as its files arrive, regardless of its storage layout."""
    # Disable partition discovery, which would fail a stream started before any partition existed.
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_committed_silver(spark: SparkSession, path: str) -> DataFrame:
    """Stream each row of a silver folder exactly once, using its commit log.

    Without the log, a batch replayed by the writer gets new file names and would be read as
    new rows.
    """
    if not files.exists(spark, files.child(path, COMMIT_LOG)):
        raise ValueError(
            f"{path} has no commit log, so a replayed batch would count twice"
        )
    return stream_silver(spark, path)


def get_daily_silver_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the day-partitioned silver table that compaction writes and maintenance updates."""
    schema = f"{CORRECTABLE_SILVER}, {DAY_COLUMN} date"
    return PartitionedTable(spark, path, DAY_COLUMN, schema, sorted_by="window.start")


def to_daily_rows(silver: DataFrame) -> DataFrame:
    """Add the UTC date partition column and cast ``user_id`` to bigint for the daily table."""
    day = utc_date("window.start")
    partition_date = (
        when(day < FIRST_DAY, FIRST_DAY).when(day > LAST_DAY, LAST_DAY).otherwise(day)
    )
    return silver.withColumns(
        {"user_id": col("user_id").cast("bigint"), DAY_COLUMN: partition_date}
    )


def streamed_metrics() -> Column:
    """Return an array of the metrics that the stream originally wrote for a daily silver row."""
    current_metrics = array(struct("avg_value", "event_count"))
    return when(isnull("backfills"), current_metrics).otherwise(col("originals"))


def read_gold(
    spark: SparkSession, path: str | None = None, table: str | None = None
) -> DataFrame:
    """Read gold from either a path or a catalog table."""
    if (path is None) == (table is None):
        raise ValueError("name either a gold path or a gold table")
    if table:
        return spark.table(table).select(*schemas.GOLD_COLUMNS)
    gold = _read_layer(spark, resolve_readable_folder(spark, path), schemas.GOLD)
    return gold.select(*schemas.GOLD_COLUMNS)


def require_gold_or_empty(spark: SparkSession, path: str) -> None:
    """Raise if the folder holds non-gold data, so that a mistyped path can't overwrite it."""
    try:
        if has_output(spark, path):
            read_gold(spark, path)
    except (PySparkException, Py4JJavaError) as error:
        raise ValueError(
            f"{path} holds something other than gold and is not replaced"
        ) from error


def _read_layer(spark: SparkSession, path: str, schema_if_empty: str) -> DataFrame:
    upsert_table = UpsertTable.find(spark, path)
    return (
        upsert_table.read()
        if upsert_table
        else read_with_swap_fallback(spark, path, schema_if_empty)
    )
