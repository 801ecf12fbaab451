"""Recorded input tables for the plans, each stored as ``NAME.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstrata import schemas
from adstrata.sources import files
from adstrata.streaming.replay import Replay

# In the recorded silver table, the window column is named ``time_window``.
_SILVER_HISTORY_SCHEMA = f"time_{schemas.SILVER}"
# ``ts`` is stored without a time zone; declaring it as ``timestamp`` reads it as UTC.
_TYPED_EVENTS_SCHEMA = "ts timestamp, user_id bigint, event_type string, value double"


def table_path(data_dir: str, name: str) -> str:
    return files.child(data_dir, f"{name}.parquet")


def ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded events with their arrival timestamps."""
    return _read(spark, data_dir, "ad_events", schemas.EVENTS)


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw topic messages."""
    return _read(spark, data_dir, "topic_messages", schemas.MESSAGES)


def backfill_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported events missing from silver, with timestamps as strings."""
    return _read(spark, data_dir, "backfill_events", schemas.EXPORTED_EVENTS)


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical silver, including replayed rows and mixed window sizes."""
    return as_silver(_read(spark, data_dir, "silver_history", _SILVER_HISTORY_SCHEMA))


def gold_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a published gold snapshot whose source windows are no longer available."""
    return _read(spark, data_dir, "gold_snapshot", schemas.GOLD)


def read_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read another product's events, which have an ``event_type`` and a ``ts`` timestamp."""
    return _read(spark, data_dir, "events", _TYPED_EVENTS_SCHEMA)


def replay_events(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(spark, table_path(data_dir, "ad_events"), schemas.EVENTS)


def replay_topic(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(spark, table_path(data_dir, "topic_messages"), schemas.MESSAGES)


def replay_export(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(
        spark, table_path(data_dir, "backfill_events"), schemas.EXPORTED_EVENTS
    )


def replay_silver(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(spark, table_path(data_dir, "silver_history"), _SILVER_HISTORY_SCHEMA)


def as_silver(history: DataFrame) -> DataFrame:
    return history.withColumnRenamed("time_window", "window")


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
