"""Raw message topics backed by Kafka or by a Parquet folder.

Both return the columns of ``schemas.MESSAGES``, so jobs can use them interchangeably.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    lit,
    map_from_arrays,
)
from pyspark.sql.streaming import DataStreamWriter

from adstrata import schemas
from adstrata.functions.times import timestamp_literal, utc
from adstrata.sources import files
from adstrata.sources.checkpoints import Checkpoint
from adstrata.sources.parquet import (
    COMMIT_LOG,
    stream_folder,
    write_and_count,
    write_folder,
)

KAFKA_FORMAT = "kafka"

EARLIEST = "earliest"
LATEST = "latest"

# Start position for a job without a checkpoint: EARLIEST, LATEST, or a broker timestamp.
StartPosition = str | datetime

# The checkpoint stores one starting offset per topic partition.
MAX_PARTITIONS = 200_000

# A task reads at least one row group, and decoding costs far more than reading. Small row groups
# spread one producer's output over many tasks. Payloads rarely repeat, so skip dictionary encoding.
_MESSAGE_WRITE_OPTIONS = {
    "parquet.block.size": 2 << 20,
    "parquet.enable.dictionary#payload": False,
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, e.g. credentials, ``maxOffsetsPerTrigger``, or
    ``minPartitions`` to split a hot partition across several tasks.
    """

    default_start: ClassVar[StartPosition] = LATEST

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, start: StartPosition) -> dict[str, str]:
        if start in (EARLIEST, LATEST):
            start_options = {"startingOffsets": start}
        else:
            start_options = {
                "startingTimestamp": str(round(utc(start).timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        return {**self._connection(), "subscribe": self.name, **start_options}

    def write_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.name}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the broker."""
        reader = spark.read.format(KAFKA_FORMAT).options(**self.read_options(EARLIEST))
        return from_kafka_records(reader.load())

    def read_stream(
        self, spark: SparkSession, start: StartPosition, checkpoint: str
    ) -> DataFrame:
        """Stream messages from ``start``. The connector gives checkpointed offsets precedence."""
        reader = spark.readStream.format(KAFKA_FORMAT).options(
            **self.read_options(start)
        )
        return from_kafka_records(reader.load())

    def send(self, messages: DataFrame) -> int:
        """Publish a batch of messages with at-least-once delivery and return the message count."""
        options = self.write_options()
        return write_and_count(
            to_kafka_records(messages),
            lambda df: df.write.save(format=KAFKA_FORMAT, mode="append", **options),
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        writer = to_kafka_records(messages).writeStream
        return writer.format(KAFKA_FORMAT).options(**self.write_options())

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.bootstrap_servers}


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, for reading a Kafka dump or running without a broker.

    Messages sent here get a ``broker_time`` but no partition or offset.

    Attributes:
        files_per_batch: Maximum number of files to read per micro-batch.
    """

    default_start: ClassVar[StartPosition] = EARLIEST

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the folder."""
        return spark.read.schema(schemas.MESSAGES).parquet(self.path)

    def read_stream(
        self, spark: SparkSession, start: StartPosition, checkpoint: str
    ) -> DataFrame:
        """Stream messages from ``start``.

        As with Kafka, ``start`` is resolved to per-partition offsets for a new checkpoint and
        ignored on restart. Partitions without a starting offset are filtered by broker time.
        """
        position = Checkpoint(spark, checkpoint).pin(
            "start", lambda: self._position(spark, start)
        )
        messages = stream_folder(
            spark, self.path, schemas.MESSAGES, self.files_per_batch
        )
        return messages.filter(_is_at_or_after(position)) if position else messages

    def send(self, messages: DataFrame) -> int:
        """Append a batch of messages and return the message count."""
        if files.exists(messages.sparkSession, files.child(self.path, COMMIT_LOG)):
            raise ValueError(
                f"a stream writes {self.path}, so readers would miss other files"
            )
        return write_and_count(
            _with_broker_time(messages),
            lambda df: write_folder(df, self.path, "append", **_MESSAGE_WRITE_OPTIONS),
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        writer = _with_broker_time(messages).writeStream.format("parquet")
        return writer.options(path=self.path, **_MESSAGE_WRITE_OPTIONS)

    def _position(self, spark: SparkSession, start: StartPosition) -> dict | None:
        if start == EARLIEST:
            return None
        messages = self.read(spark).filter(isnotnull("partition_id"))
        if start == LATEST:
            start_time = datetime.now(UTC)
            start_offset = F.max("msg_offset") + 1
        else:
            start_time = utc(start)
            start_offset = F.min("msg_offset")
            messages = messages.filter(
                col("broker_time") >= timestamp_literal(start_time)
            )
        start_offsets = (
            messages.groupBy("partition_id").agg(start_offset).take(MAX_PARTITIONS + 1)
        )
        if len(start_offsets) > MAX_PARTITIONS:
            raise ValueError(
                f"{self.path} has more than {MAX_PARTITIONS} topic partitions"
            )
        return {
            "moment": start_time.isoformat(),
            "partitions": [partition for partition, _ in start_offsets],
            "offsets": [offset for _, offset in start_offsets],
        }


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_id"),
        col("timestamp").alias("broker_time"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to key/value records for the Kafka connector."""
    return messages.select(col("msg_key").alias("key"), col("payload").alias("value"))


def _is_at_or_after(position: dict) -> Column:
    start_offsets = map_from_arrays(
        lit(position["partitions"]).cast("array<bigint>"),
        lit(position["offsets"]).cast("array<bigint>"),
    )
    offset_filter = col("msg_offset") >= start_offsets[col("partition_id")]
    return coalesce(
        offset_filter, col("broker_time") >= timestamp_literal(position["moment"])
    )


def _with_broker_time(messages: DataFrame) -> DataFrame:
    return messages.select(
        current_timestamp().alias("broker_time"), "msg_key", "payload"
    )
