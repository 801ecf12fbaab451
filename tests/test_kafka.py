"""Tests for Kafka topics, using a fake connector that has the Kafka schema and needs no broker."""

import pickle
import uuid
from pathlib import Path

import pytest
from pyspark.sql import datasource

from adstrata import schemas
from adstrata.jobs.ingest import start_ingest
from adstrata.jobs.publish import publish_stream, publish_table
from adstrata.operators.windows import DEFAULT
from adstrata.sources import topics
from adstrata.sources.layers import read_silver
from adstrata.sources.topics import LATEST, KafkaTopic
from tests.building import EVENTS_SCHEMA, at, event, make_dataframe, window
from tests.comparing import assert_rows_equal


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    """Return a file-backed topic. The classes are local so they are pickled by value for workers."""
    arrival_time = at("10:00")

    class FileBackedTopic:
        def __init__(self, name):
            self.name = name

        def initialOffset(self):
            return {"delivered": False}

        def latestOffset(self):
            return {"delivered": True}

        def partitions(self, *_):
            return [
                datasource.InputPartition(file)
                for file in tmp_path.glob(f"{self.name}-*")
            ]

        def read(self, partition):
            for offset, (key, value) in enumerate(
                pickle.loads(partition.value.read_bytes())
            ):
                yield key, value, self.name, 3, offset, arrival_time, 0

        def write(self, rows):
            records = [(row.key, row.value) for row in rows]
            Path(tmp_path, f"{self.name}-{uuid.uuid4()}").write_bytes(
                pickle.dumps(records)
            )
            return datasource.WriterCommitMessage()

        def commit(self, *_):
            pass

    class Connector(datasource.DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return self.records(datasource.DataSourceReader, "subscribe")

        def streamReader(self, schema):
            Path(tmp_path, "start").write_text(self.options["startingOffsets"])
            return self.records(datasource.DataSourceStreamReader, "subscribe")

        def writer(self, schema, overwrite):
            return self.records(datasource.DataSourceWriter, "topic")

        def streamWriter(self, schema, overwrite):
            return self.records(datasource.DataSourceStreamWriter, "topic")

        def records(self, base_class, topic_option):
            class TopicAdapter(FileBackedTopic, base_class):
                pass

            return TopicAdapter(self.options[topic_option])

    spark.dataSource.register(Connector)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", Connector.name())
    return KafkaTopic("broker:9092", "events")


def test_published_events_are_ingested_into_silver(spark, feed, topic):
    assert (
        publish_table(
            make_dataframe(spark, EVENTS_SCHEMA, [event("10:00", 1, 10.0)]), topic
        )
        == 1
    )
    feed.add(event("10:00:30", 1, 20.0), event("10:05", 2))
    publish_stream(feed.stream(), topic, feed.options("publishing")).awaitTermination()

    messages_df = topic.read(spark)
    assert messages_df.dtypes == spark.createDataFrame([], schemas.MESSAGES).dtypes
    assert_rows_equal(
        messages_df.drop("payload"),
        [(offset, 3, at("10:00"), None) for offset in (0, 0, 1)],
    )

    query = start_ingest(
        spark, topic, feed.path("silver"), DEFAULT, feed.options(drain=False)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        read_silver(spark, feed.path("silver")), [(window("10:00"), 1, 15.0, 2)]
    )
    assert (feed.folder / "start").read_text() == "latest"


def test_kafka_options():
    # Dummy password, used only in this test.
    topic = KafkaTopic(
        "broker:9092", "events", {"kafka.ssl.key.password": "not-a-secret"}
    )
    connection_options = {"kafka.bootstrap.servers": "broker:9092", **topic.options}
    base_read_options = connection_options | {"subscribe": "events"}
    assert topic.write_options() == connection_options | {"topic": "events"}
    assert topic.read_options(LATEST) == base_read_options | {
        "startingOffsets": "latest"
    }
    assert topic.read_options(at("10:00")) == base_read_options | {
        "startingTimestamp": "1767261600000",
        "startingOffsetsByTimestampStrategy": "latest",
    }
    assert "not-a-secret" not in repr(topic)
