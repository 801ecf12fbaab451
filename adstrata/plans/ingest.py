"""Plans that replay the recorded topic through the streaming job and return its silver output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from adstrata.jobs.ingest import start_ingest
from adstrata.jobs.publish import publish_table
from adstrata.operators.windows import DEFAULT, LOW_LATENCY, PRODUCTION, flatten_window
from adstrata.plans import tables
from adstrata.sources.layers import read_silver
from adstrata.sources.topics import FolderTopic
from adstrata.streaming.silver import start_silver


def silver_stream_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default job, appending and reporting closed one-minute windows per micro-batch.

    Returns the stored silver table, with one row per window and user. The latest windows are
    absent because they are still open.
    """
    replay = tables.replay_topic(spark, data_dir)
    topic = replay.topic()
    silver_path = replay.path("silver")
    query = start_ingest(
        spark, topic, silver_path, DEFAULT, replay.options(), commit_log=False
    )
    query.awaitTermination()
    return _with_epoch_bounds(read_silver(spark, silver_path))


def silver_stream_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production job (five-minute windows) twice to show that reruns are idempotent.

    Windows close ten minutes after their end. They are written to a single directory using Spark's
    commit log, so readers never see a partial batch.
    """
    replay = tables.replay_topic(spark, data_dir)
    topic = replay.topic()
    silver_path = replay.path("silver")
    for _ in range(2):
        start_ingest(
            spark, topic, silver_path, PRODUCTION, replay.options()
        ).awaitTermination()
    return _with_epoch_bounds(read_silver(spark, silver_path))


def silver_stream_restart(
    spark: SparkSession, data_dir: str, stop: str = "2026-03-24 18:00"
) -> DataFrame:
    """Restart the 30-second window job at ``stop``, restoring its watermark and window state.

    A window that is open at the restart aggregates events from both runs. Late events for windows
    that have already closed are dropped.
    """
    replay = tables.replay_topic(spark, data_dir)
    topic = replay.topic(replay.inbox)
    silver_path = replay.path("silver")
    for _ in replay.deliveries("broker_time", stop):
        start_ingest(
            spark, topic, silver_path, LOW_LATENCY, replay.options()
        ).awaitTermination()
    return _with_epoch_bounds(read_silver(spark, silver_path))


def stream_start_at_latest(
    spark: SparkSession, data_dir: str, start: str = "2026-03-24 18:00"
) -> DataFrame:
    """Run the production job from ``start``, skipping the topic's earlier backlog.

    As with a broker, each partition starts at its first offset at or after that timestamp.
    """
    replay = tables.replay_topic(spark, data_dir)
    topic = replay.topic()
    silver_path = replay.path("silver")
    start_ingest(
        spark, topic, silver_path, PRODUCTION, replay.options(), start=start
    ).awaitTermination()
    return _with_epoch_bounds(read_silver(spark, silver_path))


def stream_future_guard(
    spark: SparkSession, data_dir: str, stop: str = "2026-03-25 18:00"
) -> DataFrame:
    """Run the production job, quarantining future-dated messages and restarting at ``stop``.

    Without the guard, one far-future timestamp in the first run would advance the watermark and
    make every event in the second run late.
    """
    replay = tables.replay_topic(spark, data_dir)
    topic = replay.topic(replay.inbox)
    options = replay.options()
    silver_path = replay.path("silver")
    quarantine_path = replay.path("quarantine")
    for _ in replay.deliveries("broker_time", stop):
        query = start_ingest(
            spark,
            topic,
            silver_path,
            PRODUCTION,
            options,
            quarantine_path=quarantine_path,
        )
        query.awaitTermination()
    return flatten_window(_cast_user_id_to_int(read_silver(spark, silver_path)))


def silver_stream_live(
    spark: SparkSession, data_dir: str, waves: int = 12
) -> DataFrame:
    """Run the default job as a long-running query while messages arrive in ``waves`` batches.

    One query processes all batches, so windows close incrementally and late events are dropped.
    Future-dated messages are quarantined, since one of them would make all subsequent batches
    late. The query is stopped externally once the replay ends.
    """
    replay = tables.replay_topic(spark, data_dir)
    topic = replay.topic(replay.inbox)
    options = replay.options(drain=False)
    silver_path = replay.path("silver")
    quarantine_path = replay.path("quarantine")
    query = start_ingest(
        spark, topic, silver_path, DEFAULT, options, quarantine_path=quarantine_path
    )
    replay.play_live(query, "broker_time", waves)
    return _with_epoch_bounds(read_silver(spark, silver_path))


def stream_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load caller-supplied events with a string ``timestamp`` column into silver by two routes.

    The ``direct`` route streams the rows as they are. The ``published`` route sends them through
    a topic first, where a user ID that overflows 32 bits becomes null.
    """
    replay = tables.replay_export(spark, data_dir)
    topic = FolderTopic(replay.path("topic"))
    time_col = "timestamp"
    direct_path = replay.path("direct")
    published_path = replay.path("published")

    events = replay.backlog().withColumnRenamed("time_text", time_col)
    start_silver(
        events, direct_path, DEFAULT, replay.options("rows"), time=time_col
    ).awaitTermination()
    publish_table(
        replay.rows().withColumnRenamed("time_text", time_col), topic, time=time_col
    )
    start_ingest(
        spark, topic, published_path, DEFAULT, replay.options("messages")
    ).awaitTermination()

    def read_route_output(route: str, silver: str) -> DataFrame:
        return flatten_window(read_silver(spark, silver)).select(
            lit(route).alias("route"), "*"
        )

    return read_route_output("direct", direct_path).union(
        read_route_output("published", published_path)
    )


def _cast_user_id_to_int(silver: DataFrame) -> DataFrame:
    """Cast ``user_id`` to a 32-bit integer to match the wire format, even when silver is empty."""
    return silver.withColumn("user_id", col("user_id").cast("int"))


def _with_epoch_bounds(silver: DataFrame) -> DataFrame:
    """Convert window bounds to epoch seconds, since producer timestamps can exceed year 9999."""
    return _cast_user_id_to_int(silver).select(
        unix_seconds("window.start").alias("window_start_s"),
        unix_seconds("window.end").alias("window_end_s"),
        "user_id",
        "avg_value",
        "event_count",
    )
