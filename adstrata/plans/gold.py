"""Plans that produce the gold table or its report."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from adstrata import schemas
from adstrata.functions.times import utc
from adstrata.jobs import main
from adstrata.jobs.gold import publish_gold, refresh_gold, upsert_gold
from adstrata.jobs.ingest import start_ingest
from adstrata.jobs.publish import publish_table
from adstrata.jobs.report import build_report
from adstrata.jobs.restatement import RestatementPaths, restate
from adstrata.operators import report
from adstrata.operators.rollup import roll_up
from adstrata.operators.windows import PRODUCTION, window_metrics
from adstrata.plans import tables
from adstrata.settings import PathSettings, Settings, StreamingSettings
from adstrata.sources import catalog, files
from adstrata.sources.layers import read_gold
from adstrata.sources.ledger import BatchLedger
from adstrata.sources.parquet import write_folder
from adstrata.sources.scratch import create_scratch_folder
from adstrata.sources.topics import FolderTopic
from adstrata.sources.upserts import UpsertTable
from adstrata.sources.versions import VersionedFolder
from adstrata.streaming.gold import start_incremental_gold
from adstrata.streaming.replay import run_number_for_batch, split_by_time

log = logging.getLogger(__name__)

GOLD_TABLE = "metrics_gold"


def user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold directly from stored events: each user's mean of one-minute means and event count.

    This bypasses streaming and stored silver, so no events are late or held in open windows.
    """
    return roll_up(window_metrics(tables.read_typed_events(spark, data_dir), time="ts"))


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job twice and return the stored gold. The second run overwrites the first.

    There is one row per user, with the mean of their window means and the sum of their counts.
    """
    silver_path = tables.table_path(data_dir, "silver_history")
    gold_path = _make_gold_path(spark)
    for _ in range(2):
        refresh_gold(spark, silver_path, gold_path)
    return read_gold(spark, gold_path)


def gold_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold to the catalog twice and read it back through SQL.

    The table is defined over the gold directory, so both contain each user exactly once.
    """
    silver_path = tables.table_path(data_dir, "silver_history")
    gold_path = _make_gold_path(spark)
    database = catalog.create_scratch_database(spark)
    for _ in range(2):
        publish_gold(spark, silver_path, gold_path, database, GOLD_TABLE)
    return spark.sql(
        f"SELECT * FROM {catalog.qualified_table_name(database, GOLD_TABLE)}"
    )


def gold_hourly_runs(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[str] = ("2026-03-02 22:00", "2026-03-02 23:00"),
) -> DataFrame:
    """Return headline totals after each refresh: on empty silver, at each run time, and at the end.

    This simulates the schedule of a new deployment, whose first run finds no closed windows yet.
    """
    scratch_dir = create_scratch_folder(spark)
    silver_path, gold_path, headlines_path = (
        files.child(scratch_dir, n) for n in ("silver", "gold", "headlines")
    )

    def run_refresh(run_no: int) -> None:
        refresh_gold(spark, silver_path, gold_path)
        totals = report.headline(read_gold(spark, gold_path)).drop("all_revenue_text")
        totals.select(lit(run_no).alias("run_no"), "*").write.parquet(
            headlines_path, "append"
        )

    files.make_folder(spark, silver_path)
    run_refresh(0)
    # Include windows that end exactly at the run time.
    cutoffs = [utc(run_time) + timedelta(microseconds=1) for run_time in run_times]
    silver_batches = split_by_time(
        tables.silver_history(spark, data_dir), "window.end", *cutoffs
    )
    for run_no, silver_batch in enumerate(silver_batches, start=1):
        write_folder(silver_batch, silver_path, "append")
        run_refresh(run_no)
    return spark.read.parquet(headlines_path)


def gold_incremental(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[str] = ("2026-02-16", "2026-03-01"),
) -> DataFrame:
    """Upsert gold incrementally over three runs; ``last_run`` is the last run to update each user.

    Each run reads only the new silver rows, yet the totals equal those of a full refresh.
    """
    replay = tables.replay_silver(spark, data_dir)
    gold_path = replay.path("gold")
    last_batch_ids = []
    for history in replay.deliveries("time_window.end", *stops):
        start_incremental_gold(
            tables.as_silver(history), gold_path, replay.options()
        ).awaitTermination()
        last_batch_ids.append(replay.checkpoint().last_committed_batch())
    last_run = run_number_for_batch(schemas.BATCH_COLUMN, last_batch_ids).alias(
        "last_run"
    )
    return (
        UpsertTable.find(spark, gold_path)
        .read()
        .select(*schemas.GOLD_COLUMNS, last_run)
    )


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed gold into the published table and return it with each user's merge action.

    Unlike a refresh, this keeps the users whose windows are no longer in silver.
    """
    versions = VersionedFolder(spark, create_scratch_folder(spark))
    published_gold = tables.gold_snapshot(spark, data_dir)
    upsert_gold(
        tables.silver_history(spark, data_dir), versions, initial=published_gold
    )
    return spark.read.parquet(versions.current())


def topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the entry point in streaming mode, then in batch mode, and return gold.

    The two jobs share only the stored silver, so events in open windows aren't counted.
    """
    replay = tables.replay_topic(spark, data_dir)
    paths = PathSettings(
        replay.path("silver"), replay.path("gold"), replay.path("checkpoint")
    )
    settings = Settings(replay.topic(), paths, StreamingSettings(drain=True))
    for mode in main.MODES:
        main.run(spark, mode, settings)
    return read_gold(spark, settings.paths.gold).withColumn(
        "user_id", col("user_id").cast("int")
    )


def events_to_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production pipeline end to end and return one row of headline totals.

    Events become messages, five-minute silver and a catalog table; the row has a count per stage.
    """
    replay = tables.replay_events(spark, data_dir)
    topic = FolderTopic(replay.path("topic"))
    silver_path = replay.path("silver")
    database = catalog.create_scratch_database(spark)

    message_count = publish_table(tables.ad_events(spark, data_dir), topic)
    start_ingest(
        spark, topic, silver_path, PRODUCTION, replay.options()
    ).awaitTermination()
    gold_run = publish_gold(
        spark, silver_path, replay.path("gold"), database, GOLD_TABLE
    )

    totals = report.headline(
        read_gold(spark, table=catalog.qualified_table_name(database, GOLD_TABLE))
    )
    return totals.drop("has_data").select(
        lit(message_count).cast("bigint").alias("messages"),
        lit(gold_run.silver_rows).cast("bigint").alias("silver_rows"),
        "*",
    )


def job_lifetime_totals(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[str] = ("2026-03-09", "2026-03-16"),
) -> DataFrame:
    """Return cumulative counts of rows read and written by the publish, streaming and gold jobs.

    The events arrive in rounds, and each round restarts all three jobs. The totals after a round
    come from the ledger alone; batch counts and durations are logged.
    """
    replay = tables.replay_events(spark, data_dir)
    topic = FolderTopic(replay.path("topic"))
    ledger = BatchLedger(spark, replay.path("ledger"))
    silver_path = replay.path("silver")
    gold_path = replay.path("gold")
    options = replay.options()
    totals_path = replay.path("totals")
    for round_no, events in enumerate(
        split_by_time(replay.rows(), "received_at", *stops), start=1
    ):
        publish_table(events, topic, ledger=ledger)
        start_ingest(
            spark, topic, silver_path, PRODUCTION, options, ledger=ledger
        ).awaitTermination()
        refresh_gold(spark, silver_path, gold_path, ledger=ledger)
        ledger.totals().withColumn("round_no", lit(round_no)).write.parquet(
            totals_path, "append"
        )
    for job_totals in ledger.totals().collect():
        log.info("%s", job_totals.asDict())
    return spark.read.parquet(totals_path).select(
        "round_no", "job", "rows_read", "rows_written"
    )


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate gold from the full topic and reconcile each user's message counts.

    Each message counts as a reject, duplicate or event. The job is idempotent and runs twice.
    """
    scratch_dir = create_scratch_folder(spark)
    paths = RestatementPaths(
        *(files.child(scratch_dir, name) for name in ("rejects", "silver", "gold"))
    )
    for _ in range(2):
        reconciliation = restate(tables.topic_messages(spark, data_dir), paths)
    return reconciliation


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published gold row, ranked by revenue, with the headline totals.

    NaN revenue is treated as missing: it ranks last and is excluded from the total.
    """
    return build_report(spark, tables.table_path(data_dir, "gold_snapshot")).table()


def report_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the report's headline totals, without sorting: one row, even if gold is empty."""
    return report.headline(tables.gold_snapshot(spark, data_dir))


def revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the report's chart data: each user's revenue, in rank order."""
    return report.get_revenue_series(tables.gold_snapshot(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the top users by revenue in the published gold table.

    Each user appears once, even if gold has duplicate rows. Ties go to the lower user ID.
    """
    return report.leading_users(tables.gold_snapshot(spark, data_dir), count)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total revenue for each decile of ranked users.

    These ten rows summarize a ranking that is too long to chart.
    """
    return report.revenue_deciles(tables.gold_snapshot(spark, data_dir))


def _make_gold_path(spark: SparkSession) -> str:
    """Return a gold path inside a new scratch directory, so its history can be stored next to it."""
    return files.child(create_scratch_folder(spark), "gold")
