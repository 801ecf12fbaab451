"""Batch jobs that aggregate the silver layer into the gold layer."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from adstrata.functions.numbers import sum_or_zero
from adstrata.operators.rollup import gold_aggregates, merge_gold, roll_up
from adstrata.sources import files
from adstrata.sources.catalog import CatalogTable, replace_external_table
from adstrata.sources.layers import (
    read_gold,
    read_silver,
    require_gold_or_empty,
    get_daily_silver_table,
)
from adstrata.sources.ledger import BatchLedger
from adstrata.sources.replacing import replace_folder
from adstrata.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldRun:
    """Output path, row counts and duration of a gold job run."""

    path: str
    users: int
    silver_rows: int
    seconds: float


def refresh_gold(
    spark: SparkSession,
    silver_path: str | Sequence[str],
    gold_path: str,
    table: CatalogTable | None = None,
    ledger: BatchLedger | None = None,
) -> GoldRun:
    """Aggregate all silver data to one row per user and overwrite the gold directory.

    An empty silver directory produces empty gold. A missing one fails before gold is modified.
    """
    silver_paths = [silver_path] if isinstance(silver_path, str) else silver_path
    for path in silver_paths:
        files.require_disjoint_paths(spark, path, gold_path)
        if get_daily_silver_table(spark, path).sealed():
            raise ValueError(
                f"rows of {path} have expired, so gold needs their summary too"
            )
    silver = read_silver(
        spark, *silver_paths, columns=("user_id", "avg_value", "event_count")
    )
    gold = silver.groupBy("user_id").agg(
        *gold_aggregates(), count("*").alias("silver_rows")
    )
    return replace_gold(gold, gold_path, table, ledger)


def publish_gold(
    spark: SparkSession,
    silver_path: str | Sequence[str],
    gold_path: str,
    database: str,
    table: str,
) -> GoldRun:
    """Refresh gold and register it in the catalog, creating the database and table if missing."""
    return refresh_gold(spark, silver_path, gold_path, CatalogTable(database, table))


def replace_gold(
    gold: DataFrame,
    path: str,
    table: CatalogTable | None = None,
    ledger: BatchLedger | None = None,
) -> GoldRun:
    """Overwrite ``path`` with ``gold`` and register it as ``table``, if given.

    The previous data stays readable until the write completes. An optional ``silver_rows`` column
    is not written; it is summed in the same pass to report the run's input row count.
    """
    start_time = time.monotonic()
    observation = Observation()
    require_gold_or_empty(gold.sparkSession, path)
    silver_rows = col("silver_rows") if "silver_rows" in gold.columns else lit(0)
    gold = gold.observe(observation, sum_or_zero(silver_rows).alias("rows")).drop(
        "silver_rows"
    )
    if table:
        user_count = replace_external_table(gold, table.database, table.table, path)
    else:
        user_count = replace_folder(gold, path)
    run = GoldRun(
        path, user_count, observation.get["rows"], time.monotonic() - start_time
    )
    if ledger:
        ledger.record_run("gold", run.silver_rows, run.users, run.seconds)
    log.info("wrote %d users to %s in %.2f s", run.users, run.path, run.seconds)
    return run


def upsert_gold(
    silver: DataFrame, versions: VersionedFolder, initial: DataFrame
) -> str:
    """Aggregate ``silver``, upsert it into the current gold and return the new version's path.

    ``initial`` is the merge target if no version exists yet. Users no longer in silver keep their
    metrics. The previous version stays current until the new one is fully written.
    """
    current_path = versions.current()
    current_gold = (
        read_gold(silver.sparkSession, current_path) if current_path else initial
    )
    with versions.adding() as version_path:
        merge_gold(current_gold, roll_up(silver)).write.parquet(version_path)
    return version_path
