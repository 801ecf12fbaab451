"""Retention job that rolls expired silver windows into a per-user summary without changing gold.

Retention operates on silver as a catalog table partitioned by day. Expired partitions are dropped
from the table; whether their files are deleted depends on whether it is managed or external.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, every, isnull, lit, try_divide

from adstrata.functions.numbers import sum_or_zero
from adstrata.functions.times import timestamp_literal, utc, utc_date
from adstrata.jobs.gold import GoldRun, replace_gold
from adstrata.operators.rollup import gold_partial_aggregates
from adstrata.schemas import GOLD_COLUMNS
from adstrata.sources import catalog, files
from adstrata.sources.catalog import CatalogTable
from adstrata.sources.layers import DAY_COLUMN
from adstrata.sources.ledger import BatchLedger
from adstrata.sources.parquet import has_output
from adstrata.sources.partitioned import (
    PartitionedTable,
    get_partition_names,
    seal_partitions,
    get_sealed_partitions,
)
from adstrata.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_USER_TOTALS_SCHEMA = "user_id bigint, mean_sum double, mean_count bigint, total_events bigint, rows bigint"
_SOURCE_FILES_SCHEMA = "source_file string, summarized_before timestamp"
_METRIC_COLUMNS = ("mean_sum", "mean_count", "total_events", "rows")


@dataclass(frozen=True)
class Retention:
    """Manages a silver table and the summary of its expired rows.

    The summary holds per-user totals and a manifest of their source files. The manifest prevents
    double counting if a run fails between writing the summary and dropping the rows, and ensures
    that rows later added to an expired partition are picked up. Rewriting such a partition would
    make its old rows look new, so it is sealed: other maintenance jobs treat it as append-only.
    Files deleted from storage are removed from the manifest.
    """

    spark: SparkSession
    silver_table: str
    summary_path: str

    def attach(self, table: PartitionedTable) -> None:
        """Register the compacted table and its current partitions in the catalog.

        Files of expired partitions may still exist, so fully summarized partitions are dropped
        again. This requires listing the files but does not read them.
        """
        catalog.register_partitioned_table(table, self.silver_table)
        current_path = self._versions.current()
        if not current_path or not has_output(self.spark, table.path):
            return
        files_df = self._files_on_storage()
        is_fully_summarized = coalesce(
            utc_date("summarized_before") > col(DAY_COLUMN), lit(False)
        )
        partitions_df = (
            files_df.join(self._sources(current_path), "source_file", "left")
            .groupBy(DAY_COLUMN)
            .agg(every(is_fully_summarized).alias("summarized"))
        )
        summarized_days = get_partition_names(
            partitions_df.filter("summarized"), DAY_COLUMN
        )
        catalog.drop_partitions(
            self.spark, self.silver_table, DAY_COLUMN, summarized_days
        )

    def expire(self, cutoff: datetime | str) -> None:
        """Move the rows whose window starts before ``cutoff`` from the table into the summary."""
        cutoff = utc(cutoff)
        partition_predicate = col(DAY_COLUMN) <= cutoff.date()
        is_expired = partition_predicate & (
            col("window.start") < timestamp_literal(cutoff)
        )
        expired_days = get_partition_names(
            self._silver().filter(is_expired), DAY_COLUMN
        )
        if not expired_days:
            return
        seal_partitions(self.spark, self._folder, expired_days)
        self._summarize(self._unsummarized().filter(is_expired), cutoff)

        cutoff_day = cutoff.date().isoformat()
        if cutoff.time() != time.min and cutoff_day in expired_days:
            retained_df = self._silver().filter(
                (col(DAY_COLUMN) == cutoff.date()) & ~is_expired
            )
            if not retained_df.isEmpty():
                catalog.replace_partition(
                    retained_df, self.silver_table, DAY_COLUMN, cutoff_day
                )
                expired_days.remove(cutoff_day)
        catalog.drop_partitions(self.spark, self.silver_table, DAY_COLUMN, expired_days)
        log.info("expired the rows of %s before %s", self.silver_table, cutoff)

    def gold(self) -> DataFrame:
        """Compute gold over the full history, with per-user ``expired_rows`` and ``kept_rows``."""
        partial_totals = _aggregate_user_totals(self._unsummarized()).withColumn(
            "kept_rows", col("rows")
        )
        if current_path := self._versions.current():
            partial_totals = partial_totals.unionByName(
                self._users(current_path), allowMissingColumns=True
            )
        return partial_totals.groupBy("user_id").agg(
            try_divide(F.sum("mean_sum"), F.sum("mean_count")).alias("total_revenue"),
            F.sum("total_events").alias("total_events"),
            (F.sum("rows") - sum_or_zero("kept_rows")).alias("expired_rows"),
            sum_or_zero("kept_rows").alias("kept_rows"),
        )

    def refresh_gold(
        self,
        gold_path: str,
        table: CatalogTable | None = None,
        ledger: BatchLedger | None = None,
    ) -> GoldRun:
        """Overwrite ``gold_path`` with :meth:`gold` and register it as ``table``, if given."""
        for source_path in (self._folder, self.summary_path):
            files.require_disjoint_paths(self.spark, source_path, gold_path)
        gold = self.gold().select(*GOLD_COLUMNS, col("kept_rows").alias("silver_rows"))
        return replace_gold(gold, gold_path, table, ledger)

    def _summarize(self, expired_df: DataFrame, cutoff: datetime) -> None:
        user_totals = _aggregate_user_totals(expired_df)
        manifest = expired_df.select(
            col("file").alias("source_file"),
            timestamp_literal(cutoff).alias("summarized_before"),
        )
        if current_path := self._versions.current():
            user_totals = user_totals.unionByName(self._users(current_path))
            user_totals = user_totals.groupBy("user_id").agg(
                *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
            )
            existing_entries = self._sources(current_path).join(
                self._files_on_storage(), "source_file", "semi"
            )
            manifest = manifest.unionByName(existing_entries)
        manifest = manifest.groupBy("source_file").agg(
            F.max("summarized_before").alias("summarized_before")
        )
        with self._versions.adding() as version_path:
            user_totals.write.parquet(files.child(version_path, "users"))
            manifest.write.parquet(files.child(version_path, "sources"))

    def _unsummarized(self) -> DataFrame:
        """Return unsummarized rows. Days after the last sealed one skip the manifest join."""
        silver = self._silver().select("*", col("_metadata.file_path").alias("file"))
        if not (current_path := self._versions.current()):
            return silver
        is_summarized = (col("file") == col("source_file")) & (
            col("window.start") < col("summarized_before")
        )
        last_sealed_day = date.fromisoformat(
            max(get_sealed_partitions(self.spark, self._folder))
        )
        is_sealed = col(DAY_COLUMN) <= last_sealed_day
        unmatched_df = silver.filter(is_sealed).join(
            self._sources(current_path), is_summarized, "left_anti"
        )
        return silver.filter(~is_sealed | isnull(DAY_COLUMN)).union(unmatched_df)

    def _files_on_storage(self) -> DataFrame:
        return self.spark.read.load(self._folder, "binaryFile").select(
            col(DAY_COLUMN).cast("date"),
            col("_metadata.file_path").alias("source_file"),
        )

    @property
    def _folder(self) -> str:
        return catalog.get_table_location(self.spark, self.silver_table)

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.summary_path)

    def _silver(self) -> DataFrame:
        return self.spark.table(self.silver_table)

    def _users(self, version_path: str) -> DataFrame:
        return self.spark.read.schema(_USER_TOTALS_SCHEMA).parquet(
            files.child(version_path, "users")
        )

    def _sources(self, version_path: str) -> DataFrame:
        return self.spark.read.schema(_SOURCE_FILES_SCHEMA).parquet(
            files.child(version_path, "sources")
        )


def _aggregate_user_totals(silver: DataFrame) -> DataFrame:
    return silver.groupBy("user_id").agg(
        *gold_partial_aggregates(), count("*").alias("rows")
    )
