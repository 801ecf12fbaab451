"""Parquet tables with partition-level updates."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from adstrata.operators.joins import join_null_safe
from adstrata.sources import files
from adstrata.sources.parquet import COMMIT_LOG, has_output, write_folder
from adstrata.sources.replacing import finish_swap, swap_partitions

# Holds a marker file for each sealed partition. Parquet readers ignore this subfolder.
_SEALED_FOLDER = "_sealed"


def get_partition_names(df: DataFrame, column: str) -> set[str]:
    """Return the distinct non-null values of a partition column as strings."""
    names_df = df.select(column).dropna().distinct().select(col(column).cast("string"))
    return {name for (name,) in names_df.collect()}


def partition_filter(column: str, names: Collection[str]) -> Column:
    """Build a predicate that selects the named partitions."""
    return col(column).cast("string").isin(sorted(names))


def seal_partitions(spark: SparkSession, path: str, names: Collection[str]) -> None:
    """Mark partitions as append-only because their files are referenced elsewhere."""
    marker_folder = files.child(path, _SEALED_FOLDER)
    for name in set(names).difference(files.list_names(spark, marker_folder)):
        files.create_text(spark, files.child(marker_folder, name), "")


def get_sealed_partitions(spark: SparkSession, path: str) -> set[str]:
    return set(files.list_names(spark, files.child(path, _SEALED_FOLDER)))


def rebalance_by_partition(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by the partition column before writing. AQE splits skewed partitions."""
    return df.hint("rebalance", column)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by ``column``. Concurrent writers are not supported.

    Intended for the writer: accessing the data first completes any interrupted partition swap.
    Setting ``sorted_by`` produces smaller files and enables data skipping on that column.
    """

    spark: SparkSession
    path: str
    column: str
    schema: StructType | str
    sorted_by: str | None = None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        finish_swap(self.spark, self.path)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return (
            df
            if partitions is None
            else df.filter(partition_filter(self.column, partitions))
        )

    def partitions(self) -> set[str]:
        """Return the existing partition names by listing the table folder."""
        finish_swap(self.spark, self.path)
        prefix = f"{self.column}="
        names = files.list_names(self.spark, self.path)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def sealed(self) -> set[str]:
        """Return the partitions that must not be overwritten. See :func:`seal_partitions`."""
        return get_sealed_partitions(self.spark, self.path)

    def create(self, df: DataFrame) -> None:
        """Write ``rows`` as a new table. A folder that already holds data is refused."""
        finish_swap(self.spark, self.path)
        if has_output(self.spark, self.path):
            raise ValueError(f"{self.path} already holds data")
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self._prepare_change()
        write_folder(self._arranged(df), self.path, "append", self.column)

    def replace_partitions(self, df: DataFrame, also: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, plus any listed in ``also``."""
        self._prepare_change()
        swap_partitions(self._arranged(df), self.path, self.column, also)

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not in the table, leaving existing files unchanged."""
        if affected := get_partition_names(df, self.column):
            self.append(
                join_null_safe(df, self.read(affected).select(*keys), keys, "left_anti")
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = rebalance_by_partition(df, self.column)
        return (
            df.sortWithinPartitions(self.column, self.sorted_by)
            if self.sorted_by
            else df
        )

    def _prepare_change(self) -> None:
        self._require_layout()
        files.make_folder(self.spark, self.path)
        finish_swap(self.spark, self.path)

    def _require_layout(self) -> None:
        """Reject incompatible folder layouts, where readers would miss the write or fail."""
        for name in files.list_names(self.spark, self.path):
            if name == COMMIT_LOG or not name.startswith((f"{self.column}=", "_", ".")):
                raise ValueError(
                    f"{self.path} is not partitioned by {self.column}: found {name}"
                )
