"""Merge-on-read tables whose upsert cost scales with the number of changed rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from adstrata.schemas import BATCH_COLUMN
from adstrata.sources import files
from adstrata.sources.parquet import write_and_count, write_folder

# Plain Parquet readers ignore these names, so they fail instead of returning duplicate keys.
_DEFINITION = "_upserts.json"
_CHANGES = "_changes"
_FOLDED = "_folded"


@dataclass(frozen=True)
class UpsertTable:
    """A table that stores each batch's changed rows and resolves the latest row per key on read.

    Changes are periodically compacted into a snapshot, so readers need only that snapshot and
    later changes. Each snapshot or batch is immutable and committed by a single rename, so readers
    see only complete batches and a crash never loses data.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType

    @classmethod
    def create(
        cls, path: str, template_df: DataFrame, keys: Sequence[str]
    ) -> UpsertTable:
        """Load the table, or create it with the schema of ``template_df`` plus a batch ID."""
        spark = template_df.sparkSession
        metadata_path = files.child(path, _DEFINITION)
        if not files.exists(spark, metadata_path):
            if any(
                not name.startswith(("_", "."))
                for name in files.list_names(spark, path)
            ):
                raise ValueError(f"{path} already holds other data")
            schema = StructType(
                [*template_df.schema, StructField(BATCH_COLUMN, LongType())]
            )
            metadata = {"keys": list(keys), "schema": schema.toNullable().toDDL()}
            files.create_text(spark, metadata_path, json.dumps(metadata))
        return cls.find(spark, path)

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> UpsertTable | None:
        """Load the table at ``path``, or return None if it is not an upsert table."""
        metadata_path = files.child(path, _DEFINITION)
        if files.is_file(spark, path) or not files.exists(spark, metadata_path):
            return None
        metadata = json.loads(files.read_text(spark, metadata_path))
        return cls(
            spark, path, metadata["keys"], StructType.fromDDL(metadata["schema"])
        )

    @property
    def changes_path(self) -> str:
        return files.child(self.path, _CHANGES)

    def read(self) -> DataFrame:
        """Return the latest row for each key. ``batch_id`` is the last batch that changed it."""
        snapshot_paths, change_paths = self._parts()
        df = self.spark.read.schema(self.schema).parquet(*snapshot_paths, *change_paths)
        if len(snapshot_paths) + len(change_paths) <= 1:
            return df
        value_columns = [name for name in df.columns if name not in self.keys]
        latest_values = (
            max_by(name, BATCH_COLUMN).alias(name) for name in value_columns
        )
        return df.groupBy(*self.keys).agg(*latest_values).select(*df.columns)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch containing one row per changed key. Already stored batches are ignored."""
        self._add(
            df.withColumn(BATCH_COLUMN, lit(batch_id).cast("long")), _CHANGES, batch_id
        )

    def fold(self) -> None:
        """Compact the changes into a new snapshot once they reach the size of the previous one.

        This threshold keeps total snapshot size within a small multiple of the change volume.
        """
        snapshot_paths, change_paths = self._parts()
        if len(change_paths) > 1 and self._bytes(change_paths) >= self._bytes(
            snapshot_paths
        ):
            self._add(self.read(), _FOLDED, self._batches(_CHANGES)[-1])

    def _add(self, df: DataFrame, subfolder: str, batch_id: int) -> None:
        target_path = self._folder(subfolder, batch_id)
        with files.draft_folder(
            self.spark, files.child(self.path, subfolder)
        ) as staging_path:
            row_count = write_and_count(
                df, lambda out_df: write_folder(out_df, staging_path, "append")
            )
            if row_count and not files.exists(self.spark, target_path):
                files.rename(self.spark, staging_path, target_path)

    def _parts(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of all later change batches."""
        snapshot_ids = self._batches(_FOLDED)[-1:]
        change_ids = [
            batch
            for batch in self._batches(_CHANGES)
            if batch > max(snapshot_ids, default=-1)
        ]
        snapshot_paths = [self._folder(_FOLDED, batch) for batch in snapshot_ids]
        return snapshot_paths, [self._folder(_CHANGES, batch) for batch in change_ids]

    def _batches(self, subfolder: str) -> list[int]:
        names = files.list_names(self.spark, files.child(self.path, subfolder))
        return sorted(int(name) for name in names if name.isdigit())

    def _folder(self, subfolder: str, batch_id: int) -> str:
        return files.child(self.path, subfolder, str(batch_id))

    def _bytes(self, folders: list[str]) -> int:
        return sum(files.size_in_bytes(self.spark, folder) for folder in folders)
