"""Reading and writing plain Parquet folders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from adstrata.session import session_settings
from adstrata.sources import files

# The streaming file sink lists its committed files here, and readers ignore all other files.
COMMIT_LOG = "_spark_metadata"

# Unlike Spark's default, this timestamp type has statistics that enable data skipping.
TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# When a table is loaded and counted with these settings, row counts come from the file footers.
# Only Spark's V2 Parquet data source supports this aggregate pushdown.
AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}


def read_folder(
    spark: SparkSession, path: str, schema_if_empty: StructType | str, **options: str
) -> DataFrame:
    """Read a Parquet folder, inferring the schema from its files.

    A folder without data returns an empty DataFrame. A missing folder raises an error, so that a
    mistyped path is never mistaken for an empty table.
    """
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return spark.read.schema(schema_if_empty).parquet(path)


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the existing and new files in a folder, or a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts a folder or a glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def has_output(spark: SparkSession, path: str) -> bool:
    """Return whether a folder has data files or committed batches, including empty batches."""
    names = files.list_names(spark, path)
    names += files.list_names(spark, files.child(path, COMMIT_LOG))
    return any(not name.startswith(("_", ".")) for name in names)


def write_folder(
    rows: DataFrame,
    path: str,
    mode: str,
    partition_by: str | None = None,
    **options: object,
) -> None:
    """Write rows to a folder; ``mode`` is ``append`` or ``overwrite``."""
    options.setdefault("partitionOverwriteMode", "static")
    with session_settings(rows.sparkSession, TIMESTAMP_MICROS_CONF):
        rows.write.options(**options).parquet(path, mode, partition_by)


def replace_partitions(rows: DataFrame, path: str, partition_column: str) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite.

    Spark's commit deletes each old partition before renaming the new one into place. Use this only
    when a retry rewrites the rows in full; otherwise use ``replacing.swap_partitions``.
    """
    write_folder(
        rows, path, "overwrite", partition_column, partitionOverwriteMode="dynamic"
    )


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Write ``rows`` with ``write_fn`` and return the row count, observed in the same pass."""
    observation = Observation()
    write_fn(rows.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]
