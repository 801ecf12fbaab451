"""Helpers for managing the session catalog tables that SQL clients query."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adstrata.sources import files
from adstrata.sources.partitioned import PartitionedTable
from adstrata.sources.replacing import replace_folder
from adstrata.sources.scratch import materialize, create_scratch_folder


@dataclass(frozen=True)
class CatalogTable:
    """A table's catalog identifier, as used by SQL clients."""

    database: str
    table: str

    def __post_init__(self) -> None:
        qualified_table_name(self.database, self.table)


def qualified_table_name(database: str, table: str) -> str:
    """Return the quoted, fully qualified table name."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the table's storage location."""
    description = spark.sql(
        f"DESCRIBE EXTENDED IDENTIFIER({_quote_literal(table)})"
    ).collect()
    details = {row[0]: row[1] for row in description}
    if "Location" not in details:
        raise ValueError(f"{table} is not stored in a folder")
    return files.qualify_path(spark, details["Location"])


def create_database(
    spark: SparkSession, database: str, folder: str | None = None
) -> None:
    """Create a database if it doesn't exist, in ``folder`` or by default in the warehouse."""
    location_clause = f"LOCATION {_quote_literal(folder)}" if folder else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in a scratch folder, for runs that need isolation."""
    database = f"adstrata_{uuid.uuid4().hex}"
    create_database(spark, database, create_scratch_folder(spark))
    return database


def replace_external_table(
    rows: DataFrame, database: str, table: str, path: str
) -> int:
    """Overwrite the external Parquet table at ``path`` with ``rows`` and return the row count.

    The database and table are created if missing. The table points at ``path``, so reading either
    returns the same rows. The old rows are preserved if the write fails.
    """
    spark = rows.sparkSession
    qualified_name = qualified_table_name(database, table)
    location = files.qualify_path(spark, path)
    create_database(spark, database)
    if spark.catalog.tableExists(qualified_name):
        _validate_table_definition(rows, qualified_name, location)
    else:
        files.make_folder(spark, location)
        spark.catalog.createTable(qualified_name, location, "parquet", rows.schema)
    rows_written = replace_folder(rows, location)
    spark.catalog.refreshTable(qualified_name)
    return rows_written


def register_partitioned_table(partitioned_table: PartitionedTable, table: str) -> None:
    """Register a partitioned folder as an external table and recover its current partitions."""
    spark = partitioned_table.spark
    df = partitioned_table.read()
    location = files.qualify_path(spark, partitioned_table.path)
    if spark.catalog.tableExists(table):
        _validate_table_definition(df, table, location)
    else:
        spark.sql(
            f"CREATE TABLE IDENTIFIER({_quote_literal(table)}) ({df.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({_quote_identifier(partitioned_table.column)}) LOCATION {_quote_literal(location)}"
        )
    spark.catalog.recoverPartitions(table)


def replace_partition(rows: DataFrame, table: str, column: str, name: str) -> None:
    """Overwrite one partition with ``rows``, which may be read from that same partition."""
    rows.sparkSession.sql(
        f"INSERT OVERWRITE IDENTIFIER({_quote_literal(table)}) {_partition_spec(column, name)} TABLE {{rows}}",
        rows=materialize(rows.drop(column)),
    )


def drop_partitions(
    spark: SparkSession, table: str, column: str, names: Collection[str]
) -> None:
    """Drop partitions from a table in a single statement, without reading them."""
    if names:
        partition_specs = ", ".join(
            _partition_spec(column, name) for name in sorted(names)
        )
        spark.sql(
            f"ALTER TABLE IDENTIFIER({_quote_literal(table)}) DROP {partition_specs}"
        )


def _validate_table_definition(rows: DataFrame, name: str, folder: str) -> None:
    """Raise on a location or schema mismatch, to protect an unrelated table with the same name."""
    spark = rows.sparkSession
    if (actual_location := get_table_location(spark, name)) != folder:
        raise ValueError(
            f"table {name} is stored at {actual_location}, not at {folder}"
        )
    if (actual_dtypes := spark.table(name).dtypes) != rows.dtypes:
        raise ValueError(
            f"table {name} has the columns {actual_dtypes}, not {rows.dtypes}"
        )


def _partition_spec(column: str, name: str) -> str:
    return f"PARTITION ({_quote_identifier(column)} = {_quote_literal(name)})"


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} is no catalog name: use letters, digits and underscores"
        )
    return f"`{name}`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
