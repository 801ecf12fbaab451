"""Crash-safe overwrites of plain Parquet folders and their partitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from adstrata.sources import files
from adstrata.sources.parquet import read_folder, write_and_count, write_folder

# Previous contents are kept as numbered versions in a sibling folder with this suffix.
HISTORY_SUFFIX = ".history"


def replace_folder(df: DataFrame, path: str) -> int:
    """Overwrite a folder with ``df`` and return the number of rows written.

    The data is fully staged before the old folder is moved to the history and the staging
    folder is renamed into place. Nothing is deleted, so the history also supports rollback.
    """
    spark = df.sparkSession
    with files.draft_folder(spark, _history_path(path)) as staging_path:
        row_count = write_and_count(
            df, lambda out_df: write_folder(out_df, staging_path, "append")
        )
        if files.exists(spark, path):
            files.rename(spark, path, _next_version_path(spark, path))
        try:
            files.rename(spark, staging_path, path)
        finally:
            if (readable_path := resolve_readable_folder(spark, path)) != path:
                files.rename(spark, readable_path, path)
    return row_count


def resolve_readable_folder(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its latest backup if an ongoing or failed overwrite has moved it."""
    if files.exists(spark, path) or not (version := _get_latest_version(spark, path)):
        return path
    return files.child(_history_path(path), str(version))


def swap_partitions(
    df: DataFrame, path: str, column: str, also: Collection[str] = ()
) -> None:
    """Overwrite the partitions present in ``df`` and truncate any others listed in ``also``.

    The data is fully staged first, so ``df`` may read from the partitions it replaces. A single
    rename commits the swap. A failure before the commit leaves the table unchanged; after the
    commit, :func:`finish_swap` completes the swap.
    """
    spark = df.sparkSession
    with files.draft_folder(spark, _history_path(path)) as staging_path:
        write_folder(df, files.child(staging_path, "new"), "append", column)
        for name in also:
            files.make_folder(
                spark, files.child(staging_path, "new", f"{column}={name}")
            )
        files.make_folder(spark, files.child(staging_path, "old"))
        files.rename(spark, staging_path, _pending_path(path))
    finish_swap(spark, path)


def finish_swap(spark: SparkSession, path: str) -> None:
    """Apply any committed but pending swap, moving the replaced partitions to the history."""
    if not files.exists(spark, _pending_path(path)):
        return
    for name in files.list_names(spark, _pending_path(path, "new")):
        if "=" in name:
            if files.exists(spark, target_path := files.child(path, name)):
                files.rename(spark, target_path, _pending_path(path, "old", name))
            files.rename(spark, _pending_path(path, "new", name), target_path)
    files.rename(spark, _pending_path(path), _next_version_path(spark, path))
    spark.catalog.refreshByPath(path)


def read_with_swap_fallback(
    spark: SparkSession, path: str, schema_if_empty: str
) -> DataFrame:
    """Read a folder, falling back to old data for partitions moved out by an unfinished swap."""
    df = read_folder(spark, path, schema_if_empty)
    old_path = _pending_path(path, "old")
    for name in files.list_names(spark, old_path):
        if not files.exists(spark, files.child(path, name)):
            old_df = read_folder(
                spark, files.child(old_path, name), schema_if_empty, basePath=old_path
            )
            df = df.unionByName(old_df, allowMissingColumns=True)
    return df


def _pending_path(path: str, *names: str) -> str:
    return files.child(_history_path(path), "pending", *names)


def _next_version_path(spark: SparkSession, path: str) -> str:
    return files.child(_history_path(path), str(_get_latest_version(spark, path) + 1))


def _history_path(path: str) -> str:
    return path.rstrip("/") + HISTORY_SUFFIX


def _get_latest_version(spark: SparkSession, path: str) -> int:
    names = files.list_names(spark, _history_path(path))
    return max((int(name) for name in names if name.isdigit()), default=0)
