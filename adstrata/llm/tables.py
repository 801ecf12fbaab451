"""Readers for the corpus tables, each stored as ``NAME.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from adstrata.llm.shipping import ship_package
from adstrata.plans.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read(spark, data_dir, "documents")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return _read(spark, data_dir, "benchmark")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
    return _read(spark, data_dir, "pages")


def read_labelled_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join page URLs to ``labels``, flagging low-quality or toxic pages as ``unwanted``."""
    labels = _read(spark, data_dir, "labels").select(
        col("doc_id").alias("page_id"),
        expr("quality = 0 or toxic = 1").alias("unwanted"),
    )
    return read_pages(spark, data_dir).select("page_id", "url").join(labels, "page_id")


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, first shipping the package so that executors can import the operators."""
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, table_name))
