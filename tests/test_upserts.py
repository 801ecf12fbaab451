"""Tests for upsert tables, which store per-batch changes and compact them periodically."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from adstrata.sources.upserts import UpsertTable
from tests.building import GOLD_SCHEMA, get_parquet_mtimes, make_dataframe
from tests.comparing import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable.create(
        str(tmp_path), make_dataframe(spark, GOLD_SCHEMA, []), ["user_id"]
    )


def test_read_returns_latest_row_per_key_before_and_after_compaction(spark, table):
    assert table.read().collect() == []
    for batch_id, rows in enumerate(
        [[(1, 1.0, 1), (None, 2.0, 2)], [], [(None, None, 3)]]
    ):
        table.upsert(make_dataframe(spark, GOLD_SCHEMA, rows), batch_id)
    expected = [(1, 1.0, 1, 0), (None, None, 3, 2)]
    assert_rows_equal(table.read(), expected)

    table.fold()
    assert all("_folded" in file for file in table.read().inputFiles())
    assert_rows_equal(table.read(), expected)
    table.upsert(make_dataframe(spark, GOLD_SCHEMA, [(1, 5.0, 4)]), 3)
    assert_rows_equal(table.read(), [(1, 5.0, 4, 3), expected[1]])


def test_compaction_does_not_rewrite_large_snapshot_for_few_changes(spark, table):
    users_df = spark.range(20_000).selectExpr(
        "id user_id", "rand(1) total_revenue", "id total_events"
    )
    for batch_id, batch_df in enumerate([users_df, users_df.limit(1)]):
        table.upsert(batch_df, batch_id)
    table.fold()
    for batch_id in (2, 3):
        table.upsert(users_df.limit(1), batch_id)
    mtimes_before = get_parquet_mtimes(table.path)
    table.fold()
    assert get_parquet_mtimes(table.path) == mtimes_before


def test_failed_upsert_leaves_no_partial_output(spark, table):
    batch_df = make_dataframe(
        spark, GOLD_SCHEMA, [(1, 1.0, 1), (2, 2.0, 2)]
    ).repartition(2)
    table.upsert(batch_df, 0)
    mtimes_before = get_parquet_mtimes(table.path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(batch_df.filter(assert_true(col("user_id") == 1).isNull()), 1)
    assert get_parquet_mtimes(table.path) == mtimes_before


def test_create_rejects_directory_with_unrelated_data(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/numbers")
    with pytest.raises(ValueError, match="other data"):
        UpsertTable.create(f"{tmp_path}/numbers", spark.range(1), ["id"])
