from pathlib import Path

import pytest

from adstrata.jobs.retention import Retention
from adstrata.schemas import SILVER_COLUMNS
from adstrata.session import session_settings
from adstrata.sources import catalog
from adstrata.sources.layers import DAY_COLUMN, to_daily_rows
from tests.building import (
    NAN,
    SILVER_SCHEMA,
    get_parquet_mtimes,
    make_dataframe,
    window,
)
from tests.comparing import assert_rows_equal

SILVER_ROWS = [
    (window("2026-01-01 10:00"), None, NAN, 4),
    (window("2026-01-01 10:00"), 1, 10.0, 1),
    (window("2026-01-01 10:00"), 1, 10.0, 1),
    (window("2026-01-02 08:00"), 1, None, 2),
    (window("2026-01-02 12:00"), 1, 40.0, 3),
    ((None, None), 2, 5.0, 1),
]
EXPECTED_GOLD_ROWS = [(None, NAN, 4), (1, 20.0, 7), (2, 5.0, 1)]


def append(spark, table, rows):
    silver_df = to_daily_rows(make_dataframe(spark, SILVER_SCHEMA, rows))
    silver_df.coalesce(1).write.saveAsTable(table, "parquet", "append", DAY_COLUMN)


@pytest.fixture
def retention(spark, tmp_path):
    table = catalog.qualified_table_name(
        catalog.create_scratch_database(spark), "silver"
    )
    append(spark, table, SILVER_ROWS)
    return Retention(spark, table, str(tmp_path))


def read_silver_table(retention):
    return retention.spark.table(retention.silver_table).select(*SILVER_COLUMNS)


def totals(retention):
    return retention.gold().drop("expired_rows", "kept_rows")


def test_gold_is_unchanged_as_cutoff_advances(retention):
    first_retained_by_cutoff = {
        "2025-01-01": 0,
        "2026-01-02": 3,
        "2026-01-02 12:00": 4,
        "2026-01-02 13:00": 5,
    }
    for cutoff, first_retained_index in first_retained_by_cutoff.items():
        retention.expire(cutoff)
        assert_rows_equal(
            read_silver_table(retention), SILVER_ROWS[first_retained_index:]
        )
        assert_rows_equal(totals(retention), EXPECTED_GOLD_ROWS)


def test_expire_is_idempotent(retention):
    retention.expire("2026-01-02")
    summary_mtimes = get_parquet_mtimes(retention.summary_path)
    silver_files = read_silver_table(retention).inputFiles()
    retention.expire("2026-01-02")
    assert get_parquet_mtimes(retention.summary_path) == summary_mtimes
    assert sorted(read_silver_table(retention).inputFiles()) == sorted(silver_files)


def test_crash_after_summary_write_does_not_double_count(retention, monkeypatch):
    def crash(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(catalog, "drop_partitions", crash)
        retention.expire("2026-01-02 12:00")
    assert_rows_equal(totals(retention), EXPECTED_GOLD_ROWS)

    retention.expire("2026-01-02 12:00")
    assert_rows_equal(read_silver_table(retention), SILVER_ROWS[4:])
    assert_rows_equal(totals(retention), EXPECTED_GOLD_ROWS)


def test_late_row_in_expired_partition_is_counted(spark, retention):
    retention.expire("2026-01-02")
    append(spark, retention.silver_table, [(window("2026-01-01 09:00"), 3, 6.0, 1)])
    assert_rows_equal(retention.gold().filter("user_id = 3"), [(3, 6.0, 1, 0, 1)])
    retention.expire("2026-01-02")
    assert_rows_equal(retention.gold().filter("user_id = 3"), [(3, 6.0, 1, 1, 0)])


def test_only_expired_partitions_are_anti_joined_to_file_manifest(spark, retention):
    retention.expire("2026-01-02")
    static_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, static_plan_conf | {"spark.sql.maxMetadataStringLength": "999"}
    ):
        plan = retention.gold()._jdf.queryExecution().executedPlan().toString()
    unjoined_plan, joined_plan = plan.split("LeftAnti")
    assert "> 2026-01-01" in unjoined_plan and "> 2026-01-01" not in joined_plan
    assert "<= 2026-01-01" in joined_plan


def test_deleted_files_are_pruned_from_manifest(spark, retention):
    retention.expire("2026-01-02")
    table_dir = catalog.get_table_location(spark, retention.silver_table).removeprefix(
        "file:"
    )
    assert not Path(table_dir, "window_date=2026-01-01").exists()
    retention.expire("2026-01-03")
    [manifest_entry] = spark.read.parquet(
        f"{retention.summary_path}/version-2/sources"
    ).collect()
    assert "2026-01-02" in manifest_entry.source_file
    assert_rows_equal(totals(retention), EXPECTED_GOLD_ROWS)
