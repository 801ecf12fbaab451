from datetime import date
from itertools import count

import pytest
from pyspark.sql.functions import col

from adstrata.jobs.maintenance import (
    CompactionStats,
    compact_silver,
    merge_backfill,
    rebuild_day,
)
from adstrata.operators.windows import Windowing
from adstrata.sources import files
from adstrata.sources.layers import read_silver
from tests.building import (
    EVENTS_SCHEMA,
    EXPORT_SCHEMA,
    NAN,
    SILVER_SCHEMA,
    get_parquet_mtimes,
    event,
    make_dataframe,
    window,
)
from tests.comparing import assert_rows_equal

FIRST_DAY_ROWS = [(window("10:00"), 1, 10.0, 3), (window("10:00"), 1, 20.0, 1)]
FIRST_DAY_ROWS += [(window("10:00"), None, NAN, 1)]
OTHER_PARTITION_ROWS = [
    (window("2026-01-02 10:00"), 1, None, 1),
    ((None, None), 1, 1.0, 1),
]


@pytest.fixture
def appended(spark, tmp_path):
    """Simulate streaming silver output: small files, every row duplicated, 32-bit user IDs."""
    silver_df = make_dataframe(
        spark, SILVER_SCHEMA, (FIRST_DAY_ROWS + OTHER_PARTITION_ROWS) * 2
    )
    int32_df = silver_df.withColumn("user_id", col("user_id").cast("int"))
    int32_df.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "appended"))
    return str(tmp_path / "appended")


@pytest.fixture
def silver(spark, appended, tmp_path):
    compact_silver(spark, appended, str(tmp_path / "silver"))
    return str(tmp_path / "silver")


def get_other_partition_mtimes(silver_path):
    return {
        name: mtime
        for name, mtime in get_parquet_mtimes(silver_path).items()
        if "2026-01-01" not in name
    }


def test_compaction_writes_one_file_per_day_and_preserves_source(
    spark, appended, tmp_path
):
    compacted_path = str(tmp_path / "once")
    recompacted_path = str(tmp_path / "twice")
    source_mtimes = get_parquet_mtimes(appended)
    assert compact_silver(spark, appended, compacted_path) == CompactionStats(
        10, 10, 5, 3
    )
    assert compact_silver(spark, compacted_path, recompacted_path) == CompactionStats(
        5, 3, 5, 3
    )
    assert_rows_equal(
        read_silver(spark, recompacted_path), FIRST_DAY_ROWS + OTHER_PARTITION_ROWS
    )
    with pytest.raises(ValueError, match="overlaps"):
        compact_silver(spark, appended, appended + "/")
    with pytest.raises(ValueError, match="already holds data"):
        compact_silver(spark, appended, compacted_path)
    assert get_parquet_mtimes(appended) == source_mtimes


def test_rebuild_overwrites_only_target_partition(spark, silver):
    mtimes_before = get_other_partition_mtimes(silver)
    times = [
        "2025-12-31 23:59:59.999999",
        "00:00",
        "23:59:59.999999",
        "2026-01-02",
        None,
    ]
    events_df = make_dataframe(
        spark, EVENTS_SCHEMA, [event(time, 5, 2.0) for time in times]
    )
    for _ in range(2):
        rebuild_day(events_df, silver, date(2026, 1, 1))
        rebuilt_rows = [(window("00:00"), 5, 2.0, 1), (window("23:59"), 5, 2.0, 1)]
        assert_rows_equal(
            read_silver(spark, silver), rebuilt_rows + OTHER_PARTITION_ROWS
        )

    rebuild_day(make_dataframe(spark, EVENTS_SCHEMA, []), silver, date(2026, 1, 1))
    assert_rows_equal(read_silver(spark, silver), OTHER_PARTITION_ROWS)
    assert get_other_partition_mtimes(silver) == mtimes_before


def test_rebuild_requires_daily_partitions_and_day_aligned_windows(spark, appended):
    events_df = make_dataframe(spark, EVENTS_SCHEMA, [event("10:00")])
    with pytest.raises(ValueError, match="not partitioned"):
        rebuild_day(events_df, appended, date(2026, 1, 1))
    with pytest.raises(ValueError, match="midnight"):
        rebuild_day(events_df, appended, date(2026, 1, 1), Windowing("7 minutes"))


def test_backfill_merge_is_idempotent(spark, silver, tmp_path):
    rejects_path = str(tmp_path / "rejects")
    mtimes_before = get_other_partition_mtimes(silver)
    rows = [
        (1, 50.0, "2026-01-01 10:00:05"),
        (2, 7.0, "2026-01-01T10:00:05Z"),
        (1, 1.0, "n/a"),
    ]
    other_export_df = make_dataframe(
        spark, EXPORT_SCHEMA, [(1, 80.0, "2026-01-01 10:00:06")]
    )

    first_result = merge_backfill(
        make_dataframe(spark, EXPORT_SCHEMA, rows), silver, rejects_path
    )
    assert (first_result.rejected_rows, first_result.changed_days) == (
        1,
        ["2026-01-01"],
    )
    merge_backfill(other_export_df, silver, rejects_path)
    assert get_other_partition_mtimes(silver) == mtimes_before

    compacted_path = str(tmp_path / "compacted")
    compact_silver(spark, silver, compacted_path)
    assert (
        merge_backfill(
            make_dataframe(spark, EXPORT_SCHEMA, rows[::-1]),
            compacted_path,
            rejects_path,
        ).changed_days
        == []
    )
    merged_rows = [
        (window("10:00"), 1, 30.0, 6),
        (window("10:00"), 2, 7.0, 1),
        FIRST_DAY_ROWS[2],
    ]
    assert_rows_equal(
        read_silver(spark, compacted_path), merged_rows + OTHER_PARTITION_ROWS
    )
    assert_rows_equal(
        spark.read.parquet(rejects_path).drop("export_id"), [(1, 1.0, "n/a")]
    )


def test_interrupted_merge_resumes_with_remaining_days(spark, silver, tmp_path):
    rows = [(5, 1.0, "2026-01-01 11:00:00"), (5, 2.0, "2026-01-03 11:00:00")]
    for attempt_rows in (rows[:1], rows):
        export_df = make_dataframe(spark, EXPORT_SCHEMA, attempt_rows)
        result = merge_backfill(
            export_df, silver, str(tmp_path / "rejects"), export_id="outage"
        )
    assert result.changed_days == ["2026-01-03"]
    assert_rows_equal(
        read_silver(spark, silver).filter("user_id = 5"),
        [(window("11:00"), 5, 1.0, 1), (window("2026-01-03 11:00"), 5, 2.0, 1)],
    )


@pytest.mark.parametrize("renames_done", range(4))
def test_crash_at_any_rename_causes_no_data_loss(
    spark, silver, tmp_path, monkeypatch, renames_done
):
    export_df = make_dataframe(spark, EXPORT_SCHEMA, [(5, 1.0, "2026-01-01 11:00:00")])
    rejects_path = f"{tmp_path}/rejects"
    rows_before = FIRST_DAY_ROWS + OTHER_PARTITION_ROWS
    rows_after = [*FIRST_DAY_ROWS, *OTHER_PARTITION_ROWS, (window("11:00"), 5, 1.0, 1)]
    original_rename = files.rename
    call_counter = count()

    def rename_with_one_failure(*args):
        if next(call_counter) == renames_done:
            raise OSError("the job died")
        original_rename(*args)

    monkeypatch.setattr(files, "rename", rename_with_one_failure)
    with pytest.raises(OSError, match="died"):
        merge_backfill(export_df, silver, rejects_path, export_id="outage")
    assert_rows_equal(
        read_silver(spark, silver), rows_after if renames_done == 3 else rows_before
    )
    merge_backfill(export_df, silver, rejects_path, export_id="outage")
    assert_rows_equal(
        spark.read.parquet(silver).select(*SILVER_SCHEMA.names), rows_after
    )


def test_compacted_partition_is_sorted_by_time(spark, tmp_path):
    rows = [(window(f"{hour * 7 % 24:02}:00"), hour, 1.0, 1) for hour in range(24)]
    make_dataframe(spark, SILVER_SCHEMA, rows).write.parquet(f"{tmp_path}/appended")
    compact_silver(spark, f"{tmp_path}/appended", f"{tmp_path}/days")
    stored_rows = read_silver(spark, f"{tmp_path}/days").collect()
    assert stored_rows == sorted(stored_rows)
