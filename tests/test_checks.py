import pytest

from adstrata.operators.message_checks import audit_offsets
from adstrata.operators.silver_checks import find_outages, find_overlaps
from tests.building import (
    MESSAGES_SCHEMA,
    SILVER_SCHEMA,
    at,
    make_dataframe,
    make_message,
    window,
)
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize("block_offsets", [1, 3, 1 << 20])
def test_audit_offsets_detects_anomalies_regardless_of_block_size(spark, block_offsets):
    times_by_offset = {
        10: "10:05",
        11: "10:04",
        12: "10:04",
        15: "10:03",
        16: "10:09",
        30: "10:10",
    }
    rows = [make_message("", offset, time) for offset, time in times_by_offset.items()]
    rows += [make_message("", 4, partition=1), make_message("", 5, partition=1)]
    assert_rows_equal(
        audit_offsets(make_dataframe(spark, MESSAGES_SCHEMA, rows), block_offsets),
        [(0, 6, 10, 30, 2, 15, 2, 0.75), (1, 2, 4, 5, 0, 0, 0, 0.25)],
    )


def test_find_overlaps_ignores_other_users_and_adjacent_windows(spark):
    rows = [
        (window("10:00", 300), None, 1.0, 7),
        (window("10:01"), None, 1.0, 2),
        (window("10:01"), None, 1.0, 2),
        (window("10:04"), None, 1.0, 1),
        (window("10:05"), None, 1.0, 9),
        (window("10:02"), 2, 1.0, 9),
    ]
    assert_rows_equal(
        find_overlaps(make_dataframe(spark, SILVER_SCHEMA, rows)),
        [
            (None, *window("10:00", 300), 7, 2, 5),
            (None, *window("10:01"), 4, 1, 7),
            (None, *window("10:04"), 1, 1, 7),
        ],
    )


def test_find_outages_ignores_gaps_covered_by_longer_window(spark):
    windows = [window("08:00", 7200), window("08:10"), window("09:30"), window("10:30")]
    windows.append(window("11:00:59"))
    silver_df = make_dataframe(
        spark, SILVER_SCHEMA, [(bounds, 1, 1.0, 1) for bounds in windows]
    )
    assert_rows_equal(find_outages(silver_df), [(at("10:00"), at("10:30"), 1800)])
