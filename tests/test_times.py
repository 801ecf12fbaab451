from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from adstrata.functions import times
from tests.awkward import TIMESTAMP_STRINGS
from tests.building import EVENTS_SCHEMA, EXPORT_SCHEMA, at, event, make_dataframe
from tests.comparing import assert_rows_equal


def test_parse_timestamp_returns_utc_or_null(spark):
    raw_df = make_dataframe(
        spark, EXPORT_SCHEMA, [(1, 1.0, text) for text in TIMESTAMP_STRINGS]
    )
    parsed_df = raw_df.select("time_text", times.parse_timestamp(col("time_text")))
    assert_rows_equal(
        parsed_df,
        [(text, at(expected)) for text, expected in TIMESTAMP_STRINGS.items()],
    )


def test_time_truncation_uses_utc_and_handles_pre_epoch_timestamps(spark):
    timestamps = [
        "2026-03-08 23:59:59.999999",
        "2026-03-09",
        "1969-12-31 23:59:59.999999",
    ]
    truncated_df = make_dataframe(spark, EVENTS_SCHEMA, map(event, timestamps)).select(
        times.floor_time("event_time", times.HOUR),
        times.utc_date("event_time"),
        times.utc_week("event_time"),
    )
    assert_rows_equal(
        truncated_df,
        [
            (at("2026-03-08 23:00"), date(2026, 3, 8), date(2026, 3, 2)),
            (at("2026-03-09"), date(2026, 3, 9), date(2026, 3, 9)),
            (at("1969-12-31 23:00"), date(1969, 12, 31), date(1969, 12, 29)),
        ],
    )


@pytest.mark.parametrize(
    ("text", "seconds"),
    [("30 seconds", 30), ("1 Minute", 60), ("1 hour 30 minutes", 5400)],
)
def test_parses_durations_to_seconds(text, seconds):
    assert times.duration_seconds(text) == seconds


@pytest.mark.parametrize("text", ["", "1 month", "-1 minute", "minute", "1.5 hours"])
def test_rejects_invalid_durations(text):
    with pytest.raises(ValueError, match="not a duration"):
        times.duration_seconds(text)


def test_naive_datetimes_are_treated_as_utc():
    assert (
        times.utc(datetime(2026, 1, 1, 10))
        == times.utc("2026-01-01T12:00+02:00")
        == at("10:00")
    )
