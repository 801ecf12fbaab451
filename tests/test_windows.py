from datetime import datetime

import pytest

from adstrata.operators.rollup import compare_window_sizes, roll_up
from adstrata.operators.windows import (
    DEFAULT,
    LOW_LATENCY,
    Windowing,
    distinct_window_metrics,
    window_metrics,
    with_event_time,
)
from tests.building import (
    EVENTS_SCHEMA,
    EXPORT_SCHEMA,
    INF,
    NAN,
    at,
    event,
    make_dataframe,
    window,
)
from tests.comparing import assert_rows_equal

WINDOW_BOUNDARY_EVENTS = [
    event("10:00:00", 1, 10.0),
    event("10:00:59.999999", 1, 20.0),
    event("10:01:00", 1, 60.0),
    event("10:01:10", 2, None),
    event("10:01:20", None, 2.0),
    event(None, 1, 500.0),
]


def test_window_metrics_accepts_string_timestamps(spark):
    rows = [
        (1, 10.0, "2026-01-01 10:00:00"),
        (1, 20.0, "2026-01-01 10:00:30"),
        (1, 5.0, "soon"),
    ]
    events = make_dataframe(spark, EXPORT_SCHEMA, rows)
    assert_rows_equal(
        window_metrics(events, time="time_text"), [(window("10:00"), 1, 15.0, 2)]
    )
    assert_rows_equal(
        window_metrics(events, LOW_LATENCY, time="time_text"),
        [(window("10:00", 30), 1, 10.0, 1), (window("10:00:30", 30), 1, 20.0, 1)],
    )


def test_timestamp_ntz_is_treated_as_utc(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 0, 5)
    events = spark.createDataFrame([(dst_gap_time,)], "event_time timestamp_ntz")
    assert_rows_equal(with_event_time(events), [(at("2026-03-08 02:30:00.000005"),)])


def test_rejects_numeric_time_column(spark):
    with pytest.raises(TypeError, match="timestamps or text"):
        with_event_time(spark.range(1), "id")


def test_windows_are_half_open_and_count_null_values(spark):
    assert_rows_equal(
        window_metrics(make_dataframe(spark, EVENTS_SCHEMA, WINDOW_BOUNDARY_EVENTS)),
        [
            (window("10:00"), 1, 15.0, 2),
            (window("10:01"), 1, 60.0, 1),
            (window("10:01"), 2, None, 1),
            (window("10:01"), None, 2.0, 1),
        ],
    )


@pytest.mark.parametrize(
    "windowing",
    [DEFAULT, Windowing("1 day"), Windowing("5 minutes", slide="2 minutes")],
)
@pytest.mark.parametrize("narrow", [False, True])
def test_distinct_window_metrics_match_window_metrics_on_deduplicated_events(
    spark, windowing, narrow
):
    edge_cases = [
        event("10:00", user_id, value)
        for user_id in (3, None)
        for value in (None, NAN, INF, 0.0)
    ]
    unique_events = [
        *WINDOW_BOUNDARY_EVENTS,
        *edge_cases,
        event("1969-12-31 23:59:59.5"),
        event("2026-03-08 05:30"),
    ]
    duplicated_df = make_dataframe(
        spark,
        EVENTS_SCHEMA,
        [*unique_events, event("10:00", 3, -0.0, "10:07"), *unique_events],
    )
    actual_df = distinct_window_metrics(
        duplicated_df, windowing, count_values=True, by_window_time=narrow
    )
    expected_df = window_metrics(
        make_dataframe(spark, EVENTS_SCHEMA, unique_events),
        windowing,
        count_values=True,
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert actual_df.schema["window"].metadata == expected_df.schema["window"].metadata
    assert_rows_equal(actual_df, expected_df)
    assert distinct_window_metrics(
        duplicated_df.limit(0), windowing, by_window_time=narrow
    ).isEmpty()


def test_gold_revenue_is_the_unweighted_mean_of_window_means(spark):
    gold_df = roll_up(
        window_metrics(make_dataframe(spark, EVENTS_SCHEMA, WINDOW_BOUNDARY_EVENTS))
    )
    assert_rows_equal(gold_df, [(1, 37.5, 3), (2, None, 1), (None, 2.0, 1)])


def test_nan_and_infinities_propagate_to_gold(spark):
    values_by_user = {1: (NAN, 1.0), 2: (INF, 1.0), 3: (INF, -INF)}
    rows = [
        event(f"10:0{n}", user_id, v)
        for user_id, values in values_by_user.items()
        for n, v in enumerate(values)
    ]
    gold_df = roll_up(window_metrics(make_dataframe(spark, EVENTS_SCHEMA, rows)))
    assert_rows_equal(gold_df, [(1, NAN, 2), (2, INF, 2), (3, NAN, 2)])


def test_compares_window_sizes_that_are_not_multiples_of_each_other(spark):
    rows = [event(f"10:{n // 6:02}:{n % 6}7", n % 2, float(n * n)) for n in range(90)]
    events = make_dataframe(spark, EVENTS_SCHEMA, rows)
    comparison_df = compare_window_sizes(events, [45, 70])
    for size in (45, 70):
        expected_df = roll_up(window_metrics(events, Windowing(f"{size} seconds")))
        assert_rows_equal(
            comparison_df.filter(comparison_df.window_seconds == size).select(
                *expected_df.columns
            ),
            expected_df,
        )


@pytest.mark.parametrize(
    "settings",
    [
        {"size": "1 month"},
        {"size": "0 seconds"},
        {"delay": "soon"},
        {"slide": "2 hours"},
    ],
)
def test_rejects_invalid_windowing_settings(settings):
    with pytest.raises(ValueError):
        Windowing(**settings)
