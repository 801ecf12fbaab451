"""Compare estimates with exact counts on inputs large enough for the sketches to lose precision."""

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array, col, expr, isnull, lit, timestamp_seconds, when

from adstrata.operators import sketches
from adstrata.plans import estimates, tables
from adstrata.plans.live import stream_approx_reach
from tests.building import EVENTS_SCHEMA, INF, NAN, at, event, make_dataframe
from tests.comparing import assert_rows_equal, connect_duckdb


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def query_exact_rows(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_active_user_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    day = array(*map(lit, (0, 1, 6, 7, 20)))[(col("id") % 5).cast("int")]
    events = spark.range(200_000, numPartitions=1).select(
        (expr("id div 5") + 10_000 * day).alias("user_id"),
        timestamp_seconds(day * 86_400).alias("event_time"),
    )
    actual = sorted(
        sketches.estimate_active_users(
            sketches.build_daily_user_sketches(events)
        ).collect()
    )
    weekly_users_by_day = {0: 40_000, 1: 50_000, 6: 90_000, 7: 90_000, 20: 40_000}
    assert [(row.event_date - date(1970, 1, 1)).days for row in actual] == list(
        weekly_users_by_day
    )
    for row, week_users in zip(actual, weekly_users_by_day.values()):
        assert row.events == 40_000
        assert is_within_tolerance(row.day_users, 40_000) and is_within_tolerance(
            row.week_users, week_users
        )

    sketches_from_duplicates = sketches.build_daily_user_sketches(
        events.union(events).repartition(7)
    )
    assert_rows_equal(
        sketches.estimate_active_users(sketches_from_duplicates).drop("events"),
        [(r[0], *r[2:]) for r in actual],
    )


def test_active_user_estimates_on_edge_case_data(spark, awkward_dir):
    visits = query_exact_rows(
        awkward_dir,
        "SELECT event_time::DATE, user_id FROM ad_events "
        "WHERE event_time IS NOT NULL AND user_id IS NOT NULL",
    )
    actual = estimates.approx_active_users(spark, awkward_dir).collect()
    assert sorted(row.event_date for row in actual) == sorted(
        {day for day, _ in visits}
    )
    for row in actual:
        day_user_ids = [user_id for day, user_id in visits if day == row.event_date]
        week_user_ids = {
            user_id for day, user_id in visits if 0 <= (row.event_date - day).days < 7
        }
        assert row.events == len(day_user_ids)
        assert is_within_tolerance(
            row.day_users, len(set(day_user_ids))
        ) and is_within_tolerance(row.week_users, len(week_user_ids))


def test_streaming_reach_estimates_on_edge_case_data(spark, awkward_dir):
    expected = query_exact_rows(
        awkward_dir,
        "SELECT date_trunc('hour', event_time) AS start, count(*), count(DISTINCT user_id) "
        "FROM ad_events "
        "WHERE start + INTERVAL 70 MINUTE <= (SELECT max(event_time) FROM ad_events) "
        "GROUP BY ALL ORDER BY start",
    )
    actual = sorted(stream_approx_reach(spark, awkward_dir).collect())
    assert_rows_equal([row[:2] for row in actual], [row[:2] for row in expected])
    assert all(
        is_within_tolerance(row.users, user_count)
        for row, (*_, user_count) in zip(actual, expected)
    )


def test_quantile_rank_error_is_bounded_across_input_sizes(spark):
    rng = random.Random(6)
    values_by_day = {
        at("10:00")
        + timedelta(days=day_offset): [round(rng.gauss(5, 9), 2) for _ in range(size)]
        for day_offset, size in enumerate(
            [*range(1, 25), 99, 100, 101, 700, 1999, 2500, 4100, 60_000]
        )
    }
    rows = [
        event(day, 1, value)
        for day, values in values_by_day.items()
        for value in [*values, NAN, INF]
    ]
    percentiles = (25, 50, 75, 90, 99)
    actual = sketches.daily_value_quantiles(
        make_dataframe(spark, EVENTS_SCHEMA, rows), percentiles
    ).collect()
    assert len(actual) == len(values_by_day) * len(percentiles)
    for row in actual:
        values, quantile = (
            values_by_day[at(f"{row.event_date} 10:00")],
            row.percent / 100,
        )
        assert row.valued_events == len(values)
        assert sum(value < row.estimate for value in values) <= (
            quantile + 0.002
        ) * len(values)
        assert sum(value <= row.estimate for value in values) >= (
            quantile - 0.002
        ) * len(values)


def test_detects_heavy_hitters_in_long_tailed_data(spark):
    bucket = col("id") % 1100
    heavy_hitter_col = (
        when(bucket < 330, -1).when(bucket < 340, -2).when(bucket < 344, -3)
    )
    user_id_col = heavy_hitter_col.when(bucket < 1000, col("id"))
    events = spark.range(550_000, numPartitions=9).select(user_id_col.alias("user_id"))
    actual = {row.user_id: row for row in sketches.frequent_users(events).collect()}
    assert set(actual) == {-1, -2}
    for user_id, exact_count in {-1: 165_000, -2: 5_000}.items():
        assert actual[user_id].all_events == 500_000
        assert abs(actual[user_id].estimated_events - exact_count) <= 500
    assert sketches.frequent_users(events.filter(isnull("user_id"))).isEmpty()
    with pytest.raises(ValueError):
        sketches.frequent_users(events, share=0.0001)


@pytest.mark.parametrize("step", [1, 10, 2**32])
def test_sample_fraction_is_independent_of_user_id_spacing(spark, step):
    users_df = spark.range(0, 40_000 * step, step).toDF("user_id")
    assert abs(sketches.sample_users(users_df, 0.1).count() - 4000) <= 1.2 * math.sqrt(
        40_000
    )


def test_sampled_users_retain_full_history(spark, awkward_dir):
    all_user_totals = query_exact_rows(
        awkward_dir,
        "SELECT user_id, count(*), avg(avg_value), sum(event_count) FROM silver_history GROUP BY 1",
    )
    user_ids_df = tables.silver_history(spark, awkward_dir).select("user_id").distinct()
    sampled_ids = {
        row.user_id for row in sketches.sample_users(user_ids_df, 0.5).collect()
    }
    assert None not in sampled_ids and 0 < len(sampled_ids) < len(all_user_totals) - 1
    sample_df = estimates.user_sample(spark, awkward_dir, share=0.5)
    assert_rows_equal(
        sample_df, [row for row in all_user_totals if row[0] in sampled_ids]
    )


def test_quantile_estimates_on_edge_case_data(spark, awkward_dir):
    finite_rows = query_exact_rows(
        awkward_dir,
        "SELECT event_time::DATE, value FROM ad_events "
        "WHERE event_time IS NOT NULL AND isfinite(value)",
    )
    actual = estimates.approx_value_quantiles(spark, awkward_dir).collect()
    assert len(actual) == 5 * len({day for day, _ in finite_rows})
    for row in actual:
        values, quantile = [
            v for day, v in finite_rows if day == row.event_date
        ], row.percent / 100
        assert row.valued_events == len(values)
        assert sum(value < row.estimate for value in values) <= (
            quantile + 0.002
        ) * len(values)
        assert sum(value <= row.estimate for value in values) >= (
            quantile - 0.002
        ) * len(values)


def test_heavy_hitters_on_edge_case_data(spark, awkward_dir):
    sql = (
        "SELECT user_id, count(*) FROM ad_events WHERE user_id IS NOT NULL GROUP BY ALL"
    )
    counts_by_user = dict(query_exact_rows(awkward_dir, sql))
    total = sum(counts_by_user.values())
    actual = {
        row.user_id: row for row in estimates.heavy_users(spark, awkward_dir).collect()
    }
    assert actual.keys() >= {
        user_id for user_id, count in counts_by_user.items() if count >= 0.01 * total
    }
    for user_id, row in actual.items():
        assert counts_by_user[user_id] >= 0.005 * total and row.all_events == total
        assert abs(row.estimated_events - counts_by_user[user_id]) <= 0.001 * total
