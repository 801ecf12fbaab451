"""Test models for accuracy on a holdout week, data leakage and edge-case handling."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from adstrata.functions.times import timestamp_literal
from adstrata.models.invalid_traffic import score_users
from adstrata.models.returning import predict_returns
from adstrata.models.segments import segment_users
from adstrata.models.traffic import forecast_traffic
from adstrata.models.value import forecast_values
from adstrata.plans import estimates, tables
from adstrata.plans.estimates import LAST_WEEK_START
from tests.building import (
    EVENTS_SCHEMA,
    GOLD_SCHEMA,
    INF,
    NAN,
    at,
    event,
    make_dataframe,
)
from tests.comparing import assert_rows_equal


def columns(df, *names):
    return np.array(df.select(*names).collect(), dtype=float).T


def compute_auc(scores, labels):
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return ((margins > 0) + (margins == 0) / 2).mean()


def check_segments(users_df):
    """Assert k-means invariants and return the points, segments and sum of squared distances."""
    matrix = columns(users_df, *users_df.columns[1:]).T
    points = matrix[:, :2]
    segments = matrix[:, 2]
    assigned_centroids = matrix[:, 3:]
    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    for segment in set(segments):
        centroid = assigned_centroids[segments == segment][0]
        assert math.dist(points[segments == segment].mean(axis=0), centroid) <= 0.05
        assert (
            squared_distances <= ((points - centroid) ** 2).sum(axis=1) + 1e-12
        ).all()
    return points, segments, squared_distances.sum()


def test_segment_inertia_does_not_exceed_quadrant_baseline(spark, larger_dir):
    points, segments, inertia = check_segments(
        estimates.user_segments(spark, larger_dir)
    )
    assert set(segments) == {0, 1, 2, 3}
    assert np.allclose(points.mean(axis=0), 0) and np.allclose(points.std(axis=0), 1)
    quadrants = (points > 0) @ [2, 1]
    groups = [points[quadrants == quadrant] for quadrant in range(4)]
    assert inertia <= sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


@pytest.mark.parametrize(
    "revenues", [[0.1] * 7, [1.0, 1.0, 9.0], [0.0, 1.0, 1.1, 1.2, 1e9]]
)
def test_segmentation_handles_few_collinear_points(spark, revenues):
    rows = [(user_id, revenue, 5) for user_id, revenue in enumerate(revenues)] * 2
    rows += [(90, NAN, 1), (91, INF, 1), (92, -0.5, 1), (93, 1.0, -1), (94, None, 1)]
    rows += [(None, 1.0, 1)]
    points, segments, _ = check_segments(
        segment_users(make_dataframe(spark, GOLD_SCHEMA, rows))
    )
    assert len(points) == len(revenues) and not points[:, 1].any()
    assert len(set(segments)) == min(4, len(set(revenues)))


def test_traffic_forecast_beats_seasonal_naive_baseline(spark, larger_dir):
    forecast_df = estimates.traffic_forecast(spark, larger_dir).orderBy("hour_start")
    actual, forecast = columns(forecast_df, "actual_events", "forecast_events")
    previous_week_df = estimates.traffic_forecast(
        spark, larger_dir, "2026-03-09"
    ).orderBy("hour_start")
    (baseline,) = columns(previous_week_df, "actual_events")
    assert np.abs(forecast - actual).mean() <= 0.95 * np.abs(baseline - actual).mean()


def test_traffic_forecast_includes_empty_hours(spark):
    times = ["2026-03-10 05:00"] * 5000 + [
        "2026-03-16",
        "2026-03-22 23:59:59",
        "2026-03-23",
        None,
    ]
    hourly_rows = sorted(
        forecast_traffic(
            make_dataframe(spark, EVENTS_SCHEMA, map(event, times)), LAST_WEEK_START
        ).collect()
    )
    assert [row.actual_events for row in hourly_rows] == [1] + [0] * 166 + [1]
    assert all(0 <= row.forecast_events < 5000 for row in hourly_rows)


@pytest.mark.parametrize("first_week", ["true", "user_id % 100 = 0", "false"])
def test_return_probabilities_meet_auc_and_calibration_thresholds(
    spark, larger_dir, first_week
):
    event_filter = (col("event_time") >= timestamp_literal("2026-03-09")) | expr(
        first_week
    )
    predictions_df = predict_returns(
        tables.ad_events(spark, larger_dir).filter(event_filter), LAST_WEEK_START
    )
    event_counts, returned, probability = columns(
        predictions_df, "recent_events", "returned", "probability"
    )
    assert (
        compute_auc(probability, returned) >= compute_auc(event_counts, returned) - 0.01
    )
    assert abs(probability.mean() - returned.mean()) <= 0.1


def test_predicts_returns_with_only_one_week_of_history(spark):
    times_by_user = {1: ["2026-03-09", "2026-03-09", "2026-03-22 23:59:59.999999"]}
    times_by_user |= {2: ["2026-03-15 23:59:59.999999", "2026-03-23"]}
    times_by_user |= {3: ["2026-03-16"], None: ["2026-03-10"]}
    rows = [
        event(time, user_id)
        for user_id, times in times_by_user.items()
        for time in times
    ]
    predictions_df = predict_returns(
        make_dataframe(spark, EVENTS_SCHEMA, rows), LAST_WEEK_START
    )
    assert_rows_equal(predictions_df.drop("probability"), [(1, 2, True), (2, 1, False)])
    assert (
        len(
            {
                row.probability
                for row in predictions_df.collect()
                if 0 < row.probability < 1
            }
        )
        == 2
    )


def test_predicts_base_return_rate_when_features_are_constant(spark):
    rows = [event("2026-03-03", user_id) for user_id in range(80)]
    rows += [event("2026-03-10", user_id) for user_id in range(20)]
    (probability,) = columns(
        predict_returns(make_dataframe(spark, EVENTS_SCHEMA, rows), LAST_WEEK_START),
        "probability",
    )
    assert np.allclose(probability, 0.25, atol=0.01)


def test_value_forecast_beats_historical_mean(spark, larger_dir):
    forecast_df = estimates.user_value_forecast(spark, larger_dir).dropna()
    baseline, actual, predicted = columns(
        forecast_df, "past_mean", "actual_mean", "predicted_mean"
    )
    assert np.abs(predicted - actual).mean() < np.abs(baseline - actual).mean()


def test_value_forecast_is_robust_to_outliers(spark):
    rows = [
        event("2026-03-10", 1, value)
        for value in (2.0, 2.0, 2.0, 594.0, NAN, INF, None)
    ]
    rows += [
        event("2026-03-16", 1, 3.0),
        event("2026-03-23", 1, 50.0),
        event("2026-03-17", 2),
    ]
    assert_rows_equal(
        forecast_values(make_dataframe(spark, EVENTS_SCHEMA, rows), LAST_WEEK_START),
        [(1, 4, 150.0, 3.0, 2.0)],
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (forecast_traffic, "actual_events"),
        (predict_returns, "returned"),
        (forecast_values, "actual_mean"),
    ],
)
def test_holdout_events_do_not_leak_into_predictions(spark, larger_dir, model, outcome):
    events_df = tables.ad_events(spark, larger_dir)
    history_df = events_df.filter(
        col("event_time") < timestamp_literal(LAST_WEEK_START)
    )
    assert_rows_equal(
        model(events_df, LAST_WEEK_START).drop(outcome),
        model(history_df, LAST_WEEK_START).drop(outcome),
    )


def test_flags_bots_but_not_highly_active_humans(spark):
    rng = random.Random(8)
    rows = [event(None, 500), event("10:00", None), event("10:00", 501, NAN)]

    def add_session(user_id, gaps, typical_value):
        time = at("00:00") + timedelta(minutes=rng.randrange(20_000))
        for gap in gaps:
            time += timedelta(seconds=gap)
            rows.append(
                event(time, user_id, typical_value * rng.lognormvariate(0, 0.3))
            )

    for human_id in range(200):
        typical_value = rng.lognormvariate(1, 0.8)
        for _ in range(300 if human_id == 0 else rng.randint(1, 12)):
            add_session(
                human_id, [rng.expovariate(1 / 15) for _ in range(6)], typical_value
            )
    for bot_id in (-1, -2):
        add_session(bot_id, [rng.gauss(1, 0.05) for _ in range(150)], 0.3)

    users = score_users(make_dataframe(spark, EVENTS_SCHEMA, rows)).collect()
    assert len(users) == 203 and all(math.isfinite(user.score) for user in users)
    assert {user.user_id for user in users if user.abnormal} == {-1, -2}
    assert {user.main_trait for user in users if user.abnormal} <= {
        "pace",
        "regularity",
    }


def test_every_user_gets_finite_score_on_edge_case_data(spark, awkward_dir):
    scores_df = estimates.abnormal_users(spark, awkward_dir)
    valid_events_df = tables.ad_events(spark, awkward_dir).dropna(
        subset=["user_id", "event_time"]
    )
    assert_rows_equal(
        scores_df.select("user_id", "events"),
        valid_events_df.groupBy("user_id").count(),
    )
    assert np.isfinite(columns(scores_df, "score")).all()
