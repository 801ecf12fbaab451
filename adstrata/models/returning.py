"""Predict the probability that each recently active user returns next week."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    exp,
    floor,
    isnotnull,
    lit,
    log,
    struct,
    when,
)

from adstrata.functions.numbers import sum_or_zero
from adstrata.functions.times import DAY, timestamp_literal, seconds_between, utc
from adstrata.sources.scratch import materialize

# The three weeks used by the model, in chronological order.
_EARLIER, _RECENT, _NEXT = _WEEKS = ("earlier", "recent", "next")
# Gaussian prior (mean, standard deviation) on each feature's log-odds weight. It assumes that
# each active day roughly halves the probability of churn.
_PRIOR = {
    "base": (0.0, 1.0),
    "volume": (0.2, 0.2),
    "habit": (1.4, 0.5),
    "absence": (-0.8, 0.5),
}
_MAX_STEPS = 50


def predict_returns(events: DataFrame, as_of: datetime | str) -> DataFrame:
    """Predict the next-week return ``probability`` of users active in the week before ``as_of``.

    A logistic regression is trained on the same features and labels shifted back by one week.
    Its prior assumes that active users return, and dominates when training data is sparse.
    ``returned`` is the outcome observed so far and is never used as model input.
    """
    users = materialize(
        _aggregate_weekly_activity(events, utc(as_of) - timedelta(weeks=2))
    )
    weights = _fit(users.filter(isnotnull(_EARLIER)))
    return users.filter(isnotnull(_RECENT)).select(
        "user_id",
        col(_RECENT)["events"].alias("recent_events"),
        isnotnull(_NEXT).alias("returned"),
        _predict_probability(weights, col(_RECENT)).alias("probability"),
    )


def _aggregate_weekly_activity(events: DataFrame, start: datetime) -> DataFrame:
    """Return one row per user with a struct for each of the three weeks, null if inactive."""
    event_time = col("event_time")
    end = start + timedelta(weeks=len(_WEEKS))
    event_days = events.filter(
        isnotnull("user_id")
        & (event_time >= timestamp_literal(start))
        & (event_time < timestamp_literal(end))
    ).select(
        "user_id",
        (seconds_between(timestamp_literal(start), event_time) / DAY).alias("day"),
    )

    def summarize_week(week: int) -> Column:
        day = when(floor(col("day") / 7) == week, col("day") - 7 * week)
        day_bit = call_function("shiftleft", lit(1), day.cast("int"))
        metrics = struct(
            count(day).alias("events"),
            bit_count(bit_or(day_bit)).alias("active_days"),
            (7 - F.max(day)).alias("idle_days"),
        )
        return when(count(day) > 0, metrics)

    return event_days.groupBy("user_id").agg(
        *(summarize_week(i).alias(name) for i, name in enumerate(_WEEKS))
    )


def _build_features(weekly_activity: Column) -> dict[str, Column]:
    return {
        "base": lit(1.0),
        "volume": log(weekly_activity["events"]),
        "habit": log(weekly_activity["active_days"]),
        "absence": weekly_activity["idle_days"] / 7,
    }


def _predict_probability(weights: np.ndarray, weekly_activity: Column) -> Column:
    features = _build_features(weekly_activity)
    log_odds = sum(
        float(weight) * features[name] for name, weight in zip(_PRIOR, weights)
    )
    return 1 / (1 + exp(-log_odds))


def _fit(training_data: DataFrame) -> np.ndarray:
    """Fit MAP weights with damped Newton steps. Each step runs one aggregation over the users."""
    prior_means, prior_stds = np.array(list(_PRIOR.values())).T
    features = [_build_features(col(_EARLIER))[name] for name in _PRIOR]
    predicted = col("expected")
    weights = prior_means.copy()
    residual = isnotnull(_RECENT).cast("double") - predicted
    variance = predicted * (1 - predicted)
    aggregates = (
        array(*(sum_or_zero(residual * x) for x in features)),
        array(
            *(sum_or_zero(variance * x_i * x_j) for x_i in features for x_j in features)
        ),
    )
    for _ in range(_MAX_STEPS):
        scored = training_data.withColumn(
            "expected", _predict_probability(weights, col(_EARLIER))
        )
        gradient, hessian = map(np.array, scored.select(*aggregates).first())
        hessian = hessian.reshape(len(weights), -1) + np.diag(prior_stds**-2)
        step = np.linalg.solve(
            hessian, gradient - (weights - prior_means) / prior_stds**2
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-3:
            return weights
    raise RuntimeError(f"the return model was still changing after {_MAX_STEPS} steps")
