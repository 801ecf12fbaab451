"""Forecast next week's hourly event counts for sizing the streaming job.

Spark aggregates the events to one count per hour. A Poisson regression on hour of day, day of week
and a trend is then fitted to those few hundred counts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, timestamp_seconds

from adstrata.functions.times import HOUR, timestamp_literal, period_number, utc

HOURS_PER_WEEK = 168

_DAILY_HARMONICS = 4
# The Unix epoch, 1970-01-01, was a Thursday.
_FIRST_WEEKDAY = 3
# Residuals are clipped to this many standard errors so the model doesn't fit traffic spikes.
_MAX_INFLUENCE = 3.0
# Dispersion is frozen after this many iterations so the optimisation has a fixed objective.
_DISPERSION_STEPS = 50
_MAX_STEPS = 20_000


def forecast_traffic(
    events: DataFrame,
    start: datetime | str,
    training_hours: int = 2 * HOURS_PER_WEEK,
    horizon_hours: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Return ``forecast_events`` and the ``actual_events`` so far for each hour from ``start``.

    The model is trained only on the ``training_hours`` before ``start``.
    """
    start = utc(start)
    first_hour, remainder = divmod(int(start.timestamp()), HOUR)
    if remainder or start.microsecond:
        raise ValueError(f"the forecast must start on the hour, not at {start}")

    history = np.zeros(training_hours)
    training_counts = _count_hourly_events(
        events, start - timedelta(hours=training_hours), start
    )
    for hour, count in training_counts.collect():
        history[hour - first_hour + training_hours] = count
    forecast = _fit_and_forecast(history, first_hour, horizon_hours)

    hourly_forecast = events.sparkSession.range(horizon_hours, numPartitions=1).select(
        (col("id") + first_hour).alias("hour"),
        lit(forecast)[col("id").cast("int")].alias("forecast_events"),
    )
    actual_counts = _count_hourly_events(
        events, start, start + timedelta(hours=horizon_hours)
    )
    return hourly_forecast.join(broadcast(actual_counts), "hour", "left").select(
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        coalesce("count", lit(0)).alias("actual_events"),
        "forecast_events",
    )


def _count_hourly_events(
    events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count events per hour in ``[start, end)``. Hours without events are omitted."""
    event_time = col("event_time")
    events_in_range = events.filter(
        (event_time >= timestamp_literal(start)) & (event_time < timestamp_literal(end))
    )
    return events_in_range.groupBy(
        period_number(event_time, HOUR).alias("hour")
    ).count()


def _fit_and_forecast(history: np.ndarray, first_hour: int, horizon: int) -> np.ndarray:
    """Fit the log hourly rate with damped Newton steps and forecast ``horizon`` hours ahead."""
    if not history.any():
        return np.zeros(horizon)
    design_matrix, prior_stds = _build_design_matrix(
        np.arange(-len(history), horizon), first_hour
    )
    x_train = design_matrix[: len(history)]
    x_forecast = design_matrix[len(history) :]
    log_mean = np.log(history.mean())
    weights = np.zeros(design_matrix.shape[1])
    for iteration in range(_MAX_STEPS):
        rate = np.exp(log_mean + x_train @ weights)
        residuals = (history - rate) / np.sqrt(rate)
        if iteration < _DISPERSION_STEPS:
            # Events cluster in sessions, so counts are overdispersed relative to a Poisson process.
            scale = max(1.0, 1.4826 * np.median(np.abs(residuals)))
        influence = np.clip(
            residuals, -_MAX_INFLUENCE * scale, _MAX_INFLUENCE * scale
        ) * np.sqrt(rate)
        penalty = np.diag((scale / prior_stds) ** 2)
        step = np.linalg.solve(
            (x_train.T * rate) @ x_train + penalty,
            x_train.T @ influence - penalty @ weights,
        )
        weights += np.clip(step, -1.0, 1.0)
        if np.abs(step).max() < 1e-7:
            return np.exp(log_mean + x_forecast @ weights)
    raise RuntimeError(f"the traffic model was still changing after {_MAX_STEPS} steps")


def _build_design_matrix(
    offsets: np.ndarray, first_hour: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix and the prior standard deviation of each column's weight.

    Smooth terms have weak priors. Indicators for individual hours and weekdays are strongly
    regularised, so they only take effect when there is enough traffic to separate them from noise.
    """
    hours = offsets + first_hour
    hour_of_day = hours % 24
    weekday = (hours // 24 + _FIRST_WEEKDAY) % 7
    terms = [
        (np.ones(len(hours)), 10.0),
        (offsets / HOURS_PER_WEEK, 0.1),
        (weekday >= 5, 1.0),
    ]
    for harmonic in range(1, _DAILY_HARMONICS + 1):
        angle = 2 * np.pi * harmonic * hour_of_day / 24
        terms += [(np.sin(angle), 1.0), (np.cos(angle), 1.0)]
    terms += [(weekday == day, 0.1) for day in range(7)]
    terms += [(hour_of_day == hour, 0.05) for hour in range(24)]
    columns, prior_stds = zip(*terms)
    return np.column_stack(columns), np.array(prior_stds)
