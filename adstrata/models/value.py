"""Forecast each user's mean event value for the next week."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from adstrata.functions.numbers import finite_or_null, is_finite
from adstrata.functions.times import timestamp_literal, utc
from adstrata.sources.scratch import materialize

# Candidate (estimator, pseudocount) pairs, default first. The estimator selects the per-user mean,
# and the pseudocount is the weight of the population mean, expressed as a number of events.
_PARAM_GRID = list(product(("trimmed", "mean"), (0.0, 0.25, 1.0, 4.0, 32.0, 1e9)))


def forecast_values(events: DataFrame, as_of: datetime | str) -> DataFrame:
    """Return every known user's ``predicted_mean`` for the week starting at ``as_of``.

    The prediction is the user's historical mean, optionally excluding their minimum and maximum,
    shrunk towards the population mean. Fewer events mean stronger shrinkage. Hyperparameters are
    selected by validating on the week before ``as_of``. ``actual_mean`` is never a model input.
    """
    as_of, week = utc(as_of), timedelta(weeks=1)
    event_time = col("event_time")
    value = col("value")
    is_train = event_time < timestamp_literal(as_of - week)
    is_past = event_time < timestamp_literal(as_of)
    users = materialize(
        events.filter(
            isnotnull("user_id")
            & is_finite(value)
            & (event_time < timestamp_literal(as_of + week))
        )
        .groupBy("user_id")
        .agg(
            _summarize_values(when(is_train, value)).alias("early"),
            avg(when(is_past & ~is_train, value)).alias("trial_mean"),
            _summarize_values(when(is_past, value)).alias("past"),
            avg(when(~is_past, value)).alias("actual_mean"),
        )
        .filter(col("past.events") > 0)
    )
    train_stats = col("early")
    past_stats = col("past")
    train_prior, past_prior = users.select(
        _population_mean(train_stats), _population_mean(past_stats)
    ).first()

    predictions = (
        _predict_value(train_stats, train_prior, *params) for params in _PARAM_GRID
    )
    validation_errors = users.select(
        *(avg(F.abs(pred - col("trial_mean"))) for pred in predictions)
    ).first()
    best_params = min(
        zip(validation_errors, _PARAM_GRID), key=lambda result: result[0] or 0.0
    )[1]
    return users.select(
        "user_id",
        past_stats["events"].alias("past_events"),
        past_stats["mean"].alias("past_mean"),
        "actual_mean",
        _predict_value(past_stats, past_prior, *best_params).alias("predicted_mean"),
    )


def _summarize_values(value: Column) -> Column:
    event_count = count(value)
    trimmed_mean = (F.sum(value) - F.min(value) - F.max(value)) / (event_count - 2)
    return struct(
        event_count.alias("events"),
        avg(value).alias("mean"),
        when(event_count > 2, trimmed_mean).otherwise(avg(value)).alias("trimmed"),
    )


def _population_mean(stats: Column) -> Column:
    return coalesce(finite_or_null(avg(finite_or_null(stats["trimmed"]))), lit(0.0))


def _predict_value(
    stats: Column, prior: float, estimator: str, pseudocount: float
) -> Column:
    weight = when(
        stats["events"] > 0, stats["events"] / (stats["events"] + pseudocount)
    )
    return coalesce(finite_or_null(stats[estimator]), lit(prior)) * weight + prior * (
        1 - weight
    )
