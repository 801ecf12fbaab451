"""Anomaly scoring for invalid traffic, such as bots, that inflates gold metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lag,
    lit,
    log,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    tanh,
    unix_millis,
    when,
)

from adstrata.functions.numbers import finite_or_null
from adstrata.functions.times import HOUR
from adstrata.sources.scratch import materialize

# Timestamps are bucketed into ticks of this many milliseconds.
_TICK_MS = 10
# Gaps longer than this many seconds separate sessions and don't reflect a user's event rate.
_SESSION_GAP = 300
# A feature based on this many observations gets half weight.
_SHRINKAGE_PSEUDOCOUNT = 10
# Lower bound on a feature's scale, so a low-variance population doesn't magnify tiny differences.
_MIN_SCALE = 0.05
# Z-scores saturate here, as one anomalous feature (high volume, an outlier value) is inconclusive.
_MAX_Z_SCORE = 5.0

# Maps each user feature (roughly log-scaled) to the column that holds its observation count.
_FEATURE_COUNT_COLUMNS = {
    "volume": "events",
    "pace": "gaps",
    "regularity": "gaps",
    "value_level": "values",
    "value_spread": "values",
}


def score_users(events: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Compute an anomaly score for every user with a timestamped event.

    Features are standardised by their median and interquartile range across users, so a few
    outliers don't shift the baseline. ``score`` is the L2 norm of a user's robust z-scores,
    ``main_trait`` names the most extreme feature, and ``abnormal`` flags ``score >= threshold``.
    """
    user_features = materialize(_compute_user_features(events))
    quartiles = user_features.select(
        *(percentile_approx(c, [0.25, 0.5, 0.75]) for c in _FEATURE_COUNT_COLUMNS)
    ).first()
    z_scores = {
        f"{feature}_deviation": _robust_z_score(feature, feature_quartiles)
        for feature, feature_quartiles in zip(_FEATURE_COUNT_COLUMNS, quartiles)
    }
    magnitudes = [
        struct(F.abs(name), lit(feature))
        for name, feature in zip(z_scores, _FEATURE_COUNT_COLUMNS)
    ]
    return (
        user_features.select(
            "user_id", "events", *(c.alias(name) for name, c in z_scores.items())
        )
        .withColumn("score", sqrt(sum(col(name) ** 2 for name in z_scores)))
        .withColumn("main_trait", greatest(*magnitudes)["col2"])
        .withColumn("abnormal", col("score") >= threshold)
    )


def _compute_user_features(events: DataFrame) -> DataFrame:
    """Aggregate events into one feature row per user.

    Computing gaps between events requires a sort. Events are pre-aggregated by tick and the window
    is partitioned by user and hour, so even a hot user's partition holds at most an hour of ticks.
    """
    scaled_value = asinh(finite_or_null("value"))
    ticks = (
        events.dropna(subset=["user_id", "event_time"])
        .groupBy("user_id", floor(unix_millis("event_time") / _TICK_MS).alias("tick"))
        .agg(count("*").alias("events"), avg(scaled_value).alias("size"))
        .withColumn("second", col("tick") * _TICK_MS / 1000)
    )
    user_hour_window = Window.partitionBy(
        "user_id", floor(col("second") / HOUR)
    ).orderBy("second")
    gap = col("second") - lag("second").over(user_hour_window)
    return (
        ticks.withColumn("log_gap", when(gap <= _SESSION_GAP, log(gap)))
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("events"),
            count("log_gap").alias("gaps"),
            count("size").alias("values"),
            log(F.sum("events")).alias("volume"),
            (-avg("log_gap")).alias("pace"),
            (-stddev_samp("log_gap")).alias("regularity"),
            avg("size").alias("value_level"),
            stddev_samp("size").alias("value_spread"),
        )
    )


def _robust_z_score(feature: str, quartiles: list[float] | None) -> Column:
    """Return a feature's median/IQR z-score, shrunk for small samples and soft-clipped."""
    if quartiles is None:
        return lit(0.0)
    q1, median, q3 = quartiles
    scale = max((q3 - q1) / 1.349, _MIN_SCALE)
    n_obs = col(_FEATURE_COUNT_COLUMNS[feature])
    z_score = (col(feature) - median) / scale * n_obs / (n_obs + _SHRINKAGE_PSEUDOCOUNT)
    return coalesce(tanh(z_score / _MAX_Z_SCORE) * _MAX_Z_SCORE, lit(0.0))
