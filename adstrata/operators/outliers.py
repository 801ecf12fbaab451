"""Sigma clipping: per-user means that are robust to outliers such as refunds and unit errors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_samp

from adstrata.functions.numbers import is_finite
from adstrata.operators.joins import LookupTable
from adstrata.sources.scratch import materialize

# Relative tolerance on the clipping threshold, so that floating-point rounding can't drop a value
# that lies exactly on the threshold.
EDGE_TOLERANCE = 1e-9

_RESULT_COLUMNS = ("user_id", "valued_events", "kept_events", "clipped_mean", "rounds")


def clipped_means(
    events: DataFrame, deviations: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute each user's mean, iteratively dropping values over ``deviations`` sigmas from it.

    Clipping stops for a user when a pass removes nothing, or after ``max_passes``; ``rounds``
    counts the passes that removed values. Values stay in their input partitions, however many a
    user has, and each pass processes only the users that haven't converged.
    """
    if deviations < 1 or max_passes < 1:
        raise ValueError("clipping needs at least one deviation of room and one pass")
    values_df = events.filter(is_finite("value")).select(
        "user_id", "value", lit(None).cast("bigint").alias("valued_events")
    )
    result_dfs = []
    for iteration in range(max_passes + 1):
        stats_df = materialize(
            _compute_clipping_stats(values_df, deviations).withColumn(
                "rounds", lit(iteration)
            )
        )
        has_outlier = (col("low") < col("high")) & (
            _is_outlier("low") | _is_outlier("high")
        )
        needs_clipping = has_outlier & (col("rounds") < max_passes)
        result_dfs.append(stats_df.filter(~needs_clipping).select(*_RESULT_COLUMNS))
        thresholds_df = stats_df.filter(needs_clipping).select(
            "user_id", "valued_events", "clipped_mean", "reach"
        )
        threshold_lookup = LookupTable(thresholds_df, ["user_id"])
        if not threshold_lookup.rows:
            break
        inliers_df = threshold_lookup.join(values_df.drop("valued_events")).filter(
            ~_is_outlier("value")
        )
        values_df = materialize(inliers_df.select(*values_df.columns))
    return reduce(DataFrame.union, result_dfs)


def _compute_clipping_stats(values_df: DataFrame, deviations: float) -> DataFrame:
    return values_df.groupBy("user_id").agg(
        coalesce(F.max("valued_events"), count("*")).alias("valued_events"),
        count("*").alias("kept_events"),
        avg("value").alias("clipped_mean"),
        (deviations * (1 + EDGE_TOLERANCE) * stddev_samp("value")).alias("reach"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _is_outlier(value_col: str) -> Column:
    threshold = col("reach")
    return (
        is_finite(threshold)
        & (threshold > 0)
        & (F.abs(col(value_col) - col("clipped_mean")) > threshold)
    )
