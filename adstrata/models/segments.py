"""Cluster users into four segments by revenue and activity using k-means."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from adstrata.functions.numbers import is_finite
from adstrata.operators.rollup import deduplicate_users
from adstrata.sources.scratch import materialize

NUM_SEGMENTS = 4

_SCORE_SOURCE_COLUMNS = {
    "revenue_score": "total_revenue",
    "activity_score": "total_events",
}

Centroid = tuple[float, float]


def segment_users(
    gold: DataFrame, tolerance: float = 0.02, max_steps: int = 200
) -> DataFrame:
    """Return each user's standardised scores, ``segment`` and segment centroid.

    Centroids are initialised from the four score quadrants, which MLlib's k-means doesn't support.
    This makes the result deterministic and never worse than splitting users at the means. The fit
    converges when every centroid is within ``tolerance`` of its cluster mean, and raises if that
    takes more than ``max_steps``. Each iteration runs one aggregation that returns four rows.
    """
    users = _compute_z_scores(gold)
    revenue, activity = map(col, _SCORE_SOURCE_COLUMNS)
    centroids = _compute_centroids(
        users, 2 * (revenue > 0).cast("int") + (activity > 0).cast("int")
    )
    for _ in range(max_steps):
        centroids = _fill_missing_centroids(users, centroids)
        new_centroids = (
            _compute_centroids(users, _nearest_centroid(centroids)["segment"])
            if centroids
            else []
        )
        max_shift = max(map(math.dist, new_centroids, centroids), default=0)
        if len(new_centroids) == len(centroids) and max_shift <= tolerance:
            break
        centroids = new_centroids
    else:
        raise RuntimeError(f"the segments were still moving after {max_steps} steps")
    return users.select(
        "*", _nearest_centroid(centroids or [(0.0, 0.0)]).alias("nearest")
    ).select(
        *users.columns,
        "nearest.segment",
        "nearest.centre_revenue",
        "nearest.centre_activity",
    )


def _compute_z_scores(gold: DataFrame) -> DataFrame:
    valid_users = deduplicate_users(gold).filter(
        isnotnull("user_id")
        & is_finite("total_revenue")
        & (col("total_revenue") >= 0)
        & (col("total_events") >= 0)
    )
    log_metrics = materialize(
        valid_users.select(
            "user_id",
            *(
                log1p(metric).alias(name)
                for name, metric in _SCORE_SOURCE_COLUMNS.items()
            ),
        )
    )
    stats = log_metrics.select(
        *(
            struct(avg(c), stddev_pop(c), F.min(c) < F.max(c))
            for c in _SCORE_SOURCE_COLUMNS
        )
    ).first()
    return log_metrics.withColumns(
        {
            name: (col(name) - mean) / std if has_variance and std else lit(0.0)
            for name, (mean, std, has_variance) in zip(_SCORE_SOURCE_COLUMNS, stats)
        }
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a user's nearest centroid as a struct whose first field is the squared distance."""
    revenue, activity = map(col, _SCORE_SOURCE_COLUMNS)
    candidates = [
        struct(
            ((revenue - x) ** 2 + (activity - y) ** 2).alias("distance"),
            lit(segment).alias("segment"),
            lit(x).alias("centre_revenue"),
            lit(y).alias("centre_activity"),
        )
        for segment, (x, y) in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _compute_centroids(users: DataFrame, cluster_id: Column) -> list[Centroid]:
    """Return the mean scores of each non-empty cluster, ordered by cluster ID."""
    rows = (
        users.groupBy(cluster_id.alias("group")).avg(*_SCORE_SOURCE_COLUMNS).collect()
    )
    return [(x, y) for _, x, y in sorted(rows)]


def _fill_missing_centroids(
    users: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Reseed missing centroids by farthest-point selection while distinct points remain."""
    while 0 < len(centroids) < NUM_SEGMENTS:
        farthest = F.max(
            struct(_nearest_centroid(centroids)["distance"], *_SCORE_SOURCE_COLUMNS)
        )
        distance, x, y = users.select(farthest).first()[0]
        if math.isclose(distance, 0, abs_tol=1e-20):
            break
        centroids = [*centroids, (x, y)]
    return centroids
