"""Deployment health checks for data readability and streaming lag."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from adstrata.functions.times import duration_seconds
from adstrata.operators.message_checks import CLOCK_SKEW_TOLERANCE
from adstrata.settings import Settings
from adstrata.sources.checkpoints import Checkpoint
from adstrata.sources.layers import read_gold, read_silver


@dataclass(frozen=True)
class HealthCheckResult:
    """Health status of one deployment component."""

    part: str
    healthy: bool
    detail: str


def check_health(
    spark: SparkSession, settings: Settings, max_lag: str | None = None
) -> list[HealthCheckResult]:
    """Check the topic, silver, gold and the stream, reading at most one row from each.

    A failed check does not stop the others. If ``max_lag`` is set, the stream is unhealthy when
    its watermark lags the current time by more than that duration.
    """
    readers = {
        "topic": lambda: settings.source.read(spark),
        "silver": lambda: read_silver(spark, settings.paths.silver),
        "gold": lambda: read_gold(spark, settings.paths.gold),
    }
    stream_result = _check_stream(Checkpoint(spark, settings.paths.checkpoint), max_lag)
    return [
        *(_check_readable(component, reader) for component, reader in readers.items()),
        stream_result,
    ]


def _check_readable(
    component: str, reader: Callable[[], DataFrame]
) -> HealthCheckResult:
    try:
        return HealthCheckResult(
            component, True, "no data yet" if reader().isEmpty() else "readable"
        )
    except (PySparkException, Py4JJavaError) as error:
        return HealthCheckResult(
            component, False, " ".join(str(error).splitlines()[:2])
        )


def _check_stream(checkpoint: Checkpoint, max_lag: str | None) -> HealthCheckResult:
    batch_id = checkpoint.last_committed_batch()
    if batch_id is None:
        return HealthCheckResult(
            "stream", False, f"no batch has been committed to {checkpoint.path}"
        )
    if not (watermark := checkpoint.watermark_millis(batch_id)):
        return HealthCheckResult(
            "stream", max_lag is None, f"batch {batch_id} has no watermark yet"
        )

    lag = round(time.time() - watermark / 1000)
    if -lag > duration_seconds(CLOCK_SKEW_TOLERANCE):
        return HealthCheckResult(
            "stream", False, f"the watermark is {-lag} s ahead: all new events are late"
        )
    within_max_lag = max_lag is None or lag <= duration_seconds(max_lag)
    return HealthCheckResult(
        "stream", within_max_lag, f"the watermark of batch {batch_id} is {lag} s behind"
    )
