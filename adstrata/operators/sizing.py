"""Task count sizing that keeps per-task memory bounded as the data grows."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# A task that aggregates this many narrow rows uses a few hundred MB of memory.
ROWS_PER_TASK = 500_000


def compute_num_tasks(
    spark: SparkSession, num_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return the task count needed for ``num_rows`` to average at most ``rows_per_task`` per task.

    Small inputs still get one task per core, unless the session sets fewer shuffle partitions.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_tasks = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return max(min_tasks, math.ceil(num_rows / rows_per_task))
