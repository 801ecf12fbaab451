"""Row numbers, running aggregates and percentiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
)

from adstrata.operators.joins import LookupTable
from adstrata.sources.scratch import materialize


def sort_with_salt(rows: DataFrame, *order: Column) -> DataFrame:
    """Sort globally, salting with the input partition ID so duplicate keys can span partitions."""
    salted_df = rows.withColumn("_origin", spark_partition_id())
    return salted_df.orderBy(*order, "_origin").drop("_origin")


def with_global_row_number(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``position``, the 1-based row number in ``order``, and ``of_rows``, the total row count.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition
    sizes, one row each, are then gathered to compute offsets, which are broadcast and added.
    """
    numbered_df = materialize(
        sort_with_salt(rows, *order).select(
            "*",
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_number"),
        )
    )
    partition_stats_df = numbered_df.groupBy("_slice").agg(
        count("*").alias("size"), F.max("_number").alias("last_number")
    )
    running_window = Window.orderBy("_slice")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = partition_stats_df.select(
        "_slice",
        (F.sum("size").over(running_window) - col("last_number")).alias("_shift"),
        F.sum("size").over(full_window).alias("of_rows"),
    )
    return numbered_df.join(broadcast(offsets_df), "_slice").select(
        (col("_number") + col("_shift")).alias("position"), *rows.columns, "of_rows"
    )


def get_top_n_per_group(
    rows: DataFrame, group: str, order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so a large group costs no more to
    shuffle than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    other_cols = [name for name in rows.columns if name != group]
    return rows.select(group, row_number.alias("position"), *other_cols).filter(
        col("position") <= n
    )


def with_running_aggregate(
    rows: DataFrame,
    agg_func: Callable[[str], Column],
    output_to_input: Mapping[str, str],
    *,
    group: Sequence[str] = (),
    order: Sequence[str],
    block: Column,
    include_own: bool = True,
) -> DataFrame:
    """Add a running sum, minimum or maximum for each ``name: column`` in ``output_to_input``.

    The frame covers the group's preceding rows and, with ``include_own``, the current row.
    ``block`` splits a group into task-sized blocks and must be non-decreasing in ``order``. Each
    block is processed independently, seeded with an extra row that aggregates all earlier blocks.
    """
    blocked_df = rows.withColumn("_block", block)
    input_cols = sorted(set(output_to_input.values()))
    group_window = Window.partitionBy(*group).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    seed_rows_df = (
        blocked_df.groupBy(*group, "_block")
        .agg(*(agg_func(name).alias(name) for name in input_cols))
        .withColumns(
            {name: agg_func(name).over(preceding_window) for name in input_cols}
        )
        .withColumn("_opening", lit(True))
    )
    block_window = Window.partitionBy(*group, "_block").orderBy(
        desc("_opening"), *order
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    return (
        blocked_df.unionByName(seed_rows_df, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(column).over(running_window)
                for name, column in output_to_input.items()
            }
        )
        .filter(isnull("_opening"))
        .drop("_block", "_opening")
    )


def build_coarse_histogram(rows: DataFrame, group: str, value_col: str) -> DataFrame:
    """Bucket each group's integer values and return each bucket's ``size``, ``low`` and ``high``.

    The buckets are log-scaled, so the value range need not be known and a group has at most
    23,000 of them. No bucket mixes signs.
    """
    value = col(value_col).cast("double")
    bucket = floor(signum(value) * log1p(F.abs(value)) * 256).alias("_bucket")
    return (
        rows.dropna(subset=value_col)
        .groupBy(group, bucket)
        .agg(*_bucket_aggregates(value_col))
        .drop("_bucket")
    )


def compute_exact_percentiles(
    rows: DataFrame,
    group: str,
    value_col: str,
    percents: Sequence[int],
    histogram_df: DataFrame,
    num_buckets: int = 1 << 20,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the integer column ``value_col`` for each group.

    The rows are never sorted. The histogram from :func:`build_coarse_histogram` locates the bucket
    containing the target rank, which is repeatedly split into ``num_buckets`` finer ones until one
    value remains. Each pass is a scan with a partial aggregate. One pass is usually enough, and
    three suffice for any 64-bit values.
    """
    values_df = rows.select(group, col(value_col).alias("_value"))
    histogram_df = (
        histogram_df.withColumn("total", F.sum("size").over(Window.partitionBy(group)))
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn("rank", expr("(total * percent + 99) div 100"))
    )
    result_df = None
    while True:
        ranges_df = materialize(_find_rank_buckets(histogram_df, group))
        resolved_df = ranges_df.filter("low = high").select(
            group, "percent", col("low").alias(value_col)
        )
        result_df = resolved_df if result_df is None else result_df.union(resolved_df)
        unresolved_df = ranges_df.filter("low < high")
        if unresolved_df.isEmpty():
            return result_df
        sub_bucket = expr(f"(_value - low) div ((high - low) div {num_buckets} + 1)")
        histogram_df = (
            LookupTable(unresolved_df, [group])
            .join(values_df)
            .filter("_value between low and high")
            .groupBy(group, "percent", "rank", sub_bucket)
            .agg(*_bucket_aggregates("_value"))
        )


def _bucket_aggregates(value_col: str) -> list[Column]:
    return [
        count("*").alias("size"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    ]


def _find_rank_buckets(histogram_df: DataFrame, group: str) -> DataFrame:
    """Return the bounds of the bucket containing each rank, and the rank within that bucket."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy(group, "percent").orderBy("low")
    )
    return (
        histogram_df.withColumn("rank", col("rank") - (cumulative_size - col("size")))
        .filter("rank between 1 and size")
        .select(group, "percent", "rank", "low", "high")
    )
