import math
import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, lit, spark_partition_id

from adstrata.operators.ordering import (
    build_coarse_histogram,
    compute_exact_percentiles,
    with_global_row_number,
    with_running_aggregate,
)
from adstrata.session import session_settings
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal

PAIRS_SCHEMA = pa.schema({"team": pa.int64(), "number": pa.int64()})


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(2)
    numbers = [rng.randrange(300) for _ in range(1000)] + [150] * 500
    df = make_dataframe(spark, PAIRS_SCHEMA, [(0, number) for number in numbers])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_global_row_number(df, desc("number"))
    assert ranked_df.rdd.getNumPartitions() > 1
    expected = [
        (n, 0, number, 1500) for n, number in enumerate(sorted(numbers)[::-1], start=1)
    ]
    assert_rows_equal(ranked_df, expected)


def test_duplicate_rows_are_numbered_without_partition_skew(spark):
    duplicates_df = spark.range(4000, numPartitions=8).select(lit(5).alias("number"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_global_row_number(duplicates_df, asc("number"))
    assert sorted(row.position for row in ranked_df.collect()) == list(range(1, 4001))
    assert (
        max(
            size
            for _, size in ranked_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 1000
    )


def test_running_aggregates_continue_across_blocks(spark):
    numbers = [n for n in range(60) if not 20 <= n < 40]
    df = make_dataframe(
        spark,
        PAIRS_SCHEMA,
        [(team, n) for team in (1, None) for n in reversed(numbers)],
    )
    window_kwargs = {
        "group": ["team"],
        "order": ["number"],
        "block": expr("number div 7"),
    }
    previous_df = with_running_aggregate(
        df, F.max, {"previous": "number"}, include_own=False, **window_kwargs
    )
    pairs = list(zip(numbers, [None, *numbers]))
    assert_rows_equal(
        previous_df, [(team, *pair) for team in (1, None) for pair in pairs]
    )

    running_sum_df = with_running_aggregate(
        df, F.sum, {"sum": "number"}, **window_kwargs
    )
    totals = list(zip(numbers, accumulate(numbers)))
    assert_rows_equal(
        running_sum_df, [(team, n, total) for team in (1, None) for n, total in totals]
    )


@pytest.mark.parametrize("buckets", [8, 1 << 20])
def test_exact_percentiles_match_nearest_rank_reference(spark, buckets):
    rng = random.Random(3)
    numbers_by_team = {
        1: [5],
        2: [-(2**63), 0, 2**63 - 2, 2**63 - 1],
        3: [10**15 + rng.randrange(400) for _ in range(500)],
        None: [0] * 300
        + [int(rng.gauss() * 10 ** rng.randrange(12)) for _ in range(700)],
    }
    percentiles = (1, 50, 95, 99, 100)
    df = make_dataframe(
        spark,
        PAIRS_SCHEMA,
        [(team, n) for team, numbers in numbers_by_team.items() for n in numbers],
    )
    histogram = build_coarse_histogram(df, "team", "number")
    assert_rows_equal(
        compute_exact_percentiles(
            df, "team", "number", percentiles, histogram, buckets
        ),
        [
            (
                team,
                percentile,
                sorted(numbers)[math.ceil(len(numbers) * percentile / 100) - 1],
            )
            for team, numbers in numbers_by_team.items()
            for percentile in percentiles
        ],
    )
