import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from adstrata.operators.joins import JoinLimits, LookupTable, join_null_safe
from adstrata.session import session_settings
from tests.comparing import assert_rows_equal

TOO_LARGE_TO_BROADCAST = JoinLimits(broadcast_rows=5, rows_per_task=50)
NO_JOIN_OPTIMIZATION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one key and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 200)
    return spark.range(2400, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(100).select(nullif("id", lit(0)), "id").toDF("key", "label")


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.sql("VALUES (1, 'a'), (NULL, 'b')").toDF("key", "left")
    right_df = spark.sql("VALUES (2, 'c'), (NULL, 'd')").toDF("key", "right")
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert_rows_equal(joined_df, [(1, "a", None), (None, "b", "d"), (2, None, "c")])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limits", [JoinLimits(), TOO_LARGE_TO_BROADCAST, JoinLimits(1, 2)]
)
def test_lookup_join_matches_null_safe_join(facts, table, how, limits):
    expected_df = join_null_safe(facts, table, ["key"], how)
    assert_rows_equal(LookupTable(table, ["key"], limits).join(facts, how), expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_low_cardinality_facts_join_large_table_without_shuffle(
    facts, table, how, capsys
):
    low_cardinality_df = facts.filter("key IS NULL OR key IN (7, 8, 150)")
    joined_df = LookupTable(table, ["key"], TOO_LARGE_TO_BROADCAST).join(
        low_cardinality_df, how
    )
    joined_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_rows_equal(
        joined_df, join_null_safe(low_cardinality_df, table, ["key"], how)
    )


def test_hot_key_is_split_across_partitions_when_table_is_too_large_to_broadcast(
    spark, facts, table
):
    with session_settings(spark, NO_JOIN_OPTIMIZATION_CONF):
        joined_df = LookupTable(table, ["key"], TOO_LARGE_TO_BROADCAST).join(facts)
        rows = joined_df.select("key", spark_partition_id().alias("task")).collect()
    partition_ids = [row.task for row in rows if row.key == 7]
    assert max(map(partition_ids.count, set(partition_ids))) <= len(partition_ids) / 4


@pytest.mark.parametrize("limits", [JoinLimits(), TOO_LARGE_TO_BROADCAST])
def test_split_matches_semi_and_anti_joins(facts, table, limits):
    split_dfs = LookupTable(table, ["key"], limits).split(facts)
    for actual_df, how in zip(split_dfs, ["left_semi", "left_anti"]):
        assert_rows_equal(actual_df, join_null_safe(facts, table, ["key"], how))


def test_hot_key_detected_by_sampling_is_split_without_losing_rows(spark, table):
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).otherwise(row_id).alias("key")
    skewed_df = spark.range(300_000, numPartitions=16).select(key)
    with session_settings(spark, NO_JOIN_OPTIMIZATION_CONF):
        joined_df = LookupTable(
            table, ["key"], JoinLimits(5, rows_per_task=10_000)
        ).join(skewed_df, "left")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 50_000
