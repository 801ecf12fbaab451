"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    spark_partition_id,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from adstrata.llm.batches import lengths_to_offsets
from adstrata.sources import files
from adstrata.sources.scratch import create_scratch_folder

# Bloom filter size in 64-bit words, which also caps the rows that ``prefilter_by_key`` broadcasts.
_FILTER_WORDS = 1 << 20


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = files.child(create_scratch_folder(spark), "rows")
    df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(df.schema).parquet(path)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas inside ``func`` use it."""
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` with a Bloom filter of the keys in ``keys_df``, without shuffling ``df``.

    Use this before a join to keep most unmatched rows out of the shuffle. All matching rows are
    returned, plus a few false positives. The filter has a fixed size, so its false positive rate
    rises as ``keys_df`` grows past about ten million keys.
    """
    word_idx = pmod(xxhash64(key), _FILTER_WORDS)
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), F.hash(key, lit(seed)))
        for seed in range(3)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom = keys_df.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_idx == bloom["_word"]) & (
        bloom["_bits"].bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom), might_contain, "left_semi")


def with_global_offsets(df: DataFrame, size_col: str, *order_cols: str) -> DataFrame:
    """Add ``start``: the sum of ``size_col`` over all preceding rows, ordered by ``order_cols``.

    Rows are range-partitioned, sorted and summed per shard, so no single task processes them all.
    """
    schema = StructType([*df.schema, StructField("offset", LongType())])
    sharded_df = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .mapInArrow(lambda batches: with_partition_offsets(batches, size_col), schema)
        .withColumn("shard", spark_partition_id())
    )
    return to_global_offsets(materialize(sharded_df), size_col).drop("shard", "offset")


def with_partition_offsets(
    batches: Iterable[pa.RecordBatch], size_col: str
) -> Iterator[pa.RecordBatch]:
    """Add ``offset``: the sum of ``size_col`` over the preceding rows in the partition."""
    running_total = 0
    for batch in batches:
        offsets = running_total + lengths_to_offsets(batch[size_col].to_numpy())
        running_total = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))


def to_global_offsets(df: DataFrame, size_col: str) -> DataFrame:
    """Convert each ``offset`` within a ``shard`` to a global ``start`` offset.

    Only one row per shard is collected and broadcast.
    """
    totals = df.groupBy("shard").agg(F.sum(size_col).alias("total"))
    shard_start = F.sum("total").over(Window.orderBy("shard")) - col("total")
    shards = broadcast(totals.select("shard", shard_start.alias("start")))
    return df.join(shards, "shard").withColumn("start", col("start") + col("offset"))
