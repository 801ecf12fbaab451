"""Store token ids in a Parquet table that supports per-document lookups and length-only reads."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from adstrata.llm.batches import iter_chunks, lists, text_or_empty
from adstrata.llm.frames import with_partition_offsets, to_global_offsets
from adstrata.llm.tokens import ENCODING_CHUNK_BYTES, DocumentEncoder

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids array<int>, offset long"
_STORED_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, compression, row group and page settings for the token files.

    ``dictionary`` suits token ids of natural text; ``delta`` suits sequential ids. All other
    columns are delta-encoded, and so is a row group whose first page a dictionary doesn't shrink.
    Readers skip row groups by their statistics and pages by the page index, so ``page_rows`` and
    ``page_bytes`` limit how much a lookup has to decode.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # Version 2 delta-encodes every integer column that has no dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            # Document lengths vary too much to extrapolate page sizes over many rows.
            "parquet.page.size.row.check.max": 16,
        }


def write_tokens(
    docs: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize the documents and write them to a new directory in ascending ``doc_id`` order.

    Each file is one ``shard``, a ``doc_id`` range; file names sort in the same order. A row has
    ``doc_id``, ``n_tokens``, ``ids`` and ``offset``, the number of preceding tokens in its shard.
    Spark commits the files, so task retries leave no duplicates.

    A null or empty text is encoded as just the end id. Rows with a null ``doc_id`` come first.
    Rows with a duplicate ``doc_id`` are all written, ordered by text hash, and may span shards so
    that a skewed key cannot overload a task. Other columns are ignored. Empty input produces a
    readable, empty table.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, ENCODING_CHUNK_BYTES):
            ids, offsets = encoder.encode(chunk["text"])
            columns = [chunk["doc_id"], np.diff(offsets), lists(ids, offsets)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

    # The order of identical rows doesn't matter, so the input partition id is the last tiebreaker.
    tiebreakers = {"text_hash": xxhash64("text"), "reader": spark_partition_id()}
    sharded_df = (
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .withColumns(tiebreakers)
        .repartitionByRange("doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", *tiebreakers)
        .drop(*tiebreakers)
        .mapInArrow(
            lambda batches: with_partition_offsets(encode_batches(batches), "n_tokens"),
            _ENCODED_SCHEMA,
        )
        .withColumn("shard", spark_partition_id())
    )
    sharded_df.write.options(**layout.writer_options()).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    A query that omits ``ids`` reads no tokens, and a filter on ``doc_id`` is pushed down to read
    only the pages that can match.
    """
    tokens_df = to_global_offsets(
        spark.read.schema(_STORED_SCHEMA).parquet(path), "n_tokens"
    )
    return tokens_df.select("doc_id", "start", "n_tokens", "ids")


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at global offsets ``[start, stop)`` as ``doc_id``, ``start`` and ``ids``.

    Overlapping documents are located from their lengths alone, and only their tokens are read.
    """
    overlap_start = greatest("start", lit(start))
    overlap_end = least(col("start") + col("n_tokens"), lit(stop))
    overlapping_df = read_tokens(spark, path).filter(overlap_start < overlap_end)
    min_doc_id, max_doc_id = overlapping_df.agg(
        F.min("doc_id"), F.max("doc_id")
    ).first()
    doc_id = col("doc_id")
    ids = F.slice(
        "ids",
        (overlap_start - col("start") + 1).cast("int"),
        (overlap_end - overlap_start).cast("int"),
    )
    return overlapping_df.filter(
        doc_id.isNull() | doc_id.between(min_doc_id, max_doc_id)
    ).select("doc_id", overlap_start.alias("start"), ids.alias("ids"))
