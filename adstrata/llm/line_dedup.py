"""Remove lines duplicated across many documents, such as menus, banners and signatures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    desc,
    flatten,
    get,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from adstrata.llm.batches import (
    iter_chunks,
    flatten_bytes,
    run_start_mask,
    text_or_empty,
)
from adstrata.llm.frames import (
    bind,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from adstrata.llm.words import WHITESPACE

_LINES_SCHEMA = "key binary, doc long, version long, line int"
_MIN_DOC_ID = -(1 << 63)


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for line-level deduplication.

    A line is a duplicate if its key has at least ``min_length`` code points and appears in at
    least ``min_documents`` documents. The key is the line with leading and trailing ASCII
    whitespace trimmed and A-Z lowercased.
    """

    min_length: int = 20
    min_documents: int = 3

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("a shared line is in at least two documents")


def build_keep_bitmaps(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Build a bitmap of lines to keep for each document that has lines to drop.

    All occurrences of a duplicate line are kept in the largest ``doc_id`` that contains it. The
    output columns are ``doc`` (the ID), ``version`` (a hash of the text the bitmap applies to) and
    ``runs`` (the run-length encoded bitmap, alternating between lines to keep and lines to drop).
    Lines after the last run are kept.

    Only 128-bit hashes and positions are shuffled. To avoid skew, they are range-partitioned by
    hash and document, so a line found in a third of all documents is spread across many tasks.
    Each task streams through its sorted partition. The few documents at partition boundaries,
    whose key may span adjacent partitions, are resolved in a second pass.
    """
    sort_cols = col("key"), desc("doc")
    candidates = materialize(
        docs.select(
            _doc_key().alias("doc"),
            _text_hash().alias("version"),
            text_or_empty().alias("text"),
        )
        .mapInArrow(partial(_hash_lines, config.min_length), _LINES_SCHEMA)
        # Besides deduplicating rows, this shuffle keeps range sampling from rescanning the texts.
        .distinct()
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols, "line")
        .mapInArrow(
            partial(_find_duplicate_lines, config.min_documents),
            f"{_LINES_SCHEMA}, settled boolean",
        )
    )
    key_window = Window.partitionBy("key")
    boundary_duplicates = (
        candidates.filter(~col("settled"))
        .withColumn("rank", dense_rank().over(key_window.orderBy(desc("doc"))))
        .withColumn("documents", F.max("rank").over(key_window))
        .filter((col("rank") > 1) & (col("documents") >= config.min_documents))
    )
    duplicates = candidates.filter("settled").unionByName(
        boundary_duplicates.drop("rank", "documents")
    )
    duplicates_by_doc = duplicates.groupBy("doc", "version").agg(
        collect_list("line").alias("lines")
    )
    return duplicates_by_doc.select(
        "doc", "version", _run_length_encode(col("lines")).alias("runs")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines in ``text``, and add ``n_lines`` (before filtering) and ``n_dropped``."""
    joined, runs_col = _join_bitmaps(docs, bitmaps)
    lines = split(text_or_empty(), "\n")
    drop_runs = F.filter(col(runs_col), lambda _, index: index % 2 == 1)
    n_dropped = aggregate(drop_runs, lit(0), lambda acc, run: acc + run)
    result = struct(
        _filter_lines(col(runs_col)).alias("text"),
        size(lines).cast("long").alias("n_lines"),
        coalesce(n_dropped, lit(0)).cast("long").alias("n_dropped"),
    )
    return with_struct_fields(joined, result).drop(runs_col)


def drop_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, preserving the input columns.

    Lines are split on ``\\n``. A null or empty text counts as one empty line and is left unchanged;
    a text whose lines are all dropped becomes empty. Rows with the same ID count as one document,
    and null sorts as the smallest ID. All rows are returned, including duplicate rows, and an
    empty input produces an empty result.
    """
    joined, runs_col = _join_bitmaps(docs, build_keep_bitmaps(docs, config))
    return joined.withColumn("text", _filter_lines(col(runs_col))).drop(runs_col)


def _doc_key() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_MIN_DOC_ID))


def _text_hash() -> Column:
    return xxhash64(text_or_empty())


def _join_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> tuple[DataFrame, str]:
    """Left-join documents to their bitmaps and return the result and the bitmap column name."""
    doc_col, version_col, runs_col = (
        unique_column_name(docs, name) for name in ("_doc", "_version", "_runs")
    )
    # Use a shuffle hash join with the bitmaps as the build side to avoid sorting the texts.
    bitmaps = (
        bitmaps.select("doc", "version", "runs")
        .toDF(doc_col, version_col, runs_col)
        .hint("shuffle_hash")
    )
    join_condition = (_doc_key() == col(doc_col)) & (_text_hash() == col(version_col))
    return (
        docs.join(bitmaps, join_condition, "left").drop(doc_col, version_col),
        runs_col,
    )


def _run_length_encode(drop_indices: Column) -> Column:
    next_indices = transform(drop_indices, lambda index: index + 1)
    boundaries = concat(
        array_except(drop_indices, next_indices),
        array_except(next_indices, drop_indices),
    )
    return bind(
        sort_array(boundaries),
        lambda ends: transform(
            ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0))
        ),
    )


def _filter_lines(runs: Column) -> Column:
    def apply_mask(keep_mask: Column) -> Column:
        lines = split(text_or_empty(), "\n")
        return F.filter(
            lines, lambda _, index: coalesce(get(keep_mask, index), lit(True))
        )

    bitmap = flatten(
        transform(runs, lambda run, index: array_repeat(index % 2 == 0, run))
    )
    filtered_text = array_join(bind(bitmap, apply_mask), "\n")
    return when(runs.isNull(), col("text")).otherwise(filtered_text)


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
        keys = pc.ascii_trim(lines.flatten(), WHITESPACE.decode())
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        row_indices = lines.value_parent_indices().to_numpy()[eligible_indices]
        key_bytes = (
            keys.take(eligible_indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        yield pa.record_batch(
            {
                "key": pa.array(map(xxhash.xxh3_128_digest, key_bytes), pa.binary()),
                "doc": chunk["doc"].take(row_indices),
                "version": chunk["version"].take(row_indices),
                "line": (
                    eligible_indices - lines.offsets.to_numpy()[row_indices]
                ).astype(np.int32),
            }
        )


def _find_duplicate_lines(
    enough: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan one sorted partition and emit the lines to drop with ``settled=True``.

    ``enough`` is the minimum document count for a duplicate line. Only the first ``enough``
    documents of a key can be unresolved, so only they are buffered between batches. For the
    partition's first and last keys, those documents are emitted with ``settled=False``.
    """
    pending_rows, in_first_key = None, True
    for batch in batches:
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        hash_halves = flatten_bytes(rows["key"])[0].view(np.uint64)
        is_new_key = run_start_mask(hash_halves[::2], hash_halves[1::2])
        key_index = np.cumsum(is_new_key) - 1
        doc_index = np.cumsum(is_new_key | run_start_mask(rows["doc"].to_numpy()))
        rank = doc_index - doc_index[is_new_key][key_index]
        doc_counts = (
            np.maximum.reduceat(rank, np.flatnonzero(is_new_key))[key_index] + 1
        )

        pending_mask = (rank < enough) & (key_index == key_index[-1])
        boundary_mask = (rank < enough) & (key_index == 0) & in_first_key
        drop_mask = (rank > 0) & (doc_counts >= enough)
        emit_mask = (drop_mask | boundary_mask) & ~pending_mask
        yield rows.append_column("settled", pa.array(~boundary_mask)).filter(emit_mask)
        pending_rows = rows.filter(pending_mask)
        in_first_key = in_first_key and key_index[-1] == 0
    if pending_rows is not None:
        yield pending_rows.append_column("settled", pa.repeat(False, len(pending_rows)))
