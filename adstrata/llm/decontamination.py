"""Detect and remove benchmark contamination in training documents using n-gram overlap."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, lit, octet_length, struct

from adstrata.llm.batches import chunk_bounds, lists, text_or_empty
from adstrata.llm.frames import (
    with_global_offsets,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from adstrata.llm.spans import replace_spans
from adstrata.llm.words import NON_ALPHANUMERIC, TokenizedTexts

# Bytes of benchmark text per broadcast. The resulting index is about ten times as large.
PASS_BYTES = 16 << 20

_SCAN_RESULT_SCHEMA = (
    "struct<n_words: long, item_ids: array<string>, "
    "passages: array<struct<word: long, words: long, start: long, end: long>>>"
)


class NgramIndex:
    """Hash index of benchmark n-grams. Retains their words to rule out hash collisions."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].to_pylist()
        self._words = words = TokenizedTexts(
            items["text"].combine_chunks(), NON_ALPHANUMERIC
        )
        ngram_sizes = np.minimum(words.counts, window)
        self._sets = {}
        for size in np.unique(ngram_sizes[ngram_sizes > 0]).tolist():
            starts, _ = words.windows(size)
            starts = starts[ngram_sizes[words.text_of(starts)] == size]
            self._sets[size] = _HashSet(words.rolling_hashes(size)[starts], starts)

    def hits(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """Yield the text index, start word, size and item IDs of each verified n-gram match."""
        for size, hash_set in self._sets.items():
            hashes = words.rolling_hashes(size)
            starts = hash_set.members(hashes)
            text_ids = words.text_of(starts)
            in_bounds = starts + size <= words.offsets[text_ids + 1]
            verified = {}
            for text_idx, start in zip(
                text_ids[in_bounds].tolist(), starts[in_bounds].tolist()
            ):
                phrase = words.phrase(start, size)
                if phrase not in verified:
                    verified[phrase] = self._items(
                        phrase, size, hash_set.places(hashes[start])
                    )
                if verified[phrase]:
                    yield text_idx, start, size, verified[phrase]

    def _items(
        self, phrase: bytes, size: int, positions: np.ndarray
    ) -> set[str | None]:
        matches = [
            start for start in positions if self._words.phrase(start, size) == phrase
        ]
        return {self.item_ids[item_idx] for item_idx in self._words.text_of(matches)}


class _HashSet:
    """Sorted hashes with a sparse bitmap prefilter that rejects most non-members in one lookup."""

    def __init__(self, hashes: np.ndarray, positions: np.ndarray):
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = positions[order]
        bits = len(hashes).bit_length() + 4
        self._shift = 64 - bits
        self._flags = np.zeros(1 << bits, bool)
        self._flags[hashes >> self._shift] = True

    def members(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that are in the set."""
        candidates = np.flatnonzero(self._flags[(hashes >> self._shift).view(np.int64)])
        nearest = self._hashes.take(
            np.searchsorted(self._hashes, hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]

    def places(self, value: np.uint64) -> np.ndarray:
        start, end = (
            np.searchsorted(self._hashes, value, side) for side in ("left", "right")
        )
        return self._places[start:end]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Annotate documents where they share ``window`` consecutive words with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lower-cased. An item shorter than ``window`` is a single n-gram, and one
    with no words is ignored. Adds ``n_words``, ``n_hit`` (words in any matched n-gram),
    ``item_ids`` (distinct, as sorted strings) and ``passages``: for each run of matched words, its
    first ``word``, its number of ``words``, and its ``start`` and ``end`` in code points.

    The documents aren't shuffled. The benchmark's size is checked before it is broadcast. If it
    exceeds ``pass_bytes``, it is split and the documents are scanned once per chunk.

    Rows are processed independently, so duplicate rows, null IDs and empty tables pass through. A
    null text has no words. An item with a null ID still matches but is omitted from ``item_ids``.
    """
    result_col = unique_column_name(docs, "_found")
    docs = docs.withColumn(result_col, lit(None).cast(_SCAN_RESULT_SCHEMA))
    for i, chunk_df in enumerate(_parts(benchmark, pass_bytes)):
        index = docs.sparkSession.sparkContext.broadcast(
            NgramIndex(chunk_df.toArrow(), window)
        )
        # Materialize the previous scan so a worker holds only one benchmark chunk at a time.
        docs = (materialize(docs) if i else docs).withColumn(
            result_col, _scan_ngrams(index, col(result_col))
        )
    n_hit = aggregate("passages.words", lit(0).cast("long"), lambda total, n: total + n)
    return (
        with_struct_fields(docs, col(result_col))
        .drop(result_col)
        .withColumn("n_hit", n_hit)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents that share no n-gram with the benchmark, unchanged."""
    return (
        _find_contamination_nested(docs, benchmark, window)
        .filter(col("n_hit") == 0)
        .select("doc.*")
    )


def redact_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return all documents, with each benchmark passage replaced by a newline."""
    text = replace_spans(col("text"), col("passages"), "\n")
    redacted_doc = col("doc").withField("text", text).alias("doc")
    return (
        _find_contamination_nested(docs, benchmark, window)
        .select(redacted_doc)
        .select("doc.*")
    )


def _find_contamination_nested(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Find contamination, nesting the input columns in a ``doc`` struct so none is overwritten."""
    return find_contamination(
        docs.select(struct("*").alias("doc"), "text"), benchmark, window
    )


def _parts(benchmark: DataFrame, pass_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    items = items.withColumn("size", octet_length("text").cast("long")).filter(
        "size > 0"
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= pass_bytes:
        return [items]
    offsets_df = with_global_offsets(items, "size", "item_id", "text")
    starts = range(0, total_bytes, pass_bytes)
    return [
        offsets_df.filter(col("start").between(pos, pos + pass_bytes - 1))
        for pos in starts
    ]


def _scan_ngrams(index: Broadcast, previous_result: Column) -> Column:
    @arrow_udf(_SCAN_RESULT_SCHEMA)
    def scan_windows(texts: pa.Array, previous: pa.Array) -> pa.Array:
        results = [
            _match_ngrams(index.value, texts[a:b], previous[a:b])
            for a, b in chunk_bounds(texts)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for a filter on the result.
    return scan_windows.asNondeterministic()(text_or_empty(), previous_result)


def _match_ngrams(
    index: NgramIndex, texts: pa.Array, previous_results: pa.Array
) -> pa.Array:
    """Match texts against one benchmark chunk and merge in the results of previous chunks."""
    words = TokenizedTexts(texts, NON_ALPHANUMERIC)
    hits = list(index.hits(words))
    for text_idx, result in enumerate(previous_results.to_pylist()):
        for passage in result["passages"] if result else ():
            start = words.offsets[text_idx] + passage["word"]
            hits.append((text_idx, start, passage["words"], result["item_ids"]))

    # Pad each text with one slot so that runs in adjacent texts don't merge.
    is_hit = np.zeros(len(words.starts) + len(texts), bool)
    items_by_text = defaultdict(set)
    for text_idx, start, size, item_ids in hits:
        is_hit[start + text_idx : start + text_idx + size] = True
        items_by_text[text_idx].update(item_ids)
    run_bounds = np.flatnonzero(np.diff(is_hit, prepend=False))
    padded_offsets = words.offsets + np.arange(len(texts) + 1)
    text_ids = np.searchsorted(padded_offsets, run_bounds[::2], side="right") - 1
    start = run_bounds[::2] - text_ids
    stop = run_bounds[1::2] - text_ids
    passages = pa.StructArray.from_arrays(
        [
            start - words.offsets[text_ids],
            stop - start,
            *words.char_spans(start, stop - 1),
        ],
        ["word", "words", "start", "end"],
    )
    item_ids = [
        sorted(items_by_text[text_idx] - {None}) for text_idx in range(len(texts))
    ]
    return pa.StructArray.from_arrays(
        [
            words.counts,
            pa.array(item_ids, pa.list_(pa.string())),
            lists(passages, np.searchsorted(run_bounds[::2], padded_offsets)),
        ],
        ["n_words", "item_ids", "passages"],
    )
