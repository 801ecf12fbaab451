"""Find exact and reworded license notices in documents using n-gram diagonal voting.

Each word n-gram in a document is hashed and joined to an index of template n-gram positions. Each
hit votes for a diagonal: its document position minus its template position. An exact copy puts all
votes on one diagonal, while an inserted or deleted word shifts later votes to an adjacent diagonal.
Longer edits produce several bands of diagonals, whose words are chained when they appear in the
same order in both the text and the template.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from adstrata.llm.batches import iter_chunks, lists, text_or_empty
from adstrata.llm.license_templates import TEMPLATES, LicenseTemplate
from adstrata.llm.words import NON_ALPHANUMERIC, TokenizedTexts

# Caps the broadcast template index, at several times the size of all widely used license texts.
MAX_TEMPLATE_WORDS = 5_000_000

_DOCUMENT_COLUMNS = ("route", "row", "doc_id", "n_words")
_HASHED_SCHEMA = "route long, row long, doc_id long, n_words long, words array<string>, grams array<array<int>>"
_MATCH_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "score": pa.float64()})

# The (text position, template position) of an aligned word.
_Pair = tuple[int, int]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    slack: int = 4,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and ``matches`` in text order.

    A match has zero-based word offsets ``start`` and ``end`` (exclusive), its ``template`` index,
    its ``label``, and its ``score``: the fraction of template words matched. Words are runs of
    letters, digits and non-ASCII characters, with A-Z lower-cased. Hashes cover ``ngram_size``
    words, or the whole template if it is shorter. Diagonals up to ``slack`` apart are merged, and
    the parts of a notice are chained regardless of distance. Neither applies to exact phrases.

    Each vote includes the surrounding words, which are used to verify its span against the
    template, so the texts are read once and only votes are shuffled. Duplicate rows stay
    distributed across as many tasks as read them.

    A null or empty text has no words and no matches. Rows are scanned independently, including
    duplicates and rows with a null ID. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    template_words = TokenizedTexts(
        pa.array([t.text for t in templates], pa.string()), NON_ALPHANUMERIC
    )
    if (
        not 0 < len(template_words.starts) <= MAX_TEMPLATE_WORDS
        or not template_words.counts.all()
    ):
        raise ValueError(
            f"templates must have words, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    sizes = np.minimum(template_words.counts, ngram_size)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Unlike the row ID, the shuffle key is stable if a retried task reads rows in another order.
    shuffle_key = xxhash64(spark_partition_id(), "doc_id", "text")
    hashed_df = texts.withColumns(
        {"route": shuffle_key, "row": monotonically_increasing_id()}
    ).mapInArrow(
        partial(_hash_ngram_batches, np.unique(sizes).tolist()), _HASHED_SCHEMA
    )
    votes = _find_ngram_hits(
        hashed_df,
        _build_template_index(spark, templates, template_words, sizes, slack),
        ngram_size + slack,
    )
    bands = _merge_diagonals(votes.repartition("route"))
    verified_span = explode_outer(_verify_candidates(spark, templates, template_words))
    spans = bands.withColumn("span", verified_span).repartition("route")
    match = struct("span.start", "span.end", "template", "label", "span.score")
    matches = sort_array(collect_set(when(col("span").isNotNull(), match)))
    return (
        spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(matches.alias("matches"))
        .drop("route", "row")
    )


def _ngram_hashes(words: TokenizedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash per n-gram of ``size`` words, and each text's offset into the hashes."""
    starts, offsets = words.windows(size)
    return (words.rolling_hashes(size)[starts] >> 32).astype(np.int32), offsets


def _hash_ngram_batches(
    sizes: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each text and compute one list of hashes per n-gram size."""
    for chunk in iter_chunks(batches):
        words, n_rows = TokenizedTexts(chunk["text"], NON_ALPHANUMERIC), len(chunk)
        by_size = pa.concat_arrays(
            [lists(*_ngram_hashes(words, size)) for size in sizes]
        )
        by_text = by_size.take(np.arange(len(by_size)).reshape(-1, n_rows).T.ravel())
        yield pa.record_batch(
            {
                "route": chunk["route"],
                "row": chunk["row"],
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "words": words.as_lists(),
                "grams": lists(by_text, np.arange(n_rows + 1) * len(sizes)),
            }
        )


def _build_template_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    template_words: TokenizedTexts,
    sizes: np.ndarray,
    slack: int,
) -> DataFrame:
    """Build a lookup table with one row per n-gram of each template."""
    hashes_by_size = {
        size: _ngram_hashes(template_words, size) for size in set(sizes.tolist())
    }
    rows = []
    for i, (template, size) in enumerate(zip(templates, sizes.tolist())):
        hashes, offsets = hashes_by_size[size]
        ngrams = hashes[offsets[i] : offsets[i + 1]].tolist()
        template_slack = slack if template.min_score < 1 else 0
        rows += [
            (ngram, i, template.label, template_slack, pos)
            for pos, ngram in enumerate(ngrams)
        ]
    columns = dict(zip(("gram", "template", "label", "slack", "position"), zip(*rows)))
    return spark.createDataFrame(pa.table(columns))


def _find_ngram_hits(
    hashed_df: DataFrame, index_df: DataFrame, context_size: int
) -> DataFrame:
    """Return n-gram hits with their context words, plus placeholder rows so no document is lost."""
    ngrams = hashed_df.withColumn("grams", explode("grams")).select(
        *_DOCUMENT_COLUMNS, "words", posexplode_outer("grams").alias("word", "gram")
    )
    is_hit = col("template").isNotNull()
    context_start = greatest(col("word") - context_size, lit(0))
    context = array(*(get("words", context_start + i) for i in range(3 * context_size)))
    vote = struct(context_start.alias("first"), array_join(context, " ").alias("words"))
    return (
        ngrams.join(broadcast(index_df), "gram", "left")
        .filter(is_hit | (coalesce("word", lit(0)) == 0))
        .select(
            *_DOCUMENT_COLUMNS,
            "template",
            "label",
            "slack",
            (col("word") - col("position")).alias("diagonal"),
            when(is_hit, vote).alias("vote"),
        )
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals and their votes into ``bands``, per document and template."""
    group_cols = (*_DOCUMENT_COLUMNS, "template", "label")
    diagonals = votes.groupBy(*group_cols, "slack", "diagonal").agg(
        collect_set("vote").alias("votes")
    )
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(window) > col("slack")
    return (
        diagonals.withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(window))
        .groupBy(*group_cols, "band")
        .agg(
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
            flatten(collect_list("votes")).alias("votes"),
        )
        .groupBy(*group_cols)
        .agg(collect_list(struct("low", "high", "votes")).alias("bands"))
    )


def _verify_candidates(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    template_words: TokenizedTexts,
) -> Column:
    """Verify bands against their template, returning ``start``, ``end`` and ``score`` per match."""
    templates_bc = spark.sparkContext.broadcast(
        [
            (words, t.min_score)
            for words, t in zip(template_words.as_lists().to_pylist(), templates)
        ]
    )

    @arrow_udf("array<struct<start: long, end: long, score: double>>")
    def verify_bands(template_ids: pa.Array, bands: pa.Array) -> pa.Array:
        spans = [
            (
                None
                if idx is None
                else _match_template(*templates_bc.value[idx], row_bands)
            )
            for idx, row_bands in zip(template_ids.to_pylist(), bands.to_pylist())
        ]
        return pa.array(spans, pa.list_(_MATCH_TYPE))

    return verify_bands("template", "bands")


def _match_template(
    template: list[str], min_score: float, bands: list[dict]
) -> list[tuple[int, int, float]]:
    """Return a template's matches: bands that reach ``min_score``, and chains of the others."""
    size = len(template)
    min_words = max(
        1, bisect_left(range(size + 1), min_score, key=lambda n_words: n_words / size)
    )
    alignments = [_align(template, **band) for band in bands]
    matches = sorted(pairs for pairs in alignments if len(pairs) >= min_words)
    if min_score < 1:
        unassigned = _sort_in_text_order(
            pair for pairs in alignments if len(pairs) < min_words for pair in pairs
        )
        matches = _chain_matches(matches, unassigned, min_words)
    return [(pairs[0][0], pairs[-1][0] + 1, len(pairs) / size) for pairs in matches]


def _chain_matches(
    band_matches: list[list[_Pair]], unassigned: list[_Pair], min_words: int
) -> list[list[_Pair]]:
    """Chain ``unassigned`` pairs into new matches between ``band_matches``, then extend all matches."""

    def get_pairs_between(lower: float, upper: float) -> list[_Pair]:
        return unassigned[
            bisect_left(unassigned, (lower + 1,)) : bisect_left(unassigned, (upper,))
        ]

    def get_starts(matches: list[list[_Pair]]) -> list[float]:
        return [*(pairs[0][0] for pairs in matches), math.inf]

    matches = list(band_matches)
    for lower, upper in zip(
        [-1, *(pairs[-1][0] for pairs in band_matches)], get_starts(band_matches)
    ):
        remaining = iter(get_pairs_between(lower, upper))
        while (
            len(chain := _longest_increasing_chain(remaining, min_words)) == min_words
        ):
            matches.append(chain)
    matches.sort()

    extended, lower = [], -1
    for pairs, upper in zip(matches, get_starts(matches)[1:]):
        chain = _longest_increasing_chain(
            _sort_in_text_order(pairs + get_pairs_between(lower, upper))
        )
        extended.append(max(pairs, chain, key=len))
        lower = extended[-1][-1][0]
    return extended


def _sort_in_text_order(pairs: Iterable[_Pair]) -> list[_Pair]:
    """Deduplicate pairs and sort them by text position.

    Ties are sorted by descending template position so that no chain uses the same word twice.
    """
    return sorted(set(pairs), key=lambda pair: (pair[0], -pair[1]))


def _longest_increasing_chain(
    pairs: Iterable[_Pair], max_length: float = math.inf
) -> list[_Pair]:
    """Return the longest subsequence increasing in both positions, stopping at ``max_length``."""
    # For each length, the chain that ends earliest in the template, as (last pair, previous node).
    tails, longest = [], None
    for pair in pairs:
        idx = bisect_left(tails, pair[1], key=lambda tail: tail[0][1])
        tail = pair, tails[idx - 1] if idx else None
        longest = tail if idx == len(tails) else longest
        tails[idx : idx + 1] = [tail]
        if len(tails) >= max_length:
            break
    chain = []
    while longest:
        pair, longest = longest
        chain.append(pair)
    return chain[::-1]


def _align(template: list[str], low: int, high: int, votes: list[dict]) -> list[_Pair]:
    """Align the document's words along the diagonals ``low`` to ``high`` with the template."""
    words_by_position = {
        position: word
        for vote in votes
        for position, word in enumerate(vote["words"].split(" "), vote["first"])
    }
    span = [
        words_by_position.get(position) for position in range(low, high + len(template))
    ]
    blocks = SequenceMatcher(None, span, template, autojunk=False).get_matching_blocks()
    return [(low + a + i, b + i) for a, b, size in blocks for i in range(size)]
