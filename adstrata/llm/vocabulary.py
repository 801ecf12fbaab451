"""Exact corpus word counts, and the mapping from words to language model units (word classes)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from adstrata.llm.batches import iter_chunks, text_or_empty
from adstrata.llm.frames import materialize
from adstrata.llm.log_bilinear import ModelShape
from adstrata.llm.words import WHITESPACE, TokenizedTexts, mix64

END_TOKEN = 0

# The most frequent words are broadcast with their counts. The rest are looked up with a join,
# which has no hot keys because each word makes up at most 1 / MAX_COMMON_WORDS of all tokens.
MAX_COMMON_WORDS = 500_000

# Larger chunks pre-aggregate more repeated words before the counts are returned to Spark.
COUNTING_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class Tokens:
    """The tokens for a chunk of texts: each text's words followed by an end token.

    ``counts`` holds corpus counts for end tokens and common words. ``rare`` flags all other words.
    """

    offsets: np.ndarray
    units: np.ndarray
    counts: np.ndarray
    rare: np.ndarray
    rare_words: np.ndarray

    def grams(self, shape: ModelShape) -> np.ndarray:
        """Encode each unit and its context as an n-gram ID, left-padding with ``END_TOKEN``."""
        ngram_ids = self.units.copy()
        context_units = self.units
        for distance in range(1, shape.context + 1):
            context_units = np.roll(context_units, 1)
            context_units[self.offsets[:-1]] = END_TOKEN
            ngram_ids += context_units * shape.units**distance
        return ngram_ids


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary data broadcast to every task: common words by rank, and per-unit totals."""

    shape: ModelShape
    common_words: pd.Index
    common_counts: np.ndarray
    unit_tokens: np.ndarray
    unit_words: np.ndarray

    @property
    def total_tokens(self) -> int:
        return int(self.unit_tokens.sum())

    @property
    def distinct_tokens(self) -> int:
        return int(self.unit_words.sum())

    def unit_frequencies(self) -> np.ndarray:
        return (self.unit_tokens + 1) / (self.total_tokens + self.shape.units)

    def unit_denominators(self) -> np.ndarray:
        """Return the add-one smoothing denominators: P(word | unit) = (count + 1) / denominator.

        A suffix unit covers its known words plus one unknown word. Other units cover one token.
        """
        unit_sizes = np.ones(self.shape.units, np.int64)
        unit_sizes[1 : 1 + self.shape.endings] += self.unit_words[
            1 : 1 + self.shape.endings
        ]
        return self.unit_tokens + unit_sizes

    def tokens(self, texts: pa.Array) -> Tokens:
        tokenized = TokenizedTexts(texts, WHITESPACE)
        word_hashes = tokenized.hashes.view(np.int64)
        rank = self.common_words.get_indexer(word_hashes)
        is_rare = rank < 0
        has_own_unit = ~is_rare & (rank < self.shape.words)
        units = np.where(
            has_own_unit,
            1 + self.shape.endings + rank,
            _get_suffix_units(tokenized, self.shape),
        )
        counts = np.zeros(len(word_hashes), np.int64)
        counts[~is_rare] = self.common_counts[rank[~is_rare]]
        text_ends = tokenized.offsets[1:]
        return Tokens(
            offsets=tokenized.offsets + np.arange(len(tokenized.offsets)),
            units=np.insert(units, text_ends, END_TOKEN),
            counts=np.insert(counts, text_ends, self.unit_tokens[END_TOKEN]),
            rare=np.insert(is_rare, text_ends, False),
            rare_words=word_hashes[is_rare],
        )


@dataclass(frozen=True)
class Vocabulary:
    """The ``count`` of every ``word``, keyed by its 64-bit hash, and the broadcast lexicon."""

    counts: DataFrame
    lexicon: Broadcast


def count_vocabulary(
    docs: DataFrame, shape: ModelShape, max_common_words: int = MAX_COMMON_WORDS
) -> Vocabulary:
    """Count all words, splitting on ASCII whitespace and lowercasing A-Z."""
    counts = materialize(
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(partial(_count_words, shape), "word long, ending int, count long")
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
    )
    top_words = _get_top_words(counts, max(max_common_words, shape.words))
    suffix_totals = counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()

    unit_tokens, unit_words = np.zeros((2, shape.units), np.int64)
    unit_tokens[END_TOKEN] = docs.count()
    unit_words[END_TOKEN] = unit_tokens[END_TOKEN] > 0
    for suffix_unit, n_tokens, n_words in suffix_totals:
        unit_tokens[suffix_unit], unit_words[suffix_unit] = n_tokens, n_words
    for unit, word in enumerate(
        top_words.slice(0, shape.words).to_pylist(), 1 + shape.endings
    ):
        unit_tokens[unit], unit_words[unit] = word["count"], 1
        unit_tokens[word["ending"]] -= word["count"]
        unit_words[word["ending"]] -= 1

    word_hashes, word_counts = (
        top_words[name].to_numpy() for name in ("word", "count")
    )
    lexicon = Lexicon(
        shape, pd.Index(word_hashes), word_counts, unit_tokens, unit_words
    )
    return Vocabulary(
        counts.drop("ending"), docs.sparkSession.sparkContext.broadcast(lexicon)
    )


def _get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words by descending count.

    A histogram of the counts, with fewer than 2 * sqrt(corpus size) rows, gives the minimum count
    to qualify. Filtering on it avoids having every task send its own top ``limit`` rows.
    """
    histogram = counts.groupBy("count").agg(count("*")).collect()
    min_count, cumulative_words = 0, 0
    for min_count, n_words in sorted(histogram, reverse=True):
        cumulative_words += n_words
        if cumulative_words >= limit:
            break
    candidates = counts.where(col("count") >= min_count).orderBy(desc("count"), "word")
    return candidates.limit(limit).toArrow()


def _get_suffix_units(tokenized: TokenizedTexts, shape: ModelShape) -> np.ndarray:
    """Hash the last two bytes of each word to a suffix unit."""
    last_byte = tokenized.data[tokenized.ends - 1].astype(np.int32)
    prev_byte = tokenized.data[np.maximum(tokenized.ends - 2, tokenized.starts)]
    suffix_to_unit = (1 + mix64(np.arange(1 << 16)) % shape.endings).astype(np.int32)
    return suffix_to_unit.take(last_byte << 8 | prev_byte)


def _count_words(
    shape: ModelShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, COUNTING_CHUNK_BYTES):
        tokenized = TokenizedTexts(chunk["text"], WHITESPACE)
        word_ids, unique_hashes = pd.factorize(tokenized.hashes.view(np.int64))
        suffix_units = np.empty(len(unique_hashes), np.int32)
        suffix_units[word_ids] = _get_suffix_units(tokenized, shape)
        yield pa.record_batch(
            {
                "word": unique_hashes,
                "ending": suffix_units,
                "count": np.bincount(word_ids),
            }
        )
