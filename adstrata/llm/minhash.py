"""Shingle sets, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search" (2012), in the variant that computes exact similarity for the remaining pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from adstrata.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    run_sums,
)
from adstrata.llm.components import local_components
from adstrata.llm.words import WHITESPACE, TokenizedTexts, mix64

# Number of 64-bit bitset words compared per step.
_WORDS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent``. ``miss_probability`` is split between the two steps
    that can cause false negatives: it sets the number of bands, of ``band_hashes`` hashes each, and
    the posterior bound, which is checked after every ``batch_hashes`` hashes.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_hashes: int = 6
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the percentage and the miss probability must lie inside their ranges"
            )

    @property
    def bands(self) -> int:
        band_mismatch_prob = 1 - (self.percent / 100) ** self.band_hashes
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log(band_mismatch_prob)
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) given 0, 1, ... matches in ``n_compared`` hashes.

        Under a uniform prior the posterior is a Beta distribution, whose tail is a binomial sum.
        """
        trials = n_compared + 1
        threshold = self.percent / 100
        k = np.arange(trials)
        log_binomials = np.cumsum(np.log(np.r_[1, (trials - k[:-1]) / k[1:]]))
        log_terms = (
            log_binomials
            + k * math.log(threshold)
            + (trials - k) * math.log1p(-threshold)
        )
        return np.cumsum(np.exp(log_terms))

    @cached_property
    def looks(self) -> list[tuple[int, int]]:
        """The pruning schedule, as (hashes compared, minimum matches to keep a pair) tuples."""
        stops = [*range(self.batch_hashes, self.hashes, self.batch_hashes), self.hashes]
        bound = self.miss_probability / 2 / len(stops)
        return [
            (stop, int(np.searchsorted(self.posterior(stop), bound))) for stop in stops
        ]


class ShingleSets:
    """The distinct shingles of each text, as sorted 64-bit hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``size`` words
    yields a single shingle of all its words, and a text with no words yields the empty set.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = TokenizedTexts(texts, WHITESPACE)
        shingle_counts = np.maximum(
            words.counts - size + 1, np.minimum(words.counts, 1)
        )
        offsets = lengths_to_offsets(shingle_counts)
        hashes = words.rolling_hashes(size)[
            concat_ranges(words.offsets[:-1], shingle_counts)
        ]
        for n_words in np.intersect1d(words.counts, np.arange(1, size)):
            short_rows = np.flatnonzero(words.counts == n_words)
            hashes[offsets[short_rows]] = words.rolling_hashes(n_words)[
                words.offsets[short_rows]
            ]
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[:-1][shingle_counts > 0]] = True
        self.hashes = hashes[distinct_mask]
        self.sizes = run_sums(distinct_mask, offsets)
        self.offsets = lengths_to_offsets(self.sizes)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
        halves = [
            run_sums(mix64(values), self.offsets)
            for values in (self.hashes, ~self.hashes)
        ]
        return np.stack(halves, axis=1)

    def signatures(self, n_hashes: int) -> np.ndarray:
        """Return a MinHash signature of ``n_hashes`` one-byte values per set.

        One-byte values can collide, but that only sends more pairs to exact verification.
        """
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        values = (mix64(self.hashes) >> 32).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        min_hashes = np.empty((n_hashes, len(starts)), np.uint32)
        for row, multiplier in zip(
            min_hashes, mix64(np.arange(1, n_hashes + 1)).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(non_empty), n_hashes), np.uint8)
        signatures[non_empty] = mix64(min_hashes.T) >> 56
        return signatures

    def intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of sets.

        Pairs in the same connected component are compared as bitsets over the shingles found in at
        least two of its sets, so a dense component costs a few machine words per pair.
        """
        labels = local_components(len(self.sizes), left, right)[left]
        sort_order = np.argsort(labels, kind="stable")
        n_shared = np.zeros(len(left), np.int64)
        for pairs in np.split(
            sort_order, np.flatnonzero(run_start_mask(labels[sort_order]))
        )[1:]:
            set_indices, rows = np.unique(
                np.stack([left[pairs], right[pairs]]), return_inverse=True
            )
            bitsets = self._bit_sets(set_indices)
            rows = rows.reshape(2, -1)
            step = max(1, _WORDS_PER_STEP // bitsets.shape[1])
            for start in range(0, len(pairs), step):
                left_rows, right_rows = rows[:, start : start + step]
                n_shared[pairs[start : start + step]] = np.bitwise_count(
                    bitsets[left_rows] & bitsets[right_rows]
                ).sum(1)
        return n_shared

    def _bit_sets(self, set_indices: np.ndarray) -> np.ndarray:
        sizes = self.sizes[set_indices]
        hashes = self.hashes[concat_ranges(self.offsets[set_indices], sizes)]
        _, shingle_ids, doc_frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_frequencies > 1
        keep_mask = is_shared[shingle_ids]
        bit_index = (np.cumsum(is_shared) - 1)[shingle_ids[keep_mask]].astype(np.uint64)
        bitsets = np.zeros((len(set_indices), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitsets,
            (parent_indices(lengths_to_offsets(sizes))[keep_mask], bit_index // 64),
            1 << bit_index % 64,
        )
        return bitsets


def has_matching_band(
    left: np.ndarray, right: np.ndarray, similarity: MinHashConfig
) -> np.ndarray:
    """Return a boolean matrix of the (left, right) signature pairs that match in any LSH band."""
    band_width = similarity.band_hashes
    bands = np.concatenate([left, right]).view(f"V{band_width}")
    has_match = np.zeros((len(left), len(right)), bool)
    for band in bands.T:
        bucket_ids = np.unique(band, return_inverse=True)[1].astype(np.int32)
        has_match |= bucket_ids[: len(left), None] == bucket_ids[len(left) :]
    return has_match


def bayesian_prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: MinHashConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare hashes in batches, pruning each pair once it is unlikely to meet the threshold."""
    matches = np.zeros(len(left), np.int32)
    n_compared = 0
    for stop, min_matches in similarity.looks:
        batch = np.ascontiguousarray(signatures[:, n_compared:stop])
        matches += (batch.take(left, 0) == batch.take(right, 0)).sum(1, dtype=np.int32)
        keep_mask = matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
        n_compared = stop
    return left, right
