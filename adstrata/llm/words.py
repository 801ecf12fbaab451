"""Vectorized tokenization and word hashing that avoids creating a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adstrata.llm.batches import (
    binaries,
    flatten_bytes,
    lists,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)

# Both separator sets are ASCII, so UTF-8 text can safely be split at the byte level.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, _MIX_MULTIPLIER_1), (27, _MIX_MULTIPLIER_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(blocks + remaining.astype(np.uint64) * _GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_hashes = hash_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets)
    hashes[long_spans] = mix64(
        hashes[long_spans] + run_sums(tail_hashes, lengths_to_offsets(n_tail_blocks))
    )
    return hashes


class TokenizedTexts:
    """A chunk of texts split into words, with A-Z lowercased and words indexed across the chunk.

    Text ``i`` has ``counts[i]`` words, at indices ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        space_terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        raw, self._text_starts = flatten_bytes(space_terminated)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self.data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(self.data != ord(" "), prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def rolling_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, including those that cross text boundaries."""
        ngram_hashes = self.hashes.copy()
        for step in range(1, ngram_size):
            ngram_hashes *= _GOLDEN_GAMMA
            ngram_hashes[:-step] += self.hashes[step:]
        return ngram_hashes

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every n-gram that fits within a text, and per-text offsets."""
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 0)
        return concat_ranges(self.offsets[:-1], ngram_counts), lengths_to_offsets(
            ngram_counts
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def phrase(self, first_word: int, n_words: int) -> bytes:
        """Return ``n_words`` words starting at index ``first_word``, joined by single spaces."""
        span = self.data[self.starts[first_word] : self.ends[first_word + n_words - 1]]
        return b" ".join(span.tobytes().split())

    def char_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each word span as code point offsets within its text."""
        continuation_offsets = np.flatnonzero(self.data >> 6 == 0b10)
        byte_offsets = np.stack(
            [
                self._text_starts[self.text_of(first)],
                self.starts[first],
                self.ends[last],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start

    def as_lists(self) -> pa.Array:
        """Return each text's words as a list of strings."""
        word_bytes = self.data[self.data != ord(" ")]
        words = binaries(word_bytes, lengths_to_offsets(self.ends - self.starts)).view(
            pa.string()
        )
        return lists(words, self.offsets)
