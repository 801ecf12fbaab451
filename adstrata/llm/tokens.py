"""Tokenize texts using a ``tokenizers`` file, with a per-worker cache for repeated words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from adstrata.llm.batches import binaries, flatten_bytes, lengths_to_offsets
from adstrata.llm.words import hash_spans

# A flat array of values, and the offset at which each row starts.
RaggedArray = tuple[np.ndarray, np.ndarray]

# Larger chunks contain more occurrences of each word, all of which share one cache lookup.
ENCODING_CHUNK_BYTES = 2 << 20

_CACHED_BYTES = 64 << 20
_CACHE_SLOTS = 1 << 23
_PIECES_PER_CALL = 1024

# The pre-tokenization pattern used by lowercasing BPE tokenizers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Tokenizer steps that never look across the boundaries from ``_find_token_boundaries``.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_BYTE_MAPPING = {**_BYTE_SPLIT, "use_regex": False}

# For those tokenizers, a matching piece is a single word and is already normalized except for case.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"

# A byte-level vocabulary maps unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [
    code for code in range(256) if not chr(code).isprintable() or code == 0x20
]
_BYTE_TO_UNICODE = {code: 0x100 + index for index, code in enumerate(_UNPRINTABLE)}

# The UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_SPACE = 1
_BREAK = 2
_SOLID = 4
_ALPHANUMERIC = 8
_PUNCTUATION = 16
_BYTE_CLASSES = bytes(
    _SPACE * (code == 0x20)
    + _BREAK * (code in b"\t\n\r")
    + _SOLID * (code > 0x20 and code not in _UNICODE_SPACE_LEAD_BYTES)
    + _ALPHANUMERIC * bytes([code]).isalnum()
    + _PUNCTUATION * (code in b'.,;:!?")')
    for code in range(256)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Tokenizes whole texts on executors and appends ``end_id`` to each.

    The tokenizer file is read on the driver and broadcast, so executors need no copy. No special
    tokens are added, and any that appear literally in a text are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._definition = spark.sparkContext.broadcast(definition)
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the concatenated token ids of all texts and each text's start offset."""
        ids, offsets = _get_piece_encoder(self._definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class PieceEncoder:
    """Produces the same ids as tokenizing whole texts, but tokenizes only uncached pieces.

    Texts are split into pieces where the tokenizer would split them anyway. The cache is bounded
    in size and keyed by each piece's bytes. If the tokenizer's boundaries are unknown, texts are
    passed to it whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._normalizers = _get_stage_steps(config["normalizer"], "normalizers")
        self._splitters = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
        only_special = all(token["special"] for token in config["added_tokens"])
        self.cuts_words = only_special and _splits_into_words(
            self._normalizers, self._splitters
        )
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the concatenated token ids of all texts and each text's start offset."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _find_token_boundaries(data)
            if self.cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets[1:] - 1] = (
            False  # these depended on the next text's first byte
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binaries(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        pa.default_memory_pool().release_unused()
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > _CACHED_BYTES:
            self._forget()
        data, offsets = flatten_bytes(pieces)
        slots = hash_spans(data, offsets[:-1], np.diff(offsets)) % _CACHE_SLOTS
        entries = self._entries[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._pieces.binaries().take(entries), pieces)
        )
        is_plain = pc.match_substring_regex(
            pieces.take(misses).view(pa.string()), _PLAIN_WORD
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self.cuts_words
        for encode, indices in [
            (self._encode_words, misses[is_plain]),
            (self._encode_any, misses[~is_plain]),
        ]:
            entries[indices] = self._pieces.count + np.arange(len(indices))
            self._learn(pieces.take(indices), encode)
        self._entries[slots[misses]] = entries[misses]
        return self._ids.lists().take(entries)

    def _learn(
        self, pieces: pa.Array, encode: Callable[[list[str]], RaggedArray]
    ) -> None:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces.slice(start, _PIECES_PER_CALL)
            self._ids.extend(*encode(np.asarray(batch.view(pa.string())).tolist()))
            self._pieces.extend(*flatten_bytes(batch))

    def _encode_any(self, pieces: list[str]) -> RaggedArray:
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return np.array(encoding.ids, np.int32), lengths_to_offsets(token_counts)

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """Encode plain words directly with the tokenizer's model, which is four times as fast."""
        joined = "|".join(words)
        if {"type": "Lowercase"} in self._normalizers:
            joined = joined.lower()
        if _WORD_SPLIT in self._splitters:
            joined = joined.replace(" ", "")
        byte_level_words = (
            joined.encode().decode("latin-1").translate(_BYTE_TO_UNICODE).split("|")
        )
        tokens_by_word = list(map(self._tokenizer.model.tokenize, byte_level_words))
        ids = np.array(
            [token.id for word_tokens in tokens_by_word for token in word_tokens],
            np.int32,
        )
        return ids, lengths_to_offsets(
            np.array([len(word_tokens) for word_tokens in tokens_by_word])
        )

    def _forget(self) -> None:
        """Reset the cache to hold only the empty piece, with every slot pointing to it."""
        self._pieces, self._ids = _RaggedBuffer(np.uint8), _RaggedBuffer(np.int32)
        self._entries = np.zeros(_CACHE_SLOTS, np.int32)


class _RaggedBuffer:
    """A growable ragged array with zero-copy Arrow views. Its first row is always empty."""

    def __init__(self, dtype: type):
        self._values = np.empty(0, dtype)
        self._offsets = np.zeros(2, np.int32)
        self.count = 1

    @property
    def nbytes(self) -> int:
        return int(self._offsets[self.count]) * self._values.itemsize + 4 * self.count

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        start = self._offsets[self.count]
        self._values = _append_to_buffer(self._values, start, values)
        self._offsets = _append_to_buffer(self._offsets, self.count, start + offsets)
        self.count += len(offsets) - 1

    def binaries(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._values)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers)

    def lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._offsets[: self.count + 1], self._values)


def _append_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at index ``start`` and return the buffer.

    A buffer that is too small is reallocated at twice the required size.
    """
    end = start + len(values)
    if end > len(buffer):
        existing = buffer[:start]
        buffer = np.empty(2 * end, buffer.dtype)
        buffer[:start] = existing
    buffer[start:end] = values
    return buffer


@lru_cache(maxsize=1)
def _get_piece_encoder(definition: str) -> PieceEncoder:
    """Return the worker process's shared encoder, so that its cache is reused across tasks."""
    return PieceEncoder(definition)


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions that are guaranteed to be token boundaries.

    These are the last whitespace before a word, the start of a word after a line break or tab,
    and punctuation after a letter or digit.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    before_word = next_class & _SOLID > 0
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (current_class & (_SPACE | _BREAK) > 0) & before_word
    is_boundary[1:-1] |= (current_class & _BREAK > 0) & before_word
    ends_alnum = current_class & _ALPHANUMERIC > 0
    # All characters from U+00C0 to U+00FF are letters, except for the symbols U+00D7 and U+00F7.
    ends_alnum[1:] |= (data[:-2] == 0xC3) & (data[1:-1] | 0x20 != 0xB7)
    is_boundary[1:-1] |= ends_alnum & (next_class & _PUNCTUATION > 0)
    return is_boundary


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    """Return the steps of a tokenizer stage, omitting settings that only affect offsets."""
    steps = stage.get(steps_key, [stage]) if stage else []
    return [{key: step[key] for key in step if key != "trim_offsets"} for step in steps]


def _splits_into_words(normalizers: list[dict], pre_tokenizers: list[dict]) -> bool:
    """Return whether ``_find_token_boundaries`` is valid for a tokenizer with these steps."""
    if pre_tokenizers == [_WORD_SPLIT, _BYTE_MAPPING]:
        return all(step in _LOCAL_NORMALIZERS for step in normalizers)
    return pre_tokenizers == [_BYTE_SPLIT] and not normalizers
