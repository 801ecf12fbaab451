"""Pack documents into training sequences so that similar ones share a context window."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from adstrata.llm.batches import (
    binaries,
    iter_chunks,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    text_or_empty,
)
from adstrata.llm.frames import with_global_offsets, materialize
from adstrata.llm.hilbert import hilbert_keys
from adstrata.llm.tokens import ENCODING_CHUNK_BYTES, DocumentEncoder
from adstrata.llm.words import mix64

_ENCODED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


@dataclass(frozen=True)
class HilbertProjection:
    """Maps a document's tokens to a position on a Hilbert curve.

    Tokens are feature-hashed into ``features`` buckets. The square roots of the normalised counts
    are projected onto ``dimensions`` random directions, and each coordinate is quantised into
    ``2 ** bits`` cells.
    """

    features: int = 1024
    dimensions: int = 8
    bits: int = 7
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.dimensions * self.bits < 64:
            raise ValueError("dimensions times bits must be between 1 and 63")

    def keys(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each document. Every document must have at least one token."""
        token_buckets = (mix64(np.arange(token_ids.max() + 1)) % self.features).astype(
            np.int32
        )
        flat_indices = parent_indices(offsets) * self.features + token_buckets.take(
            token_ids
        )
        counts = np.bincount(flat_indices, minlength=(len(offsets) - 1) * self.features)
        vectors = np.sqrt(counts.reshape(-1, self.features) / np.diff(offsets)[:, None])
        rng = np.random.default_rng(self.seed)
        points = vectors @ rng.standard_normal((self.features, self.dimensions))
        # Coordinates are roughly standard normal, so apply a logistic approximation of that CDF.
        quantiles = 1 / (1 + np.exp(-1.7 * points))
        cells = np.minimum(quantiles * 2**self.bits, 2**self.bits - 1)
        return hilbert_keys(cells.astype(np.int64), self.bits)


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    length: int = 2048,
    curve: HilbertProjection = HilbertProjection(),
) -> DataFrame:
    """Concatenate documents in Hilbert order and split them into sequences of ``length`` tokens.

    Returns one row per piece of a document in a sequence: ``doc_id``, ``start`` (token offset in
    the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and
    ``ids`` (32-bit little-endian token ids). Only the last sequence can be short.

    Only keys and lengths are sorted, with ties broken by ``doc_id`` so that heavily duplicated
    texts don't cause skew. Token ids are shuffled once, to join with their global offsets.

    Null or empty text has only the end-of-text token. Every row is packed, including duplicates
    and rows with a null ``doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one id")
    encoded = materialize(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .mapInArrow(partial(_encode_documents, encoder, curve), _ENCODED_SCHEMA)
        .withColumn("row", monotonically_increasing_id())
    )
    doc_offsets = with_global_offsets(
        encoded.drop("ids"), "doc_tokens", "curve_key", "doc_id", "row"
    )
    with_offsets = encoded.join(
        doc_offsets.select("row", "start").hint("shuffle_hash"), "row"
    )
    return with_offsets.select("doc_id", "start", "ids").mapInArrow(
        partial(_split_at_sequence_boundaries, encoder.id_type, length), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``.

    ``offsets`` holds the start of each piece, for attention masks. A short sequence is padded to
    ``length`` unless ``n_tokens`` is a power of two, in which case it can be batched as is.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(token_ids, 4 * length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, token_ids).otherwise(padded_ids).alias("ids"),
    )


def _encode_documents(
    encoder: DocumentEncoder,
    curve: HilbertProjection,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, ENCODING_CHUNK_BYTES):
        token_ids, offsets = encoder.encode(chunk["text"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "curve_key": curve.keys(token_ids, offsets),
                "doc_tokens": np.diff(offsets),
                "ids": binaries(token_ids.astype(encoder.id_type), offsets),
            }
        )


def _split_at_sequence_boundaries(
    id_type: np.dtype, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents wherever the global token offset is a multiple of ``length``."""
    for batch in batches:
        token_bytes, byte_offsets = flatten_bytes(batch["ids"])
        doc_start = batch["start"].to_numpy()
        doc_end = doc_start + np.diff(byte_offsets) // id_type.itemsize
        n_pieces = (doc_end - 1) // length - doc_start // length + 1
        doc_indices = parent_indices(lengths_to_offsets(n_pieces))
        sequence_ids = concat_ranges(doc_start // length, n_pieces)
        piece_start = np.maximum(doc_start[doc_indices], sequence_ids * length)
        piece_end = np.minimum(doc_end[doc_indices], (sequence_ids + 1) * length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_start - doc_start[doc_indices],
                "length": piece_end - piece_start,
                "doc_tokens": (doc_end - doc_start)[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_start - sequence_ids * length,
                "ids": binaries(
                    token_bytes.view(id_type).astype("<u4"),
                    lengths_to_offsets(piece_end - piece_start),
                ),
            }
        )
