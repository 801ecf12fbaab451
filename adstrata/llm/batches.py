"""Arrow and NumPy helpers for work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Texts are worked on in chunks of about this size, which bounds a task's temporary arrays.
CHUNK_BYTES = 1 << 20


def text_or_empty() -> Column:
    """A document's text, with null read as empty and bytes that aren't UTF-8 as U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of ``text`` each."""
    for batch in batches:
        for start, stop in chunk_bounds(batch["text"], size):
            yield batch.slice(start, stop - start)


def chunk_bounds(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """The row ranges of ``chunks``."""
    before = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return pairwise(
        [*np.flatnonzero(run_start_mask(before // size)).tolist(), len(texts)]
    )


def map_text_chunks(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """A column that ``function`` computes from chunks of texts. Other columns stay in the JVM."""

    @arrow_udf(result_type)
    def from_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(texts[a:b]) for a, b in chunk_bounds(texts)])

    # The mark keeps the optimiser from calling it a second time for a filter on its result.
    return from_texts.asNondeterministic()(text_or_empty())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the offsets at which each starts."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of ``values[offsets[i]:offsets[i + 1]]`` for each i."""
    positions = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, positions, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """The raw bytes of each row of a matrix."""
    return binaries(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The list ``values[offsets[i]:offsets[i + 1]]`` for each i."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run; 0 for an empty one."""
    filled = np.diff(offsets) > 0
    found = np.add.reduceat(values, offsets[:-1][filled])
    sums = np.zeros(len(filled), found.dtype)
    sums[filled] = found
    return sums
