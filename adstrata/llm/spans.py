"""Replace character spans in text columns."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span, or each group of overlapping spans, with ``replacement``.

    Spans are structs with ``start`` and ``end`` in code points, ordered by start. A text without
    spans is returned unchanged, even if null.
    """

    def replace_in_row(row_text: str | None, row_spans: list[dict]) -> str | None:
        parts, cursor = [], 0
        for span in row_spans:
            if span["start"] >= cursor:
                parts += [row_text[cursor : span["start"]], replacement]
            cursor = max(cursor, span["end"])
        return "".join([*parts, row_text[cursor:]]) if row_spans else row_text

    @arrow_udf("string")
    def replace_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(replace_in_row, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return replace_spans_udf(make_valid_utf8(text), spans)
