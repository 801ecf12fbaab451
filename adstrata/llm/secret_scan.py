"""Detect and redact credentials in documents, including encoded credentials."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adstrata.llm import decoding
from adstrata.llm.batches import map_text_chunks
from adstrata.llm.spans import replace_spans

# The kind reported for a span that was too large to decode, and so may contain secrets.
OPAQUE = "opaque"

_SECRETS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, encoding: string>>"
)
_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encoding": pa.string(),
    }
)


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of secret.

    Reports the leftmost, non-overlapping matches whose ``group`` has at least ``min_length``
    characters. The pattern must behave the same in Python and in RE2, which prefilters the texts.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[decoding.Span]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_length:
                yield match.span()


ASSIGNMENT = Detector(
    "assign",
    r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    min_length=6,
    group=2,
)
ACCESS_KEY = Detector("access", "AKIA[A-Z0-9]{16,}")
HEX_KEY = Detector("hex", "[0-9a-f]{24,}")
DETECTORS = (ASSIGNMENT, ACCESS_KEY, HEX_KEY)


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, budget: int = 64 << 20
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start``, ``end`` and ``encoding``.

    Each text is decoded layer by layer (see ``decoding.decode_layers``) and every layer is scanned.
    Spans are code point offsets into the original text, end exclusive, ordered by start and then
    detector. ``encoding`` is empty for a plaintext secret, or else a chain like ``url>base64>gzip``.
    At most ``budget`` characters are decoded per document; content over that limit, such as a
    compression bomb, is reported with the kind ``opaque``.

    Rows are scanned independently without a shuffle, so duplicate rows, null ids and an empty
    table pass through. A null or empty text has no secrets.
    """
    return docs.withColumn(
        "secrets",
        map_text_chunks(partial(_scan_texts, detectors, budget), _SECRETS_SCHEMA),
    )


def redact_secrets(scanned_df: DataFrame, replacement: str = "[SECRET]") -> DataFrame:
    """Replace the spans found by ``scan_secrets`` with ``replacement``, merging any overlaps."""
    redacted_text = replace_spans(col("text"), col("secrets"), replacement)
    return scanned_df.withColumn("text", redacted_text).drop("secrets")


def _scan_texts(
    detectors: Sequence[Detector], budget: int, texts: pa.Array
) -> pa.Array:
    patterns = [detector.pattern for detector in detectors]
    patterns += [decoding.URL_ESCAPE, decoding.UNICODE_ESCAPE, decoding.BASE64_START]
    is_candidate = pc.match_substring_regex(
        texts, "|".join(f"(?:{pattern})" for pattern in patterns)
    )
    secrets_by_row = [[]] * len(texts)
    for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)):
        secrets_by_row[row] = _find_secrets(texts[row].as_py(), detectors, budget)
    return pa.array(secrets_by_row, pa.list_(_SECRET_TYPE))


def _find_secrets(text: str, detectors: Sequence[Detector], budget: int) -> list[tuple]:
    """Scan every decoded layer, deduplicating by kind and span in favour of the outermost layer."""
    kinds = [*(detector.kind for detector in detectors), OPAQUE]
    findings = {}
    for layer, is_decoded in decoding.decode_layers(text, budget):
        spans_by_kind = [detector.spans(layer.text) for detector in detectors]
        spans_by_kind.append([] if is_decoded else [(0, len(layer.text))])
        for kind_index, spans in enumerate(spans_by_kind):
            for span in spans:
                start, end = layer.origin(*span)
                findings.setdefault((start, kind_index, end), ">".join(layer.path))
    return _drop_nested_spans(
        [
            (kinds[kind_index], start, end, encoding)
            for (start, kind_index, end), encoding in sorted(findings.items())
        ]
    )


def _drop_nested_spans(secrets: list[tuple]) -> list[tuple]:
    """Drop spans nested in one of the same kind and encoding, such as a wrapped key's first line."""
    max_ends, nested = {}, set()
    for secret in sorted(secrets, key=lambda secret: (secret[1], -secret[2])):
        kind, _, end, encoding = secret
        if end <= max_ends.get((kind, encoding), -1):
            nested.add(secret)
        else:
            max_ends[kind, encoding] = end
    return [secret for secret in secrets if secret not in nested]
