"""Recursively decode escapes, base64 and compressed data nested to any depth in a text."""

from __future__ import annotations

import base64
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Span = tuple[int, int]

URL_ESCAPE = r"%[0-9A-Fa-f]{2}"
# Backslash escapes, character references, full-width ASCII and invisible characters.
UNICODE_ESCAPE = (
    r"\\u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\x[0-9A-Fa-f]{2}|\\[\\/\x22\x27]"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|apos|colon|equals|quot);"
    "|[\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff]"
)
_DIGIT = r"[A-Za-z0-9+/_-]"
_LINE_BREAK = r"[ \t]*(?:\r\n?|\n)[ \t]*"
# Sixteen standard or URL-safe base64 characters, optionally split across lines.
BASE64_START = f"(?:{_DIGIT}(?:{_LINE_BREAK})?){{16}}"

_URL_ESCAPE = re.compile(URL_ESCAPE)
_UNICODE_ESCAPE = re.compile(UNICODE_ESCAPE)
# Standard or URL-safe base64 on one line, or standard base64 wrapped at 64 to 76 characters.
_BASE64_RUN = re.compile(
    f"(?<!{_DIGIT})"
    r"(?:(?:[A-Za-z0-9+/]{64,76}\r?\n)+[A-Za-z0-9+/]*|[A-Za-z0-9+/_-]{16,})={0,2}"
)
# Standard or URL-safe base64 on consecutive lines of any width and indentation.
_BASE64_LINES = re.compile(
    f"(?<!{_DIGIT})(?={BASE64_START}){_DIGIT}++(?:{_LINE_BREAK}{_DIGIT}++)++={{0,2}}"
)
_READABLE = re.compile(r"[\t\n\r -~]{12}")

# Magic bytes and decompressor factories for the supported compression formats.
_COMPRESSED = re.compile(
    "(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])"
    "|(?P<bzip2>BZh[1-9]1AY)|(?P<xz>\xfd7zXZ\x00)"
)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(wbits=31),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=128 << 20),
}


@dataclass(frozen=True)
class DecodedLayer:
    """The original text or content decoded from it. Bytes are stored as code points 0 to 255.

    ``path`` lists the encodings decoded so far, and ``to_parent`` maps a span to the parent layer.
    """

    text: str
    path: tuple[str, ...] = ()
    parent: DecodedLayer | None = None
    to_parent: Callable[[int, int], Span] | None = None

    def child(
        self, encoding: str, text: str, to_parent: Callable[[int, int], Span]
    ) -> DecodedLayer:
        return DecodedLayer(text, (*self.path, encoding), self, to_parent)

    def origin(self, start: int, end: int) -> Span:
        """Map a span in this layer to its source span in the original text."""
        layer = self
        while layer.parent is not None:
            (start, end), layer = layer.to_parent(start, end), layer.parent
        return start, end


def decode_layers(text: str, budget: int) -> Iterator[tuple[DecodedLayer, bool]]:
    """Yield ``(layer, within_budget)`` for every layer of a text, in breadth-first order.

    Decoding continues until no new layers are found. Layers are deduplicated by content and source
    span, which breaks cycles such as an archive that contains itself. Once ``budget`` characters
    have been decoded, further layers are still yielded but are not decoded any deeper.
    """
    worklist = deque([(DecodedLayer(text), True)])
    seen = set()
    while worklist:
        layer, within_budget = worklist.popleft()
        yield layer, within_budget
        if not within_budget:
            continue
        for child in _children(layer, lambda: max(budget, 0) + 1):
            digest = hashlib.blake2b(child.text.encode(errors="surrogatepass")).digest()
            dedup_key = digest, child.origin(0, len(child.text))
            if dedup_key not in seen:
                seen.add(dedup_key)
                budget -= len(child.text)
                worklist.append((child, budget >= 0))


def _children(
    layer: DecodedLayer, get_max_bytes: Callable[[], int]
) -> Iterator[DecodedLayer]:
    for decoded_layers in (
        _unescape(layer, "url", _URL_ESCAPE, lambda escape: chr(int(escape[1:], 16))),
        _unescape(layer, "unicode", _UNICODE_ESCAPE, _decode_escape),
        _decode_base64(layer),
        _decompress(layer, get_max_bytes) if layer.path else (),
    ):
        yield from (child for child in decoded_layers if child.text)


def _decode_escape(escape: str) -> str:
    if escape[0] == "\\":
        return escape[1] if len(escape) == 2 else chr(int(escape[2:], 16))
    if escape[0] == "&":
        return html.unescape(escape)
    return (
        ""
        if unicodedata.category(escape) == "Cf"
        else unicodedata.normalize("NFKC", escape)
    )


def _unescape(
    layer: DecodedLayer,
    encoding: str,
    pattern: re.Pattern,
    decode: Callable[[str], str],
) -> Iterator[DecodedLayer]:
    """Yield the unescaped layer if it has escapes. Each one decodes to at most one character."""
    decoded_ends, shifts = [0], [0]

    def replace(match: re.Match) -> str:
        character = decode(match[0])
        shifts.append(shifts[-1] + len(match[0]) - len(character))
        decoded_ends.append(match.end() - shifts[-1])
        return character

    def map_offset(position: int) -> int:
        return position + shifts[bisect_right(decoded_ends, position) - 1]

    text, n_replaced = pattern.subn(replace, layer.text)
    if n_replaced:
        yield layer.child(
            encoding, text, lambda start, end: (map_offset(start), map_offset(end))
        )


def _decode_base64(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode each base64 run that contains printable text or compressed data.

    A run may be prefixed with unrelated base64 characters, as in a URL path, so all four
    alignments are tried. Runs on consecutive lines may be one wrapped value or several values,
    so they are decoded both together and separately.
    """
    candidates = {
        (match.start(), len(match[0].rstrip())): match
        for pattern in (_BASE64_RUN, _BASE64_LINES)
        for match in pattern.finditer(layer.text)
    }
    for match in candidates.values():
        encoded = "".join(match[0].split()).rstrip("=")
        for offset in range(4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            text = base64.urlsafe_b64decode(aligned + "==").decode("latin-1")
            if _READABLE.search(text) or _COMPRESSED.search(text):
                yield layer.child("base64", text, _base64_span_mapper(match, offset))


def _base64_span_mapper(match: re.Match, offset: int) -> Callable[[int, int], Span]:
    """Return a function that maps decoded bytes to the four-character groups that encode them."""
    breaks = [space.start() - n for n, space in enumerate(re.finditer(r"\s", match[0]))]

    def to_parent(start: int, end: int) -> Span:
        first, last = offset + start // 3 * 4, offset + (end + 2) // 3 * 4 - 1
        first, last = (
            match.start() + pos + bisect_right(breaks, pos) for pos in (first, last)
        )
        return first, min(last + 1, match.end())

    return to_parent


def _decompress(
    layer: DecodedLayer, get_max_bytes: Callable[[], int]
) -> Iterator[DecodedLayer]:
    """Decompress each embedded stream. Any span of the output maps to the whole stream."""
    data, consumed_end = None, 0
    for match in _COMPRESSED.finditer(layer.text):
        if match.start() < consumed_end:
            continue
        data = data or memoryview(layer.text.encode("latin-1", errors="replace"))
        decompressor = _DECOMPRESSORS[match.lastgroup]()
        try:
            content = decompressor.decompress(data[match.start() :], get_max_bytes())
        except (zlib.error, lzma.LZMAError, OSError):
            continue
        span = match.start(), len(data) - len(decompressor.unused_data)
        consumed_end = span[1] if decompressor.eof else consumed_end
        yield layer.child(
            match.lastgroup, content.decode("latin-1"), lambda *_, span=span: span
        )
