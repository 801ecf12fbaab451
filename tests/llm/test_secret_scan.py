"""Tests for secret scanning and redaction. All credentials are fake."""

import base64
import bz2
import gzip
import lzma
import zlib
from itertools import product
from urllib.parse import quote

import pytest

from adstrata.llm import decoding
from adstrata.llm.secret_scan import OPAQUE, redact_secrets, scan_secrets
from tests.comparing import assert_rows_equal
from tests.llm.building import make_documents_df, text, make_edge_case_documents_df

SECRET = "password=hunter22"
ACCESS_KEY = "AKIA" + "Q7" * 8


def encode_base64(data):
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda plain: "".join(f"%{byte:02X}" for byte in plain.encode()),
    "unicode": lambda plain: "".join(f"\\u{ord(character):04x}" for character in plain),
    "base64": lambda plain: encode_base64(plain.encode()),
    "base64>gzip": lambda plain: encode_base64(gzip.compress(plain.encode(), mtime=0)),
    "base64>zlib": lambda plain: encode_base64(zlib.compress(plain.encode())),
    "base64>bzip2": lambda plain: encode_base64(bz2.compress(plain.encode())),
}


def collect_secrets(spark, texts, **options):
    rows = (
        scan_secrets(make_documents_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(secret) for secret in row.secrets] for row in rows]


def test_detects_secret_under_up_to_three_nested_encodings(spark):
    paths = [path for depth in (1, 2, 3) for path in product(ENCODERS, repeat=depth)]
    texts, expected = [], []
    for path in paths:
        encoded = SECRET
        for layer in reversed(path):
            encoded = ENCODERS[layer](encoded)
        texts.append(f"é😀 {encoded} and more")
        expected.append([("assign", 3, 3 + len(encoded), ">".join(path))])
    assert collect_secrets(spark, texts) == expected


def test_span_covers_only_the_encoded_secret(spark):
    payload = f"{text(1, 20)} {ACCESS_KEY} {text(2, 20)}".replace("é", "e").encode()
    texts = [
        "a%20b%20" + quote(SECRET) + "%20c",
        "see pass\u200bword&#61;\uff48unter22 here",
        "https://example.com/p/"
        + base64.urlsafe_b64encode(payload).decode().rstrip("="),
        base64.encodebytes(payload).decode(),
    ]
    span_texts = [
        doc_text[start:end]
        for doc_text, [(_, start, end, _)] in zip(texts, collect_secrets(spark, texts))
    ]
    assert span_texts[:2] == [quote(SECRET), "pass\u200bword&#61;\uff48unter22"]
    for span_text in span_texts[2:]:
        assert (
            ACCESS_KEY.encode() in base64.b64decode(span_text) and len(span_text) <= 33
        )


@pytest.mark.parametrize("encode", [base64.b64encode, base64.urlsafe_b64encode])
@pytest.mark.parametrize("kind, key", [("access", ACCESS_KEY), ("hex", "ab12" * 16)])
def test_detects_full_key_in_line_wrapped_base64(spark, encode, kind, key):
    texts, expected = [], []
    for width, line_break, offset in product(
        (3, 15, 30, 60, 76), ("\n", " \r\n\t", "\n  "), range(60)
    ):
        encoded = encode(f"{'?' * offset}{key}{'?' * 70}".encode()).decode()
        lines = [
            encoded[start : start + width] for start in range(0, len(encoded), width)
        ]
        texts.append(line_break.join(["data: |", *lines, "next: value"]))
        expected.append(
            [
                (
                    kind,
                    encoded[offset // 3 * 4 : (offset + len(key) + 2) // 3 * 4],
                    "base64",
                )
            ]
        )
    assert expected == [
        [
            (kind, "".join(doc_text[start:end].split()), path)
            for kind, start, end, path in secrets
        ]
        for doc_text, secrets in zip(texts, collect_secrets(spark, texts))
    ]


def test_redacts_base64_secrets_on_consecutive_lines(spark):
    lines = "\n".join([encode_base64(b"password: hunter22")] * 2)
    [row] = redact_secrets(scan_secrets(make_documents_df(spark, [lines]))).collect()
    assert set(row.text.split()) == {"[SECRET]"}


def test_reports_secret_once_per_span(spark):
    encoded = encode_base64(lzma.compress(f"{SECRET} ".encode() * 3))
    [secrets] = collect_secrets(spark, [f"100%25 {SECRET} {encoded} {encoded}"])
    assert secrets[0] == ("assign", 7, 24, "")
    assert [start for _, start, _, path in secrets if path == "base64>xz"] == [
        25,
        26 + len(encoded),
    ]


def test_benign_and_malformed_encodings_produce_no_findings(spark):
    corrupt_gzip = encode_base64(b"\x1f\x8b\x08 this is no gzip stream")
    texts = [
        quote(text(1)),
        encode_base64(text(2).encode()),
        corrupt_gzip,
        "%zz \\u12 &#99999999; \\ud800",
    ]
    assert collect_secrets(spark, texts) == [[]] * 4


def test_decompression_bomb_over_budget_is_reported_as_opaque(spark):
    bomb = encode_base64(gzip.compress(b" " * 200_000 + SECRET.encode()))
    assert collect_secrets(spark, [bomb], budget=50_000) == [
        [(OPAQUE, 0, len(bomb), "base64>gzip")]
    ]
    assert collect_secrets(spark, [bomb]) == [[("assign", 0, len(bomb), "base64>gzip")]]


@pytest.mark.parametrize("period", [1, 2])
def test_decode_layers_terminates_on_cycle(monkeypatch, period):
    def next_in_cycle(layer, _):
        next_text = str((int(layer.text) + 1) % period)
        yield layer.child("cycle", next_text, lambda start, end: (start, end))

    monkeypatch.setattr(decoding, "_children", next_in_cycle)
    assert len(list(decoding.decode_layers("0", budget=1000))) == period + 1


def test_redaction_replaces_all_secrets(spark):
    texts = [f"a token={'ab12' * 8} b {ENCODERS['url'](ACCESS_KEY)} c", None, "clean"]
    redacted_df = redact_secrets(scan_secrets(make_documents_df(spark, texts)))
    assert_rows_equal(
        redacted_df, [(0, "a [SECRET] b [SECRET] c"), (1, None), (2, "clean")]
    )


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    docs_df = spark.sql(
        f"SELECT 1 AS doc_id, concat(string(x'FF'), ' {SECRET}') AS text"
    )
    assert_rows_equal(
        redact_secrets(scan_secrets(docs_df)),
        [(1, "\N{REPLACEMENT CHARACTER} [SECRET]")],
    )


def test_scan_preserves_all_rows_and_columns(spark):
    docs_df = make_edge_case_documents_df(spark, SECRET)
    scanned_df = scan_secrets(docs_df)
    assert scanned_df.columns == docs_df.columns
    assert_rows_equal(
        scanned_df.selectExpr("doc_id", "size(secrets)"),
        [(1, 1), (1, 1), (None, 1), (2, 0)],
    )
    assert collect_secrets(spark, []) == []
