"""Tests that the cached encoder matches the reference tokenizer run on full texts."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adstrata.llm import tokens
from tests.llm import brute_force
from tests.llm.building import EDGE_CASE_TEXTS, text

parametrize_tokenizers = pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json"]
)

EDGE_CASE_FRAGMENTS = [
    *"ab Zé×÷ßÿ.,'s\n\n\t \r1!)\"|İЖΣ中😀\v\x1c\x85  \u3000\u0301",
    "'re",
    "  ",
]


def read_tokenizer_json(name):
    return Path(tokens.resolve_tokenizer_path(name)).read_text(encoding="utf-8")


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@parametrize_tokenizers
def test_piecewise_encoding_matches_reference_tokenizer(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(20_000)
    ]
    texts += filter(None, EDGE_CASE_TEXTS)
    encoder = tokens.PieceEncoder(read_tokenizer_json(name))
    assert encoder.cuts_words
    assert encode_texts(encoder, texts) == [
        brute_force.encode_text(name, doc_text) for doc_text in texts
    ]


@parametrize_tokenizers
def test_cache_collisions_and_overflow_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokens, "_CACHED_BYTES", 3000)
    encoder = tokens.PieceEncoder(read_tokenizer_json(name))
    for seed in (1, 2, 1, 3, 2):
        assert encode_texts(encoder, [text(seed), ""]) == [
            brute_force.encode_text(name, text(seed)),
            [],
        ]


def test_unsupported_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer_json("byte_bpe_50k.json"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = tokens.PieceEncoder(json.dumps(config))
    sample = "word"
    assert not encoder.cuts_words
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = [sample, "One line.\nAnother, longer line"]
    assert encode_texts(encoder, texts) == [
        reference_tokenizer.encode(doc_text).ids for doc_text in texts
    ]
