"""Brute-force Python reference implementations that compute each query's expected rows."""

from __future__ import annotations

import hashlib
import math
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from adstrata.llm.tokens import resolve_tokenizer_path

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


@cache
def tokenizer(name):
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def encode_text(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def find_secrets(docs):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", re.compile(assignment_regex, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    for doc_id, text in docs:
        matches = sorted(
            (match.start(), rank, match.end(), secret_type)
            for rank, (secret_type, pattern, group, min_length) in enumerate(detectors)
            for match in pattern.finditer(text or "")
            if len(match[group]) >= min_length
        )
        spans = ",".join(
            f"{secret_type}:{start}:{end}" for start, _, end, secret_type in matches
        )
        counts = Counter(rank for _, rank, _, _ in matches)
        yield doc_id, counts[0], counts[1], counts[2], sha256(spans), spans


def classify_urls(pages):
    rules = [
        ("net", "/", "block"),
        ("example.net", "/en/", "allow"),
        ("example.com", "/de/", "block"),
        ("org", "/fr/", "allow"),
    ]
    for page_id, url in pages:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        host, path = lower(host), slash + path
        matching_rules = [
            (domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if (host == domain or host.endswith("." + domain))
            and path.startswith(prefix)
        ]
        rule, verdict = max(
            matching_rules, key=lambda match: len(match[0]), default=(None, "allow")
        )
        yield page_id, host, path, rule, verdict, None


def compute_benchmark_overlap(docs, benchmark_items, ngram_size=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := extract_normalized_words(text):
            for ngram in windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(str(item_id))
    for doc_id, text in docs:
        words = extract_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), len(matched_ids), sha256(
            ",".join(sorted(matched_ids))
        ), bool(matched_positions)


def remove_shared_lines(docs, min_documents=3):
    def normalize(line):
        return lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids)
        )

    for doc_id, text in docs:
        lines = (text or "").split("\n")
        yield doc_id, lines, [line for line in lines if should_keep(line, doc_id)]


def compute_line_dedup_stats(docs):
    for doc_id, lines, deduped_lines in remove_shared_lines(docs):
        yield doc_id, len(lines), len(lines) - len(deduped_lines), sha256(
            "\n".join(deduped_lines)
        )


def build_token_index(docs):
    offset = 0
    for doc_id, text in sorted(docs):
        token_ids = [*encode_text("byte_bpe_50k.json", text), 0]
        yield doc_id, offset, len(token_ids), crc32(token_ids)
        offset += len(token_ids)


def compute_quality_metrics(docs):
    for doc_id, text in docs:
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        ngram_counts = Counter(windows(words, 8))
        repeated_positions = set()
        for start, ngram in enumerate(windows(words, 8)):
            if ngram_counts[ngram] > 1:
                repeated_positions.update(range(start, start + 8))
        yield (
            doc_id,
            len(words),
            sum(map(len, words)),
            sum(character in "#*$%&|<>" for character in text or ""),
            len(lines) - len(set(lines)),
            len(repeated_positions),
            len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
        )


def find_near_duplicates(docs, percent=85):
    shingles = {}
    for doc_id, text in docs:
        words = split_on_whitespace(lower(text))
        shingles[doc_id] = set(windows(words, min(5, len(words)))) if words else set()
    component = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted([component[left_id], component[right_id]])
            component = {
                doc: min_label if label == max_label else label
                for doc, label in component.items()
            }
    return [
        (doc, len(shingles[doc]), component[doc], component[doc] == doc)
        for doc in shingles
    ]


def find_license_phrases(docs):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    for doc_id, text in docs:
        words = extract_normalized_words(text)
        matches = [
            (start, label)
            for phrase, label in phrases.items()
            for start, ngram in enumerate(windows(words, len(phrase.split())))
            if " ".join(ngram) == phrase
        ]
        starts = [start for start, _ in matches]
        first = min(starts, default=None)
        last = max(starts, default=None)
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), first, last, labels


def compute_unigram_scores(docs):
    tokens = {
        doc_id: [*split_on_whitespace(lower(text)), None] for doc_id, text in docs
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens}
    counts = Counter(
        token for doc_id in tokens if not held_out[doc_id] for token in tokens[doc_id]
    )
    total = counts.total()
    for doc_id, doc_tokens in tokens.items():
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        in_vocab_count = sum(token in counts for token in doc_tokens)
        yield doc_id, held_out[doc_id], len(doc_tokens), in_vocab_count, total, score
