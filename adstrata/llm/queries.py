"""Queries that run each operator over a full table with its production settings.

Texts, spans and token ids are summarized as counts and checksums, so that two runs or two
implementations can be compared. Every query takes a SparkSession and a data directory.
"""

from __future__ import annotations

import zlib
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from adstrata.llm import quality, tables
from adstrata.llm.batches import lengths_to_offsets, text_or_empty
from adstrata.llm.decontamination import find_contamination
from adstrata.llm.license_scan import scan_licenses
from adstrata.llm.license_templates import PHRASES
from adstrata.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from adstrata.llm.lm_scoring import score_documents, train_language_model
from adstrata.llm.minhash import MinHashConfig
from adstrata.llm.near_dedup import find_near_duplicate_groups
from adstrata.llm.packing import pack_documents
from adstrata.llm.secret_scan import scan_secrets
from adstrata.llm.token_store import read_tokens, write_tokens
from adstrata.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from adstrata.llm.url_filter import ALLOW, BLOCK, ListedRule, classify_urls, mine_rules
from adstrata.sources import files
from adstrata.sources.scratch import create_scratch_folder

LISTED_URLS = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token sequences."""
    return build_packing_manifest(tables.documents(spark, data_dir))


def packing_encoder(spark: SparkSession) -> DocumentEncoder:
    return DocumentEncoder(spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the documents and return one row per piece, with a checksum of its token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs, packing_encoder(docs.sparkSession), 2048).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of its plaintext secrets."""
    plaintext_secrets = F.filter("secrets", lambda secret: secret["encoding"] == "")

    def count_secrets(kind: str) -> Column:
        return size(
            F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind)
        ).cast("long")

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(tables.documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_secrets(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the listed rules, falling back to rules mined from labels."""
    mined_rules = mine_rules(tables.read_labelled_urls(spark, data_dir))
    classified_df = classify_urls(
        tables.read_pages(spark, data_dir), LISTED_URLS, mined_rules
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: matched words and items."""
    docs = tables.documents(spark, data_dir)
    items = tables.benchmark(spark, data_dir)
    return find_contamination(docs, items, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of the remaining text."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then read back their offsets, lengths and checksums."""
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    path = files.child(create_scratch_folder(spark), "tokens")
    write_tokens(tables.documents(spark, data_dir), encoder, path)
    return read_tokens(spark, path).mapInArrow(
        partial(map, _with_checksums),
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def _with_checksums(rows: pa.RecordBatch) -> pa.RecordBatch:
    ids = rows["ids"].flatten().to_numpy().astype("<i4", copy=False)
    bounds = pairwise(lengths_to_offsets(rows["ids"].value_lengths().to_numpy()))
    checksums = pa.array(
        [zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64()
    )
    return rows.drop_columns("ids").append_column("ids_crc32", checksums)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics and whether it passes all quality rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rejection = quality.first_rejection(
        [quality.TOO_SHORT, quality.REPETITIVE], metric_cols
    )
    evaluated_df = quality.evaluate_quality(
        tables.documents(spark, data_dir), report=metric_cols
    )
    return evaluated_df.select(
        "doc_id", *metric_cols, base_rejection.isNotNull().alias("base_failed"), "kept"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over five-word shingles."""
    return find_near_duplicate_groups(
        tables.documents(spark, data_dir), MinHashConfig(percent=85)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic license phrase positions, matched labels and highest score."""
    phrase_matches = F.filter("matches", lambda match: match["template"] < len(PHRASES))

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on six sevenths of them."""
    docs = tables.documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.lexicon.value.total_tokens)
        .cast("long")
        .alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )
