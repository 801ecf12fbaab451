"""Check each query against brute force and any SQL equivalent on recorded and edge-case data."""

from collections import defaultdict

from adstrata.llm import queries, queries_sql
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm import brute_force


def assert_columns(df, expected):
    assert ", ".join(
        f"{name} {dtype}" for name, dtype in df.dtypes
    ) == expected.replace(" long", " bigint")


def test_packed_pieces(spark, corpus):
    result = queries.packed_pieces(spark, corpus.folder)
    assert_columns(
        result,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long",
    )
    tokens_by_doc = {
        doc_id: [*brute_force.encode_text("word_bpe_49k.json", t), 1]
        for doc_id, t in corpus.rows()
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        result.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == brute_force.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids)
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    *full_lengths, last_length = sequence_lengths.values()
    assert set(full_lengths) == {2048} and last_length <= 2048


def test_secret_findings(spark, corpus):
    result = queries.secret_findings(spark, corpus.folder)
    assert_columns(
        result,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    )
    assert_rows_equal(result, brute_force.find_secrets(corpus.rows()))


def test_url_verdicts(spark, corpus):
    result = queries.url_verdicts(spark, corpus.folder)
    assert result.columns == [
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "mined_rule",
    ]
    assert_rows_equal(result, brute_force.classify_urls(corpus.rows("pages")))


def test_benchmark_overlap(spark, corpus):
    result = queries.benchmark_overlap(spark, corpus.folder)
    assert_columns(
        result,
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
        "contaminated boolean",
    )
    assert_rows_equal(
        result,
        brute_force.compute_benchmark_overlap(corpus.rows(), corpus.rows("benchmark")),
    )
    assert_matches_sql(result, queries_sql.BENCHMARK_OVERLAP, corpus.folder)


def test_deduplicated_lines(spark, corpus):
    result = queries.deduplicated_lines(spark, corpus.folder)
    assert_columns(
        result, "doc_id long, n_lines long, n_dropped long, kept_sha256 string"
    )
    assert_rows_equal(result, brute_force.compute_line_dedup_stats(corpus.rows()))
    assert_matches_sql(result, queries_sql.DEDUPLICATED_LINES, corpus.folder)


def test_stored_tokens(spark, corpus):
    result = queries.stored_tokens(spark, corpus.folder)
    assert_columns(result, "doc_id long, start long, n_tokens long, ids_crc32 long")
    assert_rows_equal(result, brute_force.build_token_index(corpus.rows()))


def test_quality_verdicts(spark, corpus):
    result = queries.quality_verdicts(spark, corpus.folder)
    assert_columns(
        result,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean",
    )
    rows = result.collect()
    assert_rows_equal(
        [row[:-1] for row in rows], brute_force.compute_quality_metrics(corpus.rows())
    )
    verdicts = {(row.base_failed, row.kept) for row in rows}
    assert verdicts == {(True, False), (False, False), (False, True)}
    assert_matches_sql(result, queries_sql.QUALITY_VERDICTS, corpus.folder)


def test_near_duplicates(spark, corpus):
    result = queries.near_duplicates(spark, corpus.folder)
    assert_columns(
        result, "doc_id long, n_shingles long, component_id long, kept boolean"
    )
    assert_rows_equal(result, brute_force.find_near_duplicates(corpus.rows()))
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_GROUPS, corpus.folder)


def test_license_findings(spark, corpus):
    result = queries.license_findings(spark, corpus.folder)
    assert_columns(
        result,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )
    rows = result.collect()
    assert_rows_equal(
        [row[:-2] for row in rows], brute_force.find_license_phrases(corpus.rows())
    )
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0 < row.score <= 1) if row.labels else row.score == 0
    assert any(row.labels != row.base_labels for row in rows)


def test_language_model_scores(spark, corpus):
    result = queries.language_model_scores(spark, corpus.folder)
    assert_columns(
        result,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    rows = result.collect()
    assert_rows_equal(
        [row[:-1] for row in rows], brute_force.compute_unigram_scores(corpus.rows())
    )
    assert all(-12 * row.n_tokens < row.score < 0 for row in rows)
