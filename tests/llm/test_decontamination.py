import numpy as np
import pyarrow as pa
import pytest

from adstrata.llm import tables
from adstrata.llm.decontamination import (
    NgramIndex,
    redact_contamination,
    drop_contaminated,
    find_contamination,
)
from adstrata.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    BENCHMARK_SCHEMA,
    make_documents_df,
    generate_words,
    text,
    make_edge_case_documents_df,
)

BENCHMARK_ITEM_WORDS = generate_words(1, 14)


@pytest.fixture
def benchmark(spark):
    return make_dataframe(
        spark, BENCHMARK_SCHEMA, [(7, " ".join(BENCHMARK_ITEM_WORDS))]
    )


def test_match_requires_full_ngram_within_one_document(spark, benchmark):
    texts = [
        " ".join(words)
        for words in (
            BENCHMARK_ITEM_WORDS[:9],
            BENCHMARK_ITEM_WORDS[9:],
            BENCHMARK_ITEM_WORDS[:10],
            BENCHMARK_ITEM_WORDS[4:],
        )
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts).coalesce(1), benchmark
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_hit"), [(0, 0), (1, 0), (2, 10), (3, 10)]
    )


def test_hash_collisions_are_resolved_by_comparing_words(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "rolling_hashes",
        lambda self, _: np.zeros(len(self.starts), "u8"),
    )
    index = NgramIndex(
        pa.table({"item_id": ["a", "b"], "text": ["one two", "three four"]}), 2
    )
    hits = index.hits(
        TokenizedTexts(pa.array(["two three, four five"]), NON_ALPHANUMERIC)
    )
    assert list(hits) == [(0, 1, 2, {"b"})]


def test_multi_pass_broadcast_matches_single_pass(spark, odd_corpus):
    docs_df, benchmark_df = (
        read(spark, odd_corpus.folder) for read in (tables.documents, tables.benchmark)
    )
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df, pass_bytes=100),
        find_contamination(docs_df, benchmark_df),
    )


def test_redaction_removes_only_contaminated_passages(spark, benchmark):
    leaked_text = ", ".join(BENCHMARK_ITEM_WORDS)
    docs_df = make_documents_df(
        spark, [f"😀 Before: {leaked_text}. Between! {leaked_text}", text(2), None]
    )
    assert_rows_equal(
        redact_contamination(docs_df, benchmark),
        [(0, "😀 Before: \n. Between! \n"), (1, text(2)), (2, None)],
    )


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark, benchmark):
    docs_df = make_edge_case_documents_df(spark, " ".join(BENCHMARK_ITEM_WORDS))
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark), docs_df.filter("doc_id = 2")
    )
    assert drop_contaminated(docs_df, benchmark).columns == docs_df.columns
    hit_counts_df = find_contamination(docs_df, benchmark).select("doc_id", "n_hit")
    assert_rows_equal(hit_counts_df, [(1, 14), (1, 14), (None, 14), (2, 0)])


def test_handles_empty_tables_and_null_item_id(spark, benchmark):
    docs_df = make_documents_df(spark, ["one two three"])
    assert find_contamination(make_documents_df(spark, []), benchmark).collect() == []
    for items, n_hit in [([], 0), ([(None, "Two three")], 2)]:
        result_df = find_contamination(
            docs_df, make_dataframe(spark, BENCHMARK_SCHEMA, items)
        )
        assert_rows_equal(
            result_df.select("n_words", "n_hit", "item_ids"), [(3, n_hit, [])]
        )
