"""Check each pipeline stage against a brute-force reference run on that stage's input."""

import numpy as np

import corpus_pipeline
from adstrata.llm import tables
from adstrata.llm.frames import materialize
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.conftest import Corpus


def test_each_stage_processes_previous_stage_output(spark, recorded_dir):
    results = [tables.documents(spark, recorded_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], recorded_dir)))
    *doc_dfs, pieces_df = results
    assert all(df.dtypes == doc_dfs[0].dtypes for df in doc_dfs)
    assert doc_dfs[-1].filter("n_chars != length(text)").isEmpty()
    raw, filtered, line_deduped, near_deduped, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in doc_dfs
    )

    failed_ids = {
        row[0] for row in brute_force.compute_quality_metrics(raw.items()) if row[-1]
    }
    assert (
        filtered.items() < raw.items()
        and failed_ids
        and not failed_ids & filtered.keys()
    )
    line_results = brute_force.remove_shared_lines(filtered.items())
    assert (
        line_deduped
        == {doc_id: "\n".join(kept_lines) for doc_id, _, kept_lines in line_results}
        != filtered
    )
    groups = brute_force.find_near_duplicates(line_deduped.items(), percent=80)
    assert (
        near_deduped
        == {doc_id: line_deduped[doc_id] for doc_id, *_, is_kept in groups if is_kept}
        != line_deduped
    )
    overlap = brute_force.compute_benchmark_overlap(
        near_deduped.items(), Corpus(recorded_dir).rows("benchmark")
    )
    assert (
        decontaminated
        == {
            doc_id: near_deduped[doc_id]
            for doc_id, *_, is_contaminated in overlap
            if not is_contaminated
        }
        != near_deduped
    )
    assert_rows_equal(
        pieces_df.groupBy("doc_id").sum("length"),
        [
            (doc_id, len(brute_force.encode_text("word_bpe_49k.json", t)) + 1)
            for doc_id, t in decontaminated.items()
        ],
    )


def test_main_packs_edge_case_corpus_into_full_sequences(spark, odd_corpus, tmp_path):
    corpus_pipeline.main([odd_corpus.folder, f"{tmp_path}/sequences"])
    *full_sequences, last = sequences = sorted(
        spark.read.parquet(f"{tmp_path}/sequences").collect()
    )
    assert {(row.n_tokens, len(row.ids)) for row in full_sequences} == {
        (2048, 4 * 2048)
    }
    token_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert token_ids[2048 * len(full_sequences) + last.n_tokens - 1] == 1
    # The pipeline drops ten low-quality texts, two near duplicates and one contaminated text.
    assert (token_ids == 1).sum() == len(odd_corpus.rows()) - 10 - 2 - 1
