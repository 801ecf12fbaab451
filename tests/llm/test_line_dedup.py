import random

import pytest

from adstrata.llm.line_dedup import (
    LineDedupConfig,
    drop_duplicate_lines,
    build_keep_bitmaps,
)
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    use_small_partitions_and_batches,
    text,
    add_conflicting_columns,
)

BOILERPLATE_LINE = "Subscribe to our newsletter today"


@pytest.mark.parametrize("min_documents", [2, 3, 30])
def test_counts_duplicate_lines_across_tasks_and_batches(spark, min_documents):
    rng = random.Random(min_documents)
    lines = (
        [BOILERPLATE_LINE] * 60
        + [text(0, 5)] * 15
        + [text(seed, 5) for seed in range(80)]
    )
    texts = ["\n".join(rng.choices(lines, k=4)) for _ in range(90)]
    with use_small_partitions_and_batches(spark):
        config = LineDedupConfig(min_documents=min_documents)
        actual = drop_duplicate_lines(make_documents_df(spark, texts), config).collect()
    expected = brute_force.remove_shared_lines(list(enumerate(texts)), min_documents)
    assert_rows_equal(
        actual, [(doc_id, "\n".join(kept_lines)) for doc_id, _, kept_lines in expected]
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    long_text = "\n".join(
        ["short"] * 500
        + [BOILERPLATE_LINE] * 300
        + ["short", BOILERPLATE_LINE, "short"]
    )
    bitmaps_df = build_keep_bitmaps(
        make_documents_df(
            spark, [long_text, BOILERPLATE_LINE, BOILERPLATE_LINE, "é" * 19]
        )
    )
    assert_rows_equal(
        bitmaps_df.select("doc", "runs"), [(0, [500, 300, 1, 1]), (1, [0, 1])]
    )


def test_rows_with_same_id_count_as_one_document(spark):
    line_in_two_docs = text(1, 6)
    line_in_three_docs = text(2, 6)
    both_lines = f"{line_in_two_docs}\n{line_in_three_docs}"
    rows = [
        (1, both_lines),
        (1, both_lines),
        (1, f"{line_in_three_docs}\nx"),
        (None, line_in_three_docs),
        (2, both_lines),
        (3, None),
    ]
    docs_df = add_conflicting_columns(make_dataframe(spark, DOCUMENTS_SCHEMA, rows))
    deduped_df = drop_duplicate_lines(docs_df)
    expected = [
        (1, line_in_two_docs),
        (1, line_in_two_docs),
        (1, "x"),
        (None, ""),
        (2, both_lines),
        (3, None),
    ]
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df,
        add_conflicting_columns(make_dataframe(spark, DOCUMENTS_SCHEMA, expected)),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(make_documents_df(spark, [])).collect() == []
