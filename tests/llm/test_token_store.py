from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, when

from adstrata.llm.token_store import (
    StorageLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from adstrata.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.building import (
    make_documents_df,
    use_small_partitions_and_batches,
    text,
    make_edge_case_documents_df,
)

NAME = "byte_bpe_50k.json"
# Repeat words even in the shortest texts so Parquet does not fall back from dictionary encoding.
TEXTS = [f"{text(seed, 1 + seed % 30)}. " * 3 for seed in range(400)]


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, resolve_tokenizer_path(NAME), end_id=0)


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def store(request, spark, encoder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / request.param)
    layout = StorageLayout(request.param, row_group_bytes=4096, page_rows=8)
    with use_small_partitions_and_batches(spark):
        write_tokens(
            make_documents_df(spark, TEXTS).orderBy("text"), encoder, path, layout
        )
    return path


def test_stored_tokens_decode_to_original_texts(spark, store):
    position = 0
    for row, original in zip(
        sorted(read_tokens(spark, store).collect()), TEXTS, strict=True
    ):
        assert (row.start, row.n_tokens, row.ids[-1]) == (position, len(row.ids), 0)
        assert brute_force.tokenizer(NAME).decode(row.ids[:-1]) == original
        position += row.n_tokens


def test_parquet_files_have_expected_order_encodings_and_indexes(store):
    shards = [pq.ParquetFile(file) for file in sorted(Path(store).glob("*.parquet"))]
    doc_ids = [
        doc_id for shard in shards for doc_id in shard.read()["doc_id"].to_pylist()
    ]
    assert len(shards) > 1 and doc_ids == list(range(len(TEXTS)))
    assert shards[0].num_row_groups > 1

    row_group = shards[0].metadata.row_group(0)
    columns = {
        row_group.column(i).path_in_schema: row_group.column(i)
        for i in range(row_group.num_columns)
    }
    expected = (
        "RLE_DICTIONARY" if store.endswith("dictionary") else "DELTA_BINARY_PACKED"
    )
    assert expected in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )


def test_read_tokens_supports_column_pruning_and_predicate_pushdown(
    spark, store, capsys
):
    read_tokens(spark, store).filter("doc_id = 17").drop("ids").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,17)" in plan and "ids:array" not in plan


def test_read_token_range_slices_across_documents(spark, store):
    all_tokens = [
        token
        for doc_text in TEXTS
        for token in [*brute_force.encode_text(NAME, doc_text), 0]
    ]
    for start, stop in [(9_990, 10_700), (len(all_tokens) + 1, len(all_tokens) + 9)]:
        rows = sorted(read_token_range(spark, store, start, stop).collect())
        assert [token for row in rows for token in row.ids] == all_tokens[start:stop]


def test_write_tokens_keeps_rows_with_null_or_duplicate_ids(spark, encoder, tmp_path):
    write_tokens(
        make_edge_case_documents_df(spark, "one two"), encoder, f"{tmp_path}/odd"
    )
    actual_df = read_tokens(spark, f"{tmp_path}/odd").drop("ids")
    assert_rows_equal(actual_df, [(None, 0, 3), (1, 3, 3), (1, 6, 3), (2, 9, 1)])


@pytest.mark.parametrize("wording", ["'one two'", "concat('number ', id)"])
def test_skewed_doc_ids_are_distributed_across_shards(
    spark, encoder, tmp_path, wording
):
    doc_id = when(col("id") % 100 == 0, col("id")).alias("doc_id")
    docs_df = spark.range(400, numPartitions=8).select(
        doc_id, expr(wording).alias("text")
    )
    with use_small_partitions_and_batches(spark):
        write_tokens(docs_df, encoder, f"{tmp_path}/hot")
    shard_sizes = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("hot/*.parquet")
    ]
    assert sum(shard_sizes) == 400 and max(shard_sizes) < 200

    rows = read_tokens(spark, f"{tmp_path}/hot").orderBy("start").collect()
    assert [row.doc_id for row in rows] == [*[None] * 396, 0, 100, 200, 300]
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]


def test_empty_input_writes_empty_table(spark, encoder, tmp_path):
    write_tokens(make_documents_df(spark, []), encoder, f"{tmp_path}/none")
    assert read_tokens(spark, f"{tmp_path}/none").collect() == []
