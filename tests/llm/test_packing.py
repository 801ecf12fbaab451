import random
from itertools import pairwise, product

import numpy as np
import pytest

from adstrata.llm.hilbert import hilbert_keys
from adstrata.llm.packing import assemble_sequences, pack_documents
from adstrata.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.building import (
    make_documents_df,
    use_small_partitions_and_batches,
    generate_words,
    make_edge_case_documents_df,
)

NAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, resolve_tokenizer_path(NAME), end_id=1)


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_clusters_documents_by_topic_and_preserves_all_tokens(spark, encoder):
    rng, num_topics = random.Random(0), 6
    texts = [
        " ".join(rng.choices(generate_words(n % num_topics, 30), k=80))
        for n in range(240)
    ]
    with use_small_partitions_and_batches(spark):
        pieces_df = pack_documents(make_documents_df(spark, texts), encoder, length=500)
        sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
        sequences = (
            assemble_sequences(pieces_df, length=500).orderBy("sequence_id").collect()
        )

    doc_order = [piece.doc_id for piece in sorted_pieces if piece.start == 0]
    assert sorted(doc_order) == list(range(240))
    assert (
        sum(
            prev_id % num_topics == next_id % num_topics
            for prev_id, next_id in pairwise(doc_order)
        )
        > 0.85 * 240
    )
    expected_tokens = [
        token
        for doc_id in doc_order
        for token in [*brute_force.encode_text(NAME, texts[doc_id]), 1]
    ]
    padding = [0] * (-len(expected_tokens) % 500)
    assert [
        token for sequence in sequences for token in unpack_token_ids(sequence)
    ] == expected_tokens + padding


def test_last_sequence_with_power_of_two_length_is_not_padded(spark, encoder):
    pieces_df = pack_documents(
        make_documents_df(spark, [None] * 14), encoder, length=10
    )
    first, last = (
        assemble_sequences(pieces_df, length=10).orderBy("sequence_id").collect()
    )
    assert (unpack_token_ids(first), unpack_token_ids(last), last.offsets) == (
        [1] * 10,
        [1] * 4,
        [0, 1, 2, 3],
    )


def test_packs_every_row_including_duplicate_and_null_ids(spark, encoder):
    pieces = (
        pack_documents(make_edge_case_documents_df(spark, "one two"), encoder)
        .orderBy("offset")
        .collect()
    )
    assert sorted((str(p.doc_id), p.length) for p in pieces) == [
        ("1", 3),
        ("1", 3),
        ("2", 1),
        ("None", 3),
    ]
    assert all(
        prev.offset + prev.length == curr.offset for prev, curr in pairwise(pieces)
    )


def test_empty_input_returns_no_pieces(spark, encoder):
    assert pack_documents(make_documents_df(spark, []), encoder).collect() == []
