import math
import random

import numpy as np
import pyarrow as pa
import pytest

from adstrata.llm import near_dedup
from adstrata.llm.components import connected_components, local_components
from adstrata.llm.minhash import (
    ShingleSets,
    MinHashConfig,
    bayesian_prune_pairs,
    has_matching_band,
)
from adstrata.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    mutate_text,
    use_small_partitions_and_batches,
    generate_words,
    text,
    add_conflicting_columns,
)


def make_pairs_with_similarity(percent, num_pairs):
    """Return 100-shingle texts, each followed by a prefix with ``percent`` of its shingles."""
    return [
        text(seed, num_words)
        for seed in range(num_pairs)
        for num_words in (104, percent + 4)
    ]


def test_posterior_matches_beta_distribution_tail():
    grid = np.linspace(0, 1, 200_001)
    for matches in (20, 26, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        expected = density[grid >= 0.8].sum() / density.sum()
        assert math.isclose(
            MinHashConfig(80).posterior(32)[matches], expected, rel_tol=1e-3
        )


def test_lower_miss_probability_uses_more_bands_and_prunes_less_aggressively():
    loose = MinHashConfig(miss_probability=1e-2)
    strict = MinHashConfig(miss_probability=1e-9)
    assert loose.bands < strict.bands and loose.looks[0][1] > strict.looks[0][1]


@pytest.mark.parametrize(
    ("percent", "least", "most"), [(85, 1.0, 1.0), (55, 0.0, 0.01)]
)
def test_retains_pairs_at_threshold_and_prunes_dissimilar_pairs(percent, least, most):
    config, num_pairs = MinHashConfig(85), 1000
    shingle_sets = ShingleSets(
        pa.array(make_pairs_with_similarity(percent, num_pairs)), 5
    )
    signatures = shingle_sets.signatures(config.hashes)
    left = np.arange(0, 2 * num_pairs, 2)
    right = np.arange(1, 2 * num_pairs, 2)

    match_rates = (signatures[left] == signatures[right]).mean(axis=1)
    binomial_std = math.sqrt(percent * (100 - percent) / config.hashes) / 100
    assert abs(match_rates.mean() - percent / 100) < 0.01
    assert math.isclose(match_rates.std(), binomial_std, rel_tol=0.15)

    is_candidate = has_matching_band(
        signatures[left], signatures[right], config
    ).diagonal()
    retained, _ = bayesian_prune_pairs(
        signatures, left[is_candidate], right[is_candidate], config
    )
    assert least <= len(retained) / num_pairs <= most
    assert set(shingle_sets.intersections(left, right)) == {percent}


def test_sparse_clusters_spanning_many_blocks_match_brute_force(spark):
    rng, texts = random.Random(0), [
        *make_pairs_with_similarity(85, 2),
        text(9, 104),
        text(9, 88),
    ]
    for cluster_seed in (100, 101):
        texts += [
            mutate_text(text(cluster_seed, 150), rng.randrange(1, 6), seed)
            for seed in range(60)
        ]
    texts += [mutate_text(texts[-1 - n], 1, 500 + n) for n in range(20)]
    chain_words = generate_words(102, 400)
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 6)]
    texts += texts[:30]
    rng.shuffle(texts)
    with use_small_partitions_and_batches(spark):
        groups = find_near_duplicate_groups(
            make_documents_df(spark, texts), MinHashConfig(85), 1500
        ).collect()
    assert_rows_equal(groups, brute_force.find_near_duplicates(list(enumerate(texts))))


def test_large_group_with_few_outliers_is_linked_at_linear_cost(spark, monkeypatch):
    base_text = text(1, 200)
    row_counts = []
    original_links = near_dedup._links
    texts = [mutate_text(base_text, 1 if seed % 60 else 6, seed) for seed in range(600)]

    def links_spy(df, config):
        row_counts.append(df.count())
        return original_links(df, config)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), MinHashConfig(85), 4000
    )
    assert_rows_equal(
        groups_df, brute_force.find_near_duplicates(list(enumerate(texts)))
    )
    # Each document is first paired with one candidate. The outliers then occupy at most two blocks,
    # each compared with all 30. Comparing every pair of blocks would shuffle each text 30 times.
    assert row_counts[0] <= 2 * len(texts) and row_counts[1] <= 2 * 2 * len(texts)


def test_drop_near_duplicates_keeps_one_id_per_group_and_all_columns(spark):
    base_text = text(1, 100)
    expected = [
        (1, base_text),
        *[(None, base_text)] * 2,
        (4, None),
        (5, None),
        (6, "a B"),
        (6, "own"),
    ]
    rows = [*expected, (2, mutate_text(base_text, 1, 0)), (3, base_text), (7, "A  b")]
    rows += [(1, base_text), (1, base_text), (3, base_text), (4, None)]
    docs_df = add_conflicting_columns(make_dataframe(spark, DOCUMENTS_SCHEMA, rows))
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        add_conflicting_columns(make_dataframe(spark, DOCUMENTS_SCHEMA, expected)),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(300), 300)
    chain, star = nodes[:200], nodes[200:]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    expected = {node: min(group) for group in (chain, star) for node in group}
    assert dict(enumerate(local_components(300, *np.array(edges).T))) == expected
    edges_df = make_dataframe(
        spark, pa.schema({"node": pa.int64(), "parent": pa.int64()}), edges
    )
    assert_rows_equal(
        connected_components(edges_df), [(n, c) for n, c in expected.items() if n != c]
    )
