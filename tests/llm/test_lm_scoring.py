import math
import random

import numpy as np
import pyarrow as pa
import pytest

from adstrata.llm.lm_scoring import score_documents, train_language_model
from adstrata.llm.log_bilinear import LogBilinear, ModelShape, TrainingConfig
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    make_documents_df,
    use_small_partitions_and_batches,
    generate_words,
    make_edge_case_documents_df,
)

MODEL_SHAPE = ModelShape(words=24, endings=7, dimensions=12)
TRAINING_CONFIG = TrainingConfig(shard_grams=200, steps=64)
WORDS = generate_words(0, 40)


def sentence(seed):
    """Generate a sentence from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    word_index = seed % 40
    words = []
    for _ in range(30):
        word_index = (3 * word_index + rng.choice((1, 2))) % 40
        words.append(WORDS[word_index])
    return " ".join(words)


@pytest.fixture(scope="module")
def training_docs(spark):
    return make_documents_df(spark, map(sentence, range(200)))


@pytest.fixture(scope="module")
def model(training_docs):
    return train_language_model(training_docs, MODEL_SHAPE, TRAINING_CONFIG)


def test_model_beats_unigram_baseline_and_penalizes_reversed_text(spark, model):
    held_out_texts = [sentence(seed) for seed in range(1000, 1020)]
    reversed_texts = [
        " ".join(reversed(doc_text.split())) for doc_text in held_out_texts
    ]
    rows = sorted(
        score_documents(
            make_documents_df(spark, held_out_texts + reversed_texts), model
        ).collect()
    )
    for original_row, reversed_row in zip(rows[:20], rows[20:]):
        assert (
            original_row.score
            > original_row.unigram_score + 0.4 * original_row.n_tokens
        )
        assert math.isclose(original_row.unigram_score, reversed_row.unigram_score)
        assert reversed_row.score < original_row.score - 0.4 * original_row.n_tokens


def test_default_model_distinguishes_800_words_with_same_suffix(spark):
    pairs = [f"first{i}ed second{i}ed" for i in range(400)]
    model = train_language_model(make_documents_df(spark, pairs * 5))
    swapped_pairs = [" ".join(reversed(pair.split())) for pair in pairs]
    rows = sorted(
        score_documents(
            make_documents_df(spark, pairs + swapped_pairs), model
        ).collect()
    )
    assert all(
        original.score > swapped.score + 0.1
        for original, swapped in zip(rows[:400], rows[400:])
    )


def test_next_token_probabilities_sum_to_one(model):
    lexicon = model.vocabulary.lexicon.value
    tokens = lexicon.tokens(pa.array([" ".join(WORDS)]))
    oov_units = np.arange(1, 1 + MODEL_SHAPE.endings)
    units = np.r_[tokens.units, oov_units]
    counts = np.r_[tokens.counts, 0 * oov_units]
    for context in (0, 5, MODEL_SHAPE.units**2 - 1):
        unit_probs = np.exp(
            model.network.log_probabilities(context * MODEL_SHAPE.units + units)
        )
        word_probs = unit_probs * (counts + 1) / lexicon.unit_denominators()[units]
        assert math.isclose(word_probs.sum(), 1, rel_tol=1e-5)


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shape = ModelShape(words=3, endings=2, dimensions=3)
    weights = rng.normal(size=len(LogBilinear(shape).weights))
    ngrams = rng.integers(shape.units**3, size=9)
    sample_weights = rng.random(9)
    noise = np.array([0, 4, 4])
    frequencies = rng.dirichlet(np.ones(shape.units))

    def objective(params):
        network, total = LogBilinear(shape, params), 0.0
        for (*context, target), sample_weight in zip(
            shape.split(ngrams, 3), sample_weights
        ):
            scores = network.outputs @ (
                network.inputs[context].ravel() @ network.mixing
            )
            odds = np.exp(scores + network.bias) / (len(noise) * frequencies)
            total += sample_weight * (
                np.log(odds / (1 + odds))[target] - np.log1p(odds)[noise].sum()
            )
        return total

    steps = 1e-6 * np.eye(len(weights))
    expected = [
        (objective(weights + step) - objective(weights - step)) / 2e-6 for step in steps
    ]
    gradient = LogBilinear(shape, weights).nce_gradient(
        ngrams, sample_weights, noise, frequencies
    )
    assert np.allclose(gradient, expected, atol=1e-6)


def test_scores_are_independent_of_partitioning_and_common_word_count(
    spark, training_docs, model
):
    docs_df = make_documents_df(
        spark, [sentence(5), "unheard of", None, f"{WORDS[0].upper()} new"]
    )
    with use_small_partitions_and_batches(spark):
        retrained_model = train_language_model(
            training_docs.repartition(3), MODEL_SHAPE, TRAINING_CONFIG, common_words=0
        )
        scores = sorted(score_documents(docs_df, retrained_model).collect())
    assert np.allclose(
        scores, sorted(score_documents(docs_df, model).collect()), rtol=1e-4
    )


def test_scores_every_row_including_duplicate_and_null_ids(spark, model):
    scored_df = score_documents(
        make_edge_case_documents_df(spark, f"{WORDS[0]} unknown"), model
    )
    expected = [(1, 3, 2), (1, 3, 2), (None, 3, 2), (2, 1, 1)]
    assert_rows_equal(scored_df.select("doc_id", "n_tokens", "n_known"), expected)
    assert score_documents(make_documents_df(spark, []), model).collect() == []


def test_empty_training_set_yields_uniform_distribution(spark):
    untrained_model = train_language_model(make_documents_df(spark, []), MODEL_SHAPE)
    [row] = score_documents(
        make_documents_df(spark, ["two words"]), untrained_model
    ).collect()
    assert row[:4] == (0, 3, 0, 0.0)
    assert math.isclose(row.score, -3 * math.log10(MODEL_SHAPE.units), rel_tol=1e-6)
