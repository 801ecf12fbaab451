"""Train a small neural language model on a corpus, and score documents with it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from adstrata.llm.batches import (
    iter_chunks,
    lists,
    lengths_to_offsets,
    run_sums,
    text_or_empty,
)
from adstrata.llm.frames import materialize
from adstrata.llm.log_bilinear import LogBilinear, ModelShape, TrainingConfig
from adstrata.llm.vocabulary import (
    MAX_COMMON_WORDS,
    COUNTING_CHUNK_BYTES,
    Vocabulary,
    count_vocabulary,
)

# The softmax normaliser is computed once per distinct context in a chunk.
_SCORING_CHUNK_BYTES = 4 << 20

_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, log_rest double, rare array<long>"


@dataclass(frozen=True)
class LanguageModel:
    """A class-based language model: P(word | context) = P(unit | context) * P(word | unit).

    The log-bilinear network gives the first factor, and the corpus counts give the second. This
    keeps the network size independent of the vocabulary while giving each word its own probability.
    """

    vocabulary: Vocabulary
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    shape: ModelShape = ModelShape(),
    config: TrainingConfig = TrainingConfig(),
    common_words: int = MAX_COMMON_WORDS,
) -> LanguageModel:
    """Train a language model on all tokens in the documents.

    N-grams are counted once and hash-partitioned into shards. Each task trains on one shard, and
    the weights are averaged after every round, so the model doesn't depend on how the input is
    partitioned. Null text is treated as empty, and duplicate rows are counted. Empty input yields
    a uniform distribution over units.
    """
    vocabulary = count_vocabulary(docs, shape, common_words)
    frequencies = vocabulary.lexicon.value.unit_frequencies()
    ngram_counts = materialize(
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(partial(_count_ngrams, vocabulary.lexicon), "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    network = LogBilinear.untrained(shape, frequencies, config.seed)
    if n_shards := math.ceil(ngram_counts.count() / config.shard_grams):
        shard_id = pmod(xxhash64("gram"), n_shards).cast("int")
        sharded_ngrams = ngram_counts.withColumn("shard", shard_id).repartitionById(
            n_shards, "shard"
        )
        for round_number in range(config.rounds):
            network = _train_round(
                sharded_ngrams, network, frequencies, config, round_number
            )
    return LanguageModel(vocabulary, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` per document.

    Tokens are the words plus an end-of-text token; ``n_known`` counts those seen in training.
    ``score`` is the model's log10 probability of the text. ``unigram_score`` is the same under a
    unigram model with add-one smoothing and one extra entry for all out-of-vocabulary words.

    Common words are scored map-side; only the hashes of rare words are shuffled, to join with their
    counts. Null or empty text has only the end-of-text token. Every row is scored, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    lexicon = model.vocabulary.lexicon
    partial_scores = materialize(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .mapInArrow(
            partial(_score_common_words, lexicon, model.network.weights),
            _PARTIAL_SCORES_SCHEMA,
        )
        .withColumn("row", monotonically_increasing_id())
    )
    rare_word_scores = (
        partial_scores.select("row", explode("rare").alias("word"))
        .join(model.vocabulary.counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    smoothed_total = lexicon.value.total_tokens + lexicon.value.distinct_tokens + 1
    return partial_scores.join(rare_word_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(smoothed_total)).alias(
            "unigram_score"
        ),
        (log_counts + col("log_rest")).alias("score"),
    )


def _count_ngrams(
    lexicon: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    local_lexicon = lexicon.value
    for chunk in iter_chunks(batches, COUNTING_CHUNK_BYTES):
        ngrams, counts = np.unique_counts(
            local_lexicon.tokens(chunk["text"]).grams(local_lexicon.shape)
        )
        yield pa.record_batch({"gram": ngrams, "count": counts})


def _train_round(
    sharded_ngrams: DataFrame,
    initial_network: LogBilinear,
    frequencies: np.ndarray,
    config: TrainingConfig,
    round_number: int,
) -> LogBilinear:
    shape = initial_network.shape
    weights = initial_network.weights

    def fit_shard(shard: pa.Table) -> pa.Table:
        network = LogBilinear(shape, weights.copy())
        ngrams, counts = (shard[name].to_numpy() for name in ("gram", "count"))
        network.fit(ngrams, counts, frequencies, config, round_number)
        return pa.table({"index": np.arange(len(weights)), "weight": network.weights})

    shard_weights = sharded_ngrams.groupBy("shard").applyInArrow(
        fit_shard, "index long, weight float"
    )
    mean_weights = (
        shard_weights.groupBy("index")
        .agg(avg("weight").alias("weight"))
        .toArrow()
        .sort_by("index")
    )
    return LogBilinear(shape, mean_weights["weight"].to_numpy().astype(np.float32))


def _score_common_words(
    lexicon: Broadcast, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute partial document scores, excluding the terms that need rare-word counts.

    Both scores include log10(count + 1) for each token. ``log_counts`` sums the terms available
    from the broadcast lexicon, and ``log_rest`` sums the model's other terms.
    """
    local_lexicon = lexicon.value
    network = LogBilinear(local_lexicon.shape, weights)
    log_denominators = np.log10(local_lexicon.unit_denominators())
    for chunk in iter_chunks(batches, _SCORING_CHUNK_BYTES):
        tokens = local_lexicon.tokens(chunk["text"])
        sum_per_doc = partial(run_sums, offsets=tokens.offsets)
        unit_log_probs = network.log_probabilities(
            tokens.grams(local_lexicon.shape)
        ) / math.log(10)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": sum_per_doc(tokens.counts > 0),
                "log_counts": sum_per_doc(np.log10(tokens.counts + 1)),
                "log_rest": sum_per_doc(
                    unit_log_probs - log_denominators[tokens.units]
                ),
                "rare": lists(
                    tokens.rare_words, lengths_to_offsets(sum_per_doc(tokens.rare))
                ),
            }
        )
