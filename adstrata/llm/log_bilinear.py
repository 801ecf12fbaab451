"""A log-bilinear language model, trained by noise-contrastive estimation (NCE).

See Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models"
(2012). The model operates on integer unit ids; ``vocabulary`` maps words to units.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Sized so that a block of scores stays in the CPU cache during normalisation.
_SCORES_PER_PRODUCT = 1 << 17
_MIN_MINIBATCH_SIZE = 128


@dataclass(frozen=True)
class ModelShape:
    """Vocabulary, context and embedding sizes of the model.

    The ``words`` most frequent words each get their own unit; the rest share one unit per suffix.
    Each unit is predicted from the previous ``context`` units, using embeddings of size
    ``dimensions``.
    """

    words: int = 896
    endings: int = 127
    context: int = 2
    dimensions: int = 16

    def __post_init__(self) -> None:
        if self.units ** (self.context + 1) >= 1 << 63:
            raise ValueError("a context with its next unit must fit in 63 bits")

    @property
    def units(self) -> int:
        """The number of units, including the boundary unit that marks the start and end of text."""
        return 1 + self.endings + self.words

    def split(self, codes: np.ndarray, length: int) -> np.ndarray:
        """Decode n-grams encoded as base-``units`` integers into unit ids, most recent last."""
        return (
            codes[:, None] // self.units ** np.arange(length - 1, -1, -1) % self.units
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Each of the ``rounds`` runs one epoch of ``steps`` minibatches on every shard of about
    ``shard_grams`` distinct n-grams, then averages the weights across shards. Each minibatch uses
    ``noise`` noise samples, drawn by unit frequency.
    """

    rounds: int = 3
    shard_grams: int = 1_000_000
    steps: int = 256
    noise: int = 32
    learning_rate: float = 0.1
    seed: int = 0


class LogBilinear:
    """A log-bilinear model that predicts the next unit from its context.

    A unit's score is its bias plus the dot product of its output embedding and the embedding
    predicted from the context. All parameters are views of the flat array ``weights``.
    """

    def __init__(self, shape: ModelShape, weights: np.ndarray | None = None):
        n_units, dim = shape.units, shape.dimensions
        end_offsets = np.cumsum(
            [n_units * dim, n_units * dim, shape.context * dim * dim, n_units]
        )
        self.shape = shape
        self.weights = (
            np.zeros(end_offsets[-1], np.float32) if weights is None else weights
        )
        inputs, outputs, mixing, self.bias = np.split(self.weights, end_offsets[:-1])
        self.inputs = inputs.reshape(-1, dim)
        self.outputs = outputs.reshape(-1, dim)
        self.mixing = mixing.reshape(-1, dim)

    @classmethod
    def untrained(
        cls, shape: ModelShape, frequencies: np.ndarray, seed: int
    ) -> LogBilinear:
        """Initialise a model that predicts the unigram distribution for every context."""
        model = cls(shape)
        rng = np.random.default_rng(seed)
        model.inputs[:] = rng.normal(0, 0.1, model.inputs.shape)
        model.mixing[:] = rng.normal(0, shape.dimensions**-0.5, model.mixing.shape)
        model.bias[:] = np.log(frequencies)
        return model

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log of P(last unit | earlier units) for each encoded n-gram.

        Each distinct context gets a full softmax over all units, so the probabilities sum to one.
        """
        contexts, context_indices = np.unique(
            ngrams // self.shape.units, return_inverse=True
        )
        predicted = (
            self._embedded(self.shape.split(contexts, self.shape.context)) @ self.mixing
        )
        log_normalisers = np.empty(len(contexts), np.float32)
        # Append a column of ones to include the bias in the matrix product.
        augmented = np.column_stack(
            [predicted, np.ones(len(contexts), predicted.dtype)]
        )
        output_weights = np.ascontiguousarray(np.vstack([self.outputs.T, self.bias]))
        block_size = max(1, _SCORES_PER_PRODUCT // self.shape.units)
        for start in range(0, len(contexts), block_size):
            block = slice(start, start + block_size)
            scores = augmented[block] @ output_weights
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            log_normalisers[block] = max_scores + np.log(
                np.exp(scores, out=scores).sum(axis=1)
            )
        target_scores = self._scores(
            predicted.take(context_indices, 0), ngrams % self.shape.units
        )
        return (target_scores - log_normalisers[context_indices]).astype(np.float64)

    def fit(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        frequencies: np.ndarray,
        config: TrainingConfig,
        round_number: int,
    ) -> None:
        """Run one AdaGrad epoch over the n-gram counts, decaying the learning rate by round.

        Frequent n-grams are split across minibatches so that they don't dominate any one of them.
        In a small shard all n-grams are split, to keep minibatches large enough for a useful
        gradient estimate.
        """
        rng = np.random.default_rng([config.seed, round_number, ngrams.min()])
        count_per_sample = counts.sum() / max(
            len(counts), config.steps * _MIN_MINIBATCH_SIZE
        )
        sort_order = np.argsort(ngrams)
        repeats = np.ceil(counts / count_per_sample).astype(np.int64)
        shuffled_indices = rng.permutation(np.repeat(sort_order, repeats[sort_order]))
        sample_weights = counts / repeats * config.steps / counts.sum()
        learning_rate = config.learning_rate / (1 + round_number) ** 1.5
        squared_grad_sum = np.full_like(self.weights, 1e-6)
        for batch in np.array_split(shuffled_indices, config.steps):
            noise = rng.choice(self.shape.units, config.noise, p=frequencies)
            gradient = self.nce_gradient(
                ngrams[batch], sample_weights[batch], noise, frequencies
            )
            squared_grad_sum += gradient**2
            self.weights += learning_rate * gradient / np.sqrt(squared_grad_sum)

    def nce_gradient(
        self,
        ngrams: np.ndarray,
        sample_weights: np.ndarray,
        noise: np.ndarray,
        frequencies: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the weighted NCE log-likelihood (true targets versus noise)."""
        units = self.shape.split(ngrams, self.shape.context + 1)
        context, target = units[:, :-1], units[:, -1]
        sample_weights = sample_weights.astype(self.weights.dtype)
        log_expected_noise = np.log(len(noise) * frequencies).astype(self.weights.dtype)

        embeddings = self._embedded(context)
        predicted = embeddings @ self.mixing
        noise_scores = predicted @ self.outputs[noise].T + self.bias[noise]
        target_grad = sample_weights * _sigmoid(
            log_expected_noise[target] - self._scores(predicted, target)
        )
        noise_grad = -sample_weights[:, None] * _sigmoid(
            noise_scores - log_expected_noise[noise]
        )
        predicted_grad = (
            target_grad[:, None] * self.outputs[target]
            + noise_grad @ self.outputs[noise]
        )

        gradient = LogBilinear(self.shape, np.zeros_like(self.weights))
        gradient.mixing[:] = embeddings.T @ predicted_grad
        _scatter_add(gradient.inputs, context.ravel(), predicted_grad @ self.mixing.T)
        _scatter_add(gradient.outputs, target, target_grad[:, None] * predicted)
        _scatter_add(gradient.outputs, noise, noise_grad.T @ predicted)
        np.add.at(gradient.bias, target, target_grad)
        np.add.at(gradient.bias, noise, noise_grad.sum(axis=0))
        return gradient.weights

    def _embedded(self, context: np.ndarray) -> np.ndarray:
        return self.inputs.take(context, 0).reshape(len(context), len(self.mixing))

    def _scores(self, predicted: np.ndarray, units: np.ndarray) -> np.ndarray:
        return (
            np.einsum("ij,ij->i", predicted, self.outputs.take(units, 0))
            + self.bias[units]
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``matrix[rows] += values`` in place, accumulating over duplicate row indices."""
    flat_indices = rows[:, None] * matrix.shape[1] + np.arange(matrix.shape[1])
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), values.ravel())
