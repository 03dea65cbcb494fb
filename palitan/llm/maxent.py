"""A hashed maximum-entropy model for next-symbol prediction, with a class-factored softmax.

Symbols form a square grid: the model predicts a symbol's class (its row), then its index within
that class (Goodman, 2001). Each context feature is hashed together with the id of the softmax being
evaluated to select a weight vector (Mikolov et al., 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from palitan.llm.batches import mix64

_TOKENS_PER_STEP = 1024


@dataclass(frozen=True)
class MaxEnt:
    """Architecture and hyperparameters of a model over ``width ** 2`` symbols.

    Each entry in ``templates`` lists the lags of the context symbols for one feature. The defaults
    are a bigram, a trigram and a skip-bigram. Each template has ``2 ** hash_bits`` weight vectors.
    """

    width: int = 32
    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    hash_bits: int = 15
    learning_rate: float = 0.5

    @property
    def n_symbols(self) -> int:
        """The number of distinct symbols."""
        return self.width**2

    def initial_weights(self, symbol_counts: np.ndarray) -> np.ndarray:
        """Return unigram biases followed by zeroed feature weights. Counts must be positive."""
        grid = symbol_counts.reshape(self.width, self.width)
        counts = np.vstack([grid.sum(axis=1), grid])
        feature_weights = np.zeros((len(self.templates) << self.hash_bits, self.width))
        biases = np.log(counts / counts.sum(axis=1, keepdims=True))
        return np.vstack([biases, feature_weights], dtype=np.float32)

    def log_probs(
        self, weights: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's natural log probability given the preceding symbols in its text."""
        results = []
        for feature_rows, targets in self._steps(symbols, offsets):
            probs = _softmax(weights, feature_rows)[np.arange(len(targets)), targets]
            results.append(np.log(probs, dtype=np.float64).reshape(2, -1).sum(axis=0))
        return np.concatenate(results)

    def train(
        self,
        weights: np.ndarray,
        n_uses: np.ndarray,
        symbols: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Run mini-batch SGD in place. ``n_uses`` tracks the example count per weight vector."""
        # Viewing each pair of floats as one complex number halves the cost of the scatter-add.
        pairs = weights.view(np.complex64).reshape(-1)
        half_width = self.width // 2
        for feature_rows, targets in self._steps(symbols, offsets):
            gradients = _softmax(weights, feature_rows)
            gradients[np.arange(len(targets)), targets] -= 1
            for row_ids in feature_rows[1:]:
                prev_uses = n_uses[row_ids]
                np.add.at(n_uses, row_ids, 1)
                uses = n_uses[row_ids]
                # Decay the step size with the vector's example count, overall and in this batch.
                steps = -1 / (
                    np.sqrt(uses + 16) / self.learning_rate + (uses - prev_uses) / 2
                )
                deltas = gradients * steps.astype(np.float32)[:, None]
                indices = (row_ids * half_width)[:, None] + np.arange(half_width)
                np.add.at(
                    pairs, indices.reshape(-1), deltas.view(np.complex64).reshape(-1)
                )

    def _steps(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Yield mini-batches of per-feature weight indices and targets, class predictions first."""
        position = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
        contexts = []
        for template in self.templates:
            context = np.zeros(len(symbols), np.int64)
            for lag in template:
                lagged = np.where(position >= lag, np.roll(symbols, lag) + 1, 0)
                context = context * (self.n_symbols + 1) + lagged
            contexts.append(context * (self.width + 1))

        for start in range(0, len(symbols), _TOKENS_PER_STEP):
            batch = slice(start, start + _TOKENS_PER_STEP)
            classes, index_in_class = np.divmod(symbols[batch], self.width)
            softmax_ids = np.concatenate([np.zeros_like(classes), classes + 1])
            feature_rows = [softmax_ids]
            for template_idx, context in enumerate(contexts):
                hashed = mix64(
                    (np.tile(context[batch], 2) + softmax_ids).view(np.uint64)
                )
                slot = (hashed >> np.uint64(64 - self.hash_bits)).view(np.int64)
                feature_rows.append(
                    self.width + 1 + (template_idx << self.hash_bits) + slot
                )
            yield feature_rows, np.concatenate([classes, index_in_class])


def _softmax(weights: np.ndarray, feature_rows: list[np.ndarray]) -> np.ndarray:
    logits = weights.take(feature_rows[0], axis=0)
    for row_ids in feature_rows[1:]:
        logits += weights.take(row_ids, axis=0)
    # Clip the logits to keep every probability positive and finite in single precision.
    probs = np.exp(logits.clip(-40, 40, out=logits), out=logits)
    probs /= probs @ np.ones((probs.shape[1], 1), np.float32)
    return probs
