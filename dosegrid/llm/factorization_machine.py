"""A second-order factorization machine (Rendle, 2010) for binary classification of bags of hashed terms.

Each term has a linear weight and a short vector of latent factors, and every pair of terms in a bag adds
the dot product of their vectors. This captures interactions between terms that carry no signal on their own.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Bag(NamedTuple):
    """A sparse feature vector of distinct hashed terms and their values."""

    terms: np.ndarray
    values: np.ndarray

    def within(self, vocabulary: np.ndarray) -> "Bag":
        """Map terms to their indices in a sorted vocabulary, dropping out-of-vocabulary terms."""
        indices = np.searchsorted(vocabulary, self.terms)
        in_vocabulary = indices < len(vocabulary)
        in_vocabulary[in_vocabulary] = (
            vocabulary[indices[in_vocabulary]] == self.terms[in_vocabulary]
        )
        return Bag(indices[in_vocabulary], self.values[in_vocabulary])


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    Only the `max_terms` terms most associated with the label are used as features. The objective is the
    summed log loss, plus `weight_penalty` times the L1 norm of the weights, `factor_penalty` times each factor
    vector's L2 norm (group lasso), and `ridge` times half the sum of squared weights and factors. The first two
    penalties shrink uninformative terms to exactly zero, so that long texts do not accumulate noise.
    """

    factors: int = 4
    max_terms: int = 4096
    weight_penalty: float = 0.2
    factor_penalty: float = 2.0
    ridge: float = 0.1
    steps: int = 200
    step_size: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: a bias, plus a weight and factor vector for each of the sorted `terms`. Others are ignored."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, bag: Bag) -> float:
        """Return the predicted probability of label 1 for a bag of terms."""
        indices, values = bag.within(self.terms)
        factors = self.factors[indices] * values[:, None]
        interactions = (
            np.square(factors.sum(axis=0)).sum() - np.square(factors).sum()
        ) / 2
        return float(
            _sigmoid(self.bias + self.weights[indices] @ values + interactions)
        )

    @classmethod
    def fit(
        cls,
        examples: Sequence[Bag],
        labels: np.ndarray,
        sample_weights: np.ndarray,
        config: TrainingConfig,
    ) -> "FactorizationMachine":
        """Fit the model with proximal Adam, weighting each example's loss by `sample_weights`.

        An extra empty example with label 0.5 keeps the bias finite when a class is missing.
        """
        terms = _select_terms_by_chi_squared(examples, labels, config.max_terms)
        design_matrix = _DesignMatrix(
            [
                *(bag.within(terms) for bag in examples),
                Bag(np.zeros(0, int), np.zeros(0)),
            ],
            len(terms),
        )
        labels = np.append(labels, 0.5)
        sample_weights = np.append(sample_weights, 1.0)

        positive_rate = np.average(labels, weights=sample_weights)
        bias = _AdamOptimizer(np.log([[positive_rate / (1 - positive_rate)]]))
        weights = _AdamOptimizer(np.zeros((1, len(terms))))
        factors = _AdamOptimizer(
            np.random.default_rng(config.seed).normal(
                0, 0.01, (config.factors, len(terms))
            )
        )
        # Fit the linear weights alone first, so that interactions only model what the weights cannot explain.
        for trainable_factors in (_AdamOptimizer(np.zeros((0, len(terms)))), factors):
            _run_gradient_descent(
                design_matrix,
                labels,
                sample_weights,
                bias,
                weights,
                trainable_factors,
                config,
            )

        is_nonzero = (weights.values[0] != 0) | factors.values.any(axis=0)
        return cls(
            terms[is_nonzero],
            bias.values.item(),
            weights.values[0, is_nonzero],
            factors.values.T[is_nonzero],
        )


class _DesignMatrix:
    """A sparse example-by-term matrix that multiplies batches of vectors, passed as rows."""

    def __init__(self, bags: Sequence[Bag], n_terms: int) -> None:
        self._n_examples = len(bags)
        self._n_terms = n_terms
        self._rows = np.repeat(np.arange(len(bags)), [len(bag.terms) for bag in bags])
        self._columns, values = map(np.concatenate, zip(*bags))
        self._powers = {1: values, 2: np.square(values)}

    def per_example(self, vectors: np.ndarray, power: int = 1) -> np.ndarray:
        return self._product(
            vectors, self._columns, self._rows, self._n_examples, power
        )

    def per_term(self, vectors: np.ndarray, power: int = 1) -> np.ndarray:
        return self._product(vectors, self._rows, self._columns, self._n_terms, power)

    def _product(
        self,
        vectors: np.ndarray,
        input_indices: np.ndarray,
        output_indices: np.ndarray,
        size: int,
        power: int,
    ) -> np.ndarray:
        sums = [
            np.bincount(
                output_indices, vector[input_indices] * self._powers[power], size
            )
            for vector in vectors
        ]
        return np.array(sums, float).reshape(len(vectors), size)


class _AdamOptimizer:
    """Parameters and their Adam moment estimates. Each step applies group soft-thresholding to every column."""

    _MOMENTUM, _MEMORY = 0.9, 0.95

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self._mean = np.zeros_like(values)
        self._square = np.zeros(values.shape[1])
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float, penalty: float) -> None:
        self._steps += 1
        self._mean += (1 - self._MOMENTUM) * (gradient - self._mean)
        self._square += (1 - self._MEMORY) * (
            np.square(gradient).sum(axis=0) - self._square
        )
        adaptive_rate = learning_rate / (
            np.sqrt(self._square / (1 - self._MEMORY**self._steps)) + 1e-8
        )
        updated = self.values - adaptive_rate * self._mean / (
            1 - self._MOMENTUM**self._steps
        )
        norms = np.sqrt(np.square(updated).sum(axis=0))
        self.values = (
            updated
            * np.maximum(norms - adaptive_rate * penalty, 0)
            / np.maximum(norms, 1e-12)
        )


def _run_gradient_descent(
    design_matrix: _DesignMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    bias: _AdamOptimizer,
    weights: _AdamOptimizer,
    factors: _AdamOptimizer,
    config: TrainingConfig,
) -> None:
    for step in range(config.steps):
        progress = step / config.steps
        learning_rate = config.step_size * min(1, 2 * (1 - progress))
        logits = bias.values + design_matrix.per_example(weights.values)
        if has_interactions := factors.values.any():
            factor_sums = design_matrix.per_example(factors.values)
            sum_of_squares = design_matrix.per_example(
                np.square(factors.values).sum(axis=0)[None], power=2
            )
            logits += (np.square(factor_sums).sum(axis=0) - sum_of_squares) / 2

        errors = sample_weights * (_sigmoid(logits) - labels)
        bias.step(errors.sum(keepdims=True), learning_rate, 0)
        weights.step(
            design_matrix.per_term(errors) + config.ridge * weights.values,
            learning_rate,
            config.weight_penalty,
        )
        if has_interactions:
            factor_gradients = design_matrix.per_term(
                errors * factor_sums
            ) - factors.values * design_matrix.per_term(errors, power=2)
            # Warm up the penalty so that the factors have time to grow; all-zero factors would never recover.
            penalty = config.factor_penalty * min(1, 4 * progress)
            factors.step(
                factor_gradients + config.ridge * factors.values,
                learning_rate / 4,
                penalty,
            )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def _select_terms_by_chi_squared(
    examples: Sequence[Bag], labels: np.ndarray, max_terms: int
) -> np.ndarray:
    """Select the top terms by chi-squared score among those in at least two examples, and return them sorted."""
    if not examples:
        return np.zeros(0, np.uint32)
    example_terms = [bag.terms for bag in examples]
    terms, term_indices, doc_freqs = np.unique(
        np.concatenate(example_terms), return_inverse=True, return_counts=True
    )
    residuals = np.bincount(
        term_indices, np.repeat(labels - labels.mean(), list(map(len, example_terms)))
    )
    scores = np.square(residuals) / (doc_freqs * (len(examples) - doc_freqs + 1))
    order = np.argsort(-scores, kind="stable")
    return np.sort(terms[order[doc_freqs[order] > 1][:max_terms]])
