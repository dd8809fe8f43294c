"""A factorization machine (Rendle, 2010) for binary classification over sets of feature indices."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, sqrt

import numpy as np

from wattledger.llm.arrays import RaggedArray, sigmoid

_FEATURES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class FitConfig:
    """Training hyperparameters for a factorization machine. A rank of 0 gives a linear model.

    Rows are split into mini-batches of about ``batch_rows``, which the ``steps`` cycle through. More
    batches mean noisier gradients, so the learning rate is divided by the square root of the batch count.
    Penalties are relative to the summed log loss: L1 on the weights, and group lasso on each feature's
    factors. The latter scales with the square root of the feature's frequency, as spurious correlations do.
    """

    rank: int = 4
    steps: int = 150
    batch_rows: int = 4000
    learning_rate: float = 0.3
    weight_penalty: float = 0.5
    factor_penalty: float = 0.2
    seed: int = 0

    def batches(self, num_rows: int) -> int:
        """Return the number of mini-batches, capped at ``steps`` so every row is used at least once."""
        return min(ceil(num_rows / self.batch_rows), self.steps) or 1


@dataclass(frozen=True)
class FactorizationMachine:
    """Models the logit as the sum of a bias, the feature weights and the pairwise dot products of factors.

    The number of pairs is quadratic in a row's feature count, so the interaction term is divided by the
    square root of the feature count.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def chances(self, rows: RaggedArray) -> np.ndarray:
        """Predict the probability of label 1 for each row of distinct features."""
        return self._forward(rows, (self.factors**2).sum(axis=0))[0]

    def gradients(self, rows: RaggedArray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the summed log loss with respect to the bias, weights and factors."""
        grad_bias, grad_weights, grad_sums = map(
            np.zeros_like, (self.bias, self.weights, self.factors)
        )
        squared_norms = (self.factors**2).sum(axis=0)
        grad_squares = np.zeros_like(self.weights)
        for chunk, chunk_labels in _iter_chunks(rows, labels):
            probs, sums = self._forward(chunk, squared_norms)
            errors = probs - chunk_labels
            grad_bias += errors.sum()
            np.add.at(grad_weights, chunk.values, np.repeat(errors, chunk.sizes))
            active_idx = np.flatnonzero(sums.any(axis=0))
            active_rows = chunk.take(active_idx)
            scaled_errors = errors * _interaction_scale(chunk)
            for grad, row_sum in zip([grad_squares, *grad_sums], [1, *sums[1:]]):
                np.add.at(
                    grad,
                    active_rows.values,
                    np.repeat((scaled_errors * row_sum)[active_idx], active_rows.sizes),
                )
        return [grad_bias, grad_weights, grad_sums - grad_squares * self.factors]

    def _forward(
        self, rows: RaggedArray, squared_norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and the per-row sums: first of the squared norms, then of each factor.

        Pairwise interactions are computed in linear time as (square of the sum - sum of the squares) / 2.
        """
        active = rows.where((squared_norms > 0).take(rows.values))
        sums = np.array(
            [
                active.holding(values.take(active.values)).sums()
                for values in (squared_norms, *self.factors)
            ]
        )
        interactions = ((sums[1:] ** 2).sum(axis=0) - sums[0]) / 2
        logits = (
            self.bias
            + rows.holding(self.weights.take(rows.values)).sums()
            + interactions * _interaction_scale(rows)
        )
        return sigmoid(logits), sums


# Takes a model and a batch index, and returns the gradients summed over that batch.
GradientFn = Callable[[FactorizationMachine, int], list[np.ndarray]]


def fit_factorization_machine(
    gradient_fn: GradientFn,
    num_rows: int,
    num_positives: int,
    frequencies: np.ndarray,
    config: FitConfig,
) -> FactorizationMachine:
    """Minimise the regularised log loss with proximal Adam. ``num_positives`` of the rows have label 1.

    Every feature starts with random factors, even if it is not predictive on its own. Interactions can
    only be learned from nonzero factors, so the factor penalty ramps up after the first fifth of the steps.
    It then zeroes the factors of all features that have no useful interaction.
    """
    bias = np.log([(num_positives + 0.01) / (num_rows - num_positives + 1)])
    factors = np.random.default_rng(config.seed).normal(
        0, 0.05, (config.rank, len(frequencies))
    )
    model = FactorizationMachine(bias, np.zeros(len(frequencies)), factors)
    num_batches = config.batches(num_rows)
    optimizers = [
        _ProximalAdam(params) for params in (model.bias, model.weights, model.factors)
    ]
    for step in range(config.steps):
        progress = step / config.steps
        learning_rate = (
            config.learning_rate
            / sqrt(num_batches)
            * min(1, (step + 1) / 10, 2 * (1 - progress))
        )
        factor_penalties = (
            config.factor_penalty
            * np.clip(5 * progress - 1, 0, 1)
            * np.sqrt(frequencies)
        )
        gradients = gradient_fn(model, step % num_batches)
        for optimizer, gradient, penalty in zip(
            optimizers, gradients, (0, config.weight_penalty, factor_penalties)
        ):
            optimizer.step(gradient * num_batches, learning_rate, penalty)
    return model


class _ProximalAdam:
    """Updates parameters in place. Each column shares a step size and is soft-thresholded as a group."""

    def __init__(self, params: np.ndarray) -> None:
        self._values = np.atleast_2d(params)
        self._steps = 0
        self._mean, self._square = np.zeros_like(self._values), np.zeros(
            self._values.shape[1]
        )

    def step(
        self, gradient: np.ndarray, learning_rate: float, penalty: np.ndarray | float
    ) -> None:
        self._steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.1 * (
            (np.atleast_2d(gradient) ** 2).sum(axis=0) - self._square
        )
        step_size = learning_rate / (np.sqrt(self._square / (1 - 0.9**self._steps)) + 1)
        self._values -= step_size / (1 - 0.8**self._steps) * self._mean
        norms = np.linalg.norm(self._values, axis=0)
        self._values *= np.maximum(norms - step_size * penalty, 0) / np.where(
            norms, norms, 1
        )


def _interaction_scale(rows: RaggedArray) -> np.ndarray:
    return np.maximum(rows.sizes, 1) ** -0.5


def _iter_chunks(
    rows: RaggedArray, labels: np.ndarray
) -> Iterator[tuple[RaggedArray, np.ndarray]]:
    """Yield rows and their labels in chunks small enough for the intermediate arrays to fit in the CPU cache."""
    starts = np.flatnonzero(
        np.diff(rows.offsets[:-1] // _FEATURES_PER_CHUNK, prepend=-1)
    )
    for start, end in pairwise([*starts.tolist(), len(rows)]):
        offsets = rows.offsets[start : end + 1]
        yield RaggedArray(
            rows.values[offsets[0] : offsets[-1]].astype(np.intp), offsets - offsets[0]
        ), labels[start:end]
