"""Distributed training of a recurrent forecaster with one LSTM layer and a linear output layer.

In each epoch, every task runs Adam over its own shard of the training pairs, starting from the
shared weights, and the results are averaged (iterative parameter mixing: McDonald, Hall and Mann,
2010). The training data is never collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.session import materialize

_PREDICTION_BATCH_SIZE = 128
_ADAM_DECAYS, _ADAM_EPSILON = (0.9, 0.999), 1e-7


@dataclass(frozen=True)
class LstmTrainingOptions:
    """Hyperparameters. Training stops early after ``patience`` epochs without a lower validation loss.

    More ``shards`` increase parallelism, but each shard takes fewer optimizer steps per epoch.
    """

    units: int = 64
    batch_size: int = 128
    max_epochs: int = 20
    patience: int = 3
    learning_rate: float = 0.001
    shards: int = 8
    seed: int = 42


class EpochLoss(NamedTuple):
    """Training and validation mean squared error for one epoch, in scaled units."""

    epoch: int
    train_loss: float
    validation_loss: float


def train(
    pairs: DataFrame,
    num_training_pairs: int,
    options: LstmTrainingOptions = LstmTrainingOptions(),
) -> tuple[np.ndarray, list[EpochLoss]]:
    """Train the network and return the weights with the lowest validation loss, plus the loss history."""
    shards = materialize(
        pairs.repartition(options.shards, "target_minute")
        .sortWithinPartitions(F.xxhash64("target_minute"))
        .select(
            F.col("inputs").cast("array<float>"),
            F.col("target").cast("float"),
            "split_name",
        )
    )
    is_training = F.col("split_name") == "train"
    weights = initialize_weights(options.units, np.random.default_rng(options.seed))
    state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
    steps_per_epoch = ceil(num_training_pairs / options.shards / options.batch_size)
    history, best = [], None
    for epoch in range(1, options.max_epochs + 1):
        steps_done = (epoch - 1) * steps_per_epoch
        state, loss = _train_epoch(
            shards.where(is_training), state, steps_done, options
        )
        history.append(
            EpochLoss(epoch, loss, _mean_loss(shards.where(~is_training), state[0]))
        )
        if best is None or history[-1].validation_loss < best.validation_loss:
            best, weights = history[-1], state[0]
        elif epoch - best.epoch >= options.patience:
            break
    return weights, history


def pair_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Convert a batch of training pairs to an input matrix and a target vector."""
    return (
        batch["inputs"].flatten().to_numpy().reshape(len(batch), -1),
        batch["target"].to_numpy(),
    )


def initialize_weights(units: int, rng: np.random.Generator) -> np.ndarray:
    """Return orthogonal recurrent weights, Glorot-uniform input and output weights, and a forget gate bias of 1."""
    weights = np.zeros(4 * units * (units + 2) + units + 1, np.float32)
    cell, head = _unpack_weights(weights)
    cell[:, :units] = np.linalg.qr(rng.normal(size=(4 * units, units)))[0]
    cell[:, units] = rng.uniform(-1, 1, 4 * units) * np.sqrt(6 / (1 + 4 * units))
    cell[units : 2 * units, -1] = 1
    head[:-1] = rng.uniform(-1, 1, units) * np.sqrt(6 / (units + 1))
    return weights


class LstmNetwork:
    """Forward and backward passes over a flat weight vector, which may be updated in place.

    Activation buffers for all time steps are reused between calls, because reallocating them for every
    batch costs as much as the computation itself.
    """

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        self.cell, self.head = _unpack_weights(weights)
        self.units = len(self.head) - 1
        self.batch_shape = None

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the next value for each row of ``inputs``."""
        batches = np.split(
            inputs, range(_PREDICTION_BATCH_SIZE, len(inputs), _PREDICTION_BATCH_SIZE)
        )
        return np.concatenate([self._forward(batch) for batch in batches])

    def loss_and_gradient(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute a batch's mean squared error and its gradient using backpropagation through time."""
        errors = self._forward(inputs) - targets
        gradient = np.zeros_like(self.weights)
        d_cell, d_head = _unpack_weights(gradient)
        d_output = 2 * errors / len(errors)
        d_head[:-1], d_head[-1] = (
            self.joined[-1, : self.units] @ d_output,
            d_output.sum(),
        )
        d_hidden = np.outer(self.head[:-1], d_output)
        d_memory = 0
        d_gates = np.empty_like(self.gates[0])
        d_stacked = d_gates.reshape(4 * self.units, -1)
        recurrent_weights = self.cell[:, : self.units].T.copy()
        for step in reversed(range(len(self.gates))):
            (input_gate, forget_gate, output_gate, candidate), tanh_memory = (
                self.gates[step],
                self.squashed[step],
            )
            d_memory = d_memory + d_hidden * output_gate * (
                1 - tanh_memory * tanh_memory
            )
            d_gates[0] = d_memory * candidate * input_gate * (1 - input_gate)
            d_gates[1] = d_memory * self.memory[step] * forget_gate * (1 - forget_gate)
            d_gates[2] = d_hidden * tanh_memory * output_gate * (1 - output_gate)
            d_gates[3] = d_memory * input_gate * (1 - candidate * candidate)
            d_cell += d_stacked @ self.joined[step].T
            d_hidden = recurrent_weights @ d_stacked
            d_memory = d_memory * forget_gate
        return float(np.mean(errors * errors)), gradient

    def _forward(self, inputs: np.ndarray) -> np.ndarray:
        if inputs.shape != self.batch_shape:
            self._allocate(*inputs.shape)
        self.joined[:-1, self.units] = inputs.T
        for step, gates in enumerate(self.gates):
            np.matmul(
                self.cell,
                self.joined[step],
                out=gates.reshape(4 * self.units, len(inputs)),
            )
            # The first three gates use a sigmoid, computed as (1 + tanh(x / 2)) / 2.
            gates[:3] *= 0.5
            np.tanh(gates, out=gates)
            gates[:3] += 1
            gates[:3] *= 0.5
            input_gate, forget_gate, output_gate, candidate = gates
            self.memory[step + 1] = (
                forget_gate * self.memory[step] + input_gate * candidate
            )
            np.tanh(self.memory[step + 1], out=self.squashed[step])
            np.multiply(
                output_gate,
                self.squashed[step],
                out=self.joined[step + 1, : self.units],
            )
        return self.head[:-1] @ self.joined[-1, : self.units] + self.head[-1]

    def _allocate(self, batch_size: int, num_steps: int) -> None:
        units, dtype = self.units, self.weights.dtype
        self.batch_shape = (batch_size, num_steps)
        self.joined = np.zeros((num_steps + 1, units + 2, batch_size), dtype)
        self.joined[:, -1] = 1
        self.gates = np.zeros((num_steps, 4, units, batch_size), dtype)
        self.memory = np.zeros((num_steps + 1, units, batch_size), dtype)
        self.squashed = np.zeros((num_steps, units, batch_size), dtype)


def _unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return views of the four gates' weights over (hidden, input, bias) and the output weights over (hidden, bias)."""
    units = (
        isqrt(16 * len(weights) + 65) - 9
    ) // 8  # solves len(weights) = 4u(u + 2) + u + 1 for u
    return weights[: -units - 1].reshape(4 * units, units + 2), weights[-units - 1 :]


def _train_epoch(
    shards: DataFrame, start: np.ndarray, steps_done: int, options: LstmTrainingOptions
) -> tuple[np.ndarray, float]:
    """Run one epoch and return the weights and Adam moments averaged across shards, plus the mean training loss."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start.copy()
        step = steps_done
        num_pairs = 0
        loss_sum = 0.0
        network = LstmNetwork(state[0])
        rng = np.random.default_rng([options.seed, steps_done])
        for inputs, targets in map(pair_arrays, batches):
            shuffled = rng.permutation(len(targets))
            for offset in range(0, len(targets), options.batch_size):
                indices = shuffled[offset : offset + options.batch_size]
                loss, gradient = network.loss_and_gradient(
                    inputs[indices], targets[indices]
                )
                step = step + 1
                num_pairs = num_pairs + len(indices)
                loss_sum = loss_sum + loss * len(indices)
                _adam_step(state, gradient, step, options.learning_rate)
        if num_pairs:
            yield pa.record_batch(
                {
                    "pairs": [num_pairs],
                    "loss": [loss_sum / num_pairs],
                    "state": [state.ravel()],
                }
            )

    results = shards.mapInArrow(
        train_partition, "pairs bigint, loss double, state array<float>"
    ).toArrow()
    shard_sizes = results["pairs"].to_numpy()
    states = (
        results["state"].combine_chunks().flatten().to_numpy().reshape(-1, *start.shape)
    )
    averaged_state = np.average(states, axis=0, weights=shard_sizes).astype(start.dtype)
    return averaged_state, float(np.average(results["loss"], weights=shard_sizes))


def _adam_step(
    state: np.ndarray, gradient: np.ndarray, step: int, learning_rate: float
) -> None:
    weights, first_moment, second_moment = state
    beta1, beta2 = _ADAM_DECAYS
    first_moment += (1 - beta1) * (gradient - first_moment)
    second_moment += (1 - beta2) * (gradient * gradient - second_moment)
    step_size = learning_rate * (1 - beta2**step) ** 0.5 / (1 - beta1**step)
    weights -= step_size * first_moment / (np.sqrt(second_moment) + _ADAM_EPSILON)


def _mean_loss(shards: DataFrame, weights: np.ndarray) -> float:
    def compute_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        network = LstmNetwork(weights)
        for inputs, targets in map(pair_arrays, batches):
            yield pa.record_batch({"error": (network.predict(inputs) - targets) ** 2})

    return (
        shards.mapInArrow(compute_squared_errors, "error float")
        .agg(F.avg("error"))
        .first()[0]
    )
