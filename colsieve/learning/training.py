"""Train class-weighted networks with full-batch Adam and early stopping.

A full-batch gradient is a sum over rows, so it splits across partitions without approximation.
Networks in a pool share each pass over the data. Only weights are sent to the executors, and only
sums are returned to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import batched, chain, groupby, islice
from typing import NamedTuple

import numpy as np

from colsieve.learning.dataset import BLOCK_ROWS, Block, TrainingSet
from colsieve.learning.network import (
    Network,
    Workspace,
    allocate_aligned,
    error_scale,
    layer_sizes,
    logits,
    split_layers,
)
from colsieve.learning.tallies import macro_f1_of, count_class_outcomes
from colsieve.session import run_concurrently

# Adam's first and second moment decay rates, and its guard against division by zero.
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8

# Maximum total number of weights across the networks that share a pass over the data.
WEIGHTS_PER_PASS = 1_000_000

# Maximum number of concurrent pools. Executors compute for one pool while the driver updates and
# sends the weights of another.
POOLS = 3

# With this many networks per pass, the cost of reading the data is small relative to compute.
MIN_POOL = 100

# Networks per vectorized operation. Fewer add NumPy call overhead; more cause CPU cache misses.
_STACK_SIZE = 8
_SAMPLES_PER_STACK = _STACK_SIZE * BLOCK_ROWS

# Maximum number of workspaces cached per task, one per combination of stack and block shape.
_MAX_WORKSPACES = 6

# Offsets into a network's totals for one pass: training loss, validation loss, then the gradient.
_TRAIN_LOSS, _VAL_LOSS, _GRADIENT = 0, 1, 2


@dataclass(frozen=True)
class TrainingSettings:
    """Training stops after `max_epochs`, or `patience` epochs without a lower validation loss.

    `precision` applies to what tasks compute and send; the driver always stores weights as doubles.
    "float32" is twice as fast, but makes the least significant digits depend on row order.
    """

    max_epochs: int = 150
    patience: int = 10
    learning_rate: float = 0.001
    precision: str = "float64"

    def __post_init__(self):
        if min(self.max_epochs, self.patience) < 1:
            raise ValueError("max_epochs and patience must be at least 1")


class FitResult(NamedTuple):
    """A trained network with the weights of its best epoch.

    `losses` has a row per epoch: the training loss before the weight update and the validation
    loss after it. `val_f1` is the network's macro-F1 on the held-out rows.
    """

    network: Network
    losses: np.ndarray
    val_f1: float

    @property
    def best_epoch(self) -> int:
        """The earliest epoch (1-based) with the lowest validation loss."""
        return int(self.losses[:, _VAL_LOSS].argmin()) + 1

    @property
    def val_loss(self) -> float:
        """The validation loss at the best epoch."""
        return float(self.losses[:, _VAL_LOSS].min())


def train_data_parallel(
    data: TrainingSet,
    starts: Sequence[Network],
    settings: TrainingSettings = TrainingSettings(),
    with_train_loss: bool = True,
) -> list[FitResult]:
    """Train networks from their initial weights, running one Spark job per epoch for each pool.

    If a pool has more networks than fit in a pass, a pending network starts as soon as another
    finishes. Results do not depend on pool assignment or on the training loss, which takes extra
    time to compute and is NaN unless `with_train_loss` is set.
    """
    if not starts:
        return []
    positions = np.unique(np.concatenate([network.positions for network in starts]))
    n_pools = min(POOLS, max(1, len(starts) // MIN_POOL))
    pools = batched(starts, math.ceil(len(starts) / n_pools))
    tasks = [
        partial(_train_pool, data, pool, positions, settings, with_train_loss)
        for pool in pools
    ]
    return list(chain.from_iterable(run_concurrently(data.spark, *tasks)))


def _train_pool(
    data: TrainingSet,
    starts: Sequence[Network],
    positions: np.ndarray,
    settings: TrainingSettings,
    with_train_loss: bool,
) -> list[FitResult]:
    sizes = layer_sizes(len(positions) - 1, data.n_classes)
    capacity = max(
        1, WEIGHTS_PER_PASS // sum(units * (inputs + 1) for inputs, units in sizes)
    )
    pending = enumerate(starts)
    active = {}
    completed = {}
    while len(completed) < len(starts):
        for index, initial_network in islice(pending, capacity - len(active)):
            active[index] = _TrainingState(initial_network, positions, settings)
        weights = np.array(
            [state.weights for state in active.values()], settings.precision
        )
        input_masks = np.array([state.takes for state in active.values()])
        pass_totals = data.sum_over_blocks(
            _compute_pass_totals,
            weights,
            input_masks,
            positions,
            data.loss_weights,
            with_train_loss,
        )
        for (index, state), sums in zip(
            list(active.items()), pass_totals.astype(np.float64)
        ):
            state.advance(sums)
            if state.finished:
                completed[index] = active.pop(index).result()

    fits = []
    for batch in batched(map(completed.pop, range(len(starts))), capacity):
        weights = np.array(
            [_pad_weights(network, positions)[0] for network, _ in batch]
        )
        counts = data.sum_over_blocks(
            _count_block_outcomes, weights, positions, data.n_classes
        )
        fits += [
            FitResult(*result, macro_f1_of(totals))
            for result, totals in zip(batch, counts)
        ]
    return fits


class _TrainingState:
    """Training state for one network: Adam moments, loss history and best weights so far."""

    def __init__(
        self, start: Network, positions: np.ndarray, settings: TrainingSettings
    ):
        self.weights, self._is_own = _pad_weights(start, positions)
        self.takes = np.isin(positions, start.positions)
        self.settings = settings
        self.finished = False
        self._start, self._best = start, self.weights
        self._losses: list[tuple[float, float]] = []
        self._train_loss = None
        self._best_epoch, self._best_loss = 0, np.inf
        self._mean = self._mean_square = 0.0

    def advance(self, sums: np.ndarray) -> None:
        """Update the state from the losses and gradient computed at the current weights.

        The same weights end one epoch and begin the next, so one pass serves both.
        """
        if self._train_loss is not None:
            self._end_epoch(sums[_VAL_LOSS])
        if not self.finished:
            self._train_loss = sums[_TRAIN_LOSS]
            self._step(sums[_GRADIENT:] * self._is_own)

    def result(self) -> tuple[Network, np.ndarray]:
        """Return the network from the best epoch and the full loss history."""
        return replace(self._start, weights=self._best[self._is_own]), np.array(
            self._losses
        )

    def _end_epoch(self, val_loss: float) -> None:
        self._losses.append((self._train_loss, val_loss))
        epoch = len(self._losses)
        if val_loss < self._best_loss:
            self._best, self._best_epoch, self._best_loss = (
                self.weights,
                epoch,
                val_loss,
            )
        last_epoch = min(
            self.settings.max_epochs, self._best_epoch + self.settings.patience
        )
        self.finished = epoch >= last_epoch

    def _step(self, gradient: np.ndarray) -> None:
        epoch = len(self._losses) + 1
        self._mean = BETA_1 * self._mean + (1 - BETA_1) * gradient
        self._mean_square = BETA_2 * self._mean_square + (1 - BETA_2) * gradient**2
        denominator = np.sqrt(self._mean_square / (1 - BETA_2**epoch)) + EPSILON
        step = (
            self.settings.learning_rate / (1 - BETA_1**epoch) * self._mean / denominator
        )
        self.weights = self.weights - step


def _pad_weights(
    network: Network, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights zero-padded to cover all `positions`, and a mask of non-padding entries.

    Padding gives networks with different features the same shape, so they can be stacked.
    """
    first, *rest = network.layers()
    is_input = np.tile(np.isin(positions, network.positions), len(first))
    is_trainable = np.append(is_input, np.ones(sum(layer.size for layer in rest), bool))
    weights = np.zeros(len(is_trainable))
    weights[is_trainable] = network.weights
    return weights, is_trainable


def _iter_stacks(
    layers: list[np.ndarray], block: Block
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    stack_size = _SAMPLES_PER_STACK // len(block.labels)
    for start in range(0, len(layers[0]), stack_size):
        stack_slice = slice(start, start + stack_size)
        yield stack_slice, [layer[stack_slice] for layer in layers]


class _NetworkStack(NamedTuple):
    """A vectorized batch of networks, stored as views into the arrays of a `_NetworkGroup`."""

    rows: np.ndarray
    layers: list[np.ndarray]
    loss_sums: np.ndarray
    gradient_sums: np.ndarray
    gradient: np.ndarray
    by_layer: list[np.ndarray]

    def own_inputs(self, inputs: np.ndarray, buffer: np.ndarray) -> np.ndarray:
        """Gather each network's input rows into `buffer`, or return `inputs` if all are needed."""
        if self.rows.shape[1] == len(inputs):
            return inputs
        gathered = buffer[: self.rows.size * inputs.shape[1]].reshape(
            *self.rows.shape, -1
        )
        return inputs.take(self.rows, axis=0, out=gathered, mode="clip")

    def add(
        self,
        workspace: Workspace,
        held_out: bool,
        with_loss: bool,
        inputs: np.ndarray,
        *cases: np.ndarray,
    ) -> None:
        """Accumulate loss and gradient from a block's negated inputs, targets and sample weights."""
        _, layers, loss_sums, gradient_sums, gradient, layer_grads = self
        workspace.forward(layers, inputs)
        if with_loss:
            loss_sums[_VAL_LOSS if held_out else _TRAIN_LOSS] += workspace.loss(*cases)
        if not held_out:
            workspace.backward(layers, inputs, *cases, layer_grads)
            gradient_sums += gradient


class _NetworkGroup:
    """Networks padded to a common input width, with their loss and gradient accumulators.

    Every task rebuilds the array layout on every pass, so it is built for all `stacks` at once.
    """

    def __init__(self, layers: list[np.ndarray], takes: np.ndarray):
        first, *rest = layers
        self._width = takes.shape[1]
        # Pad networks that have fewer inputs than the others with zero-weight inputs.
        input_order = np.argsort(~takes, axis=1, kind="stable")
        self._rows = np.sort(input_order[:, : takes.sum(axis=1).max()])
        self._own = np.arange(len(takes))[:, None], slice(None), self._rows
        layers = [np.ascontiguousarray(first[self._own].mT), *rest]
        n_weights = sum(layer[0].size for layer in layers)
        self._shape = self._rows.shape[1] - 1, rest[-1].shape[1]
        self._loss_sums = np.zeros((_GRADIENT, len(takes)))
        self._gradient_sums = np.zeros((len(takes), n_weights))
        gradient = np.empty((_STACK_SIZE, n_weights), first.dtype)
        layer_grads = split_layers(gradient, *self._shape)
        self.stacks = [
            _NetworkStack(
                self._rows[stack_slice],
                [layer[stack_slice] for layer in layers],
                self._loss_sums[:, stack_slice],
                self._gradient_sums[stack_slice],
                gradient[: len(takes) - stack_slice.start],
                [layer[: len(takes) - stack_slice.start] for layer in layer_grads],
            )
            for stack_slice in (
                slice(n, n + _STACK_SIZE) for n in range(0, len(takes), _STACK_SIZE)
            )
        ]

    def sums(self, scale: float, dtype: np.dtype) -> np.ndarray:
        """Return both losses and the full-width gradient of each network, divided by `scale`."""
        first_grad, *rest_grads = split_layers(self._gradient_sums, *self._shape)
        n_weights = first_grad.shape[1] * self._width + sum(
            layer[0].size for layer in rest_grads
        )
        sums = np.zeros((len(first_grad), _GRADIENT + n_weights), dtype)
        sums[:, :_GRADIENT] = self._loss_sums.T / scale
        first_out, *rest_out = split_layers(
            sums[:, _GRADIENT:], self._width - 1, self._shape[1]
        )
        first_out[self._own] = first_grad.mT / scale
        for layer, scaled_grad in zip(rest_out, rest_grads):
            np.multiply(scaled_grad, 1 / scale, out=layer)
        return sums


def _group_by_width(takes: np.ndarray) -> list[np.ndarray]:
    """Return network indices per `_NetworkGroup`, grouping whole stacks by maximum input width."""
    widths = takes.sum(axis=1)
    stacks = batched(np.argsort(widths, kind="stable").tolist(), _STACK_SIZE)
    groups = groupby(stacks, lambda stack: widths[stack[-1]])
    return [np.fromiter(chain.from_iterable(group), int) for _, group in groups]


def _compute_pass_totals(
    blocks: Iterable[Block],
    weights: np.ndarray,
    takes: np.ndarray,
    positions: np.ndarray,
    loss_weights: np.ndarray,
    with_train_loss: bool = True,
) -> np.ndarray:
    """Sum losses and gradients over `blocks`. `takes` marks the `positions` each network uses."""
    n_classes = loss_weights.shape[1]
    dtype = weights.dtype
    layers = split_layers(weights, len(positions) - 1, n_classes)
    group_indices = _group_by_width(takes)
    groups = [
        _NetworkGroup([layer[idx] for layer in layers], takes[idx])
        for idx in group_indices
    ]
    stacks = [stack for group in groups for stack in group.stacks]
    get_workspace = lru_cache(_MAX_WORKSPACES)(Workspace)
    input_buffer, gather_buffer = allocate_aligned(
        (2, len(positions) * _SAMPLES_PER_STACK), dtype
    )
    scale = error_scale(loss_weights[0], dtype)
    scaled_weights = (scale * loss_weights).astype(dtype)
    for held_out, labels, all_inputs in blocks:
        inputs = input_buffer[: len(positions) * len(labels)].reshape(
            len(positions), -1
        )
        inputs[:] = (
            all_inputs if len(all_inputs) == len(positions) else all_inputs[positions]
        )
        np.negative(inputs, out=inputs)
        sample_weights = scaled_weights[int(held_out)][labels]
        targets = np.zeros((n_classes, len(labels)), dtype)
        targets[labels, np.arange(len(labels))] = sample_weights
        for stack in stacks:
            workspace = get_workspace((len(stack.rows),), *targets.shape, dtype)
            stack_inputs = stack.own_inputs(inputs, gather_buffer)
            stack.add(
                workspace,
                held_out,
                held_out or with_train_loss,
                stack_inputs,
                targets,
                sample_weights,
            )
    sums = np.empty((len(weights), _GRADIENT + weights.shape[1]), dtype)
    for idx, group in zip(group_indices, groups):
        sums[idx] = group.sums(scale, dtype)
    if not with_train_loss:
        sums[:, _TRAIN_LOSS] = np.nan
    return sums


def _count_block_outcomes(
    blocks: Iterable[Block], weights: np.ndarray, positions: np.ndarray, n_classes: int
) -> np.ndarray:
    layers = split_layers(weights, len(positions) - 1, n_classes)
    totals = np.zeros((len(weights), 2, n_classes))
    for block in (block for block in blocks if block.held_out):
        inputs = block.inputs[positions]
        for stack_slice, stack in _iter_stacks(layers, block):
            for total, predictions in zip(
                totals[stack_slice], logits(stack, inputs).argmax(axis=1)
            ):
                total += count_class_outcomes(block.labels, predictions, n_classes)
    return totals
