"""Per-block forward and backward passes for a three-layer dense network with ReLU activations.

Blocks have one row per feature and one column per sample. Each layer is a matrix whose last column
is the bias, so every layer's input ends in a row of ones. Layers may be stacks of such matrices,
one per network, in which case the results are stacked the same way.
"""

import math
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from colsieve.functions.masks import mask_to_indices

HIDDEN_UNITS = (32, 16)

_CACHE_LINE_BYTES = 64

# Errors are scaled to this many bits below the least significant bit of an activation.
_HEADROOM_BITS = 20


@dataclass(frozen=True, eq=False)
class Network:
    """A network over the features selected by `mask`, with its weights in one flat vector."""

    mask: str
    n_classes: int
    weights: np.ndarray

    @classmethod
    def random(cls, mask: str, n_classes: int, seed: int, salt: str = "") -> "Network":
        """Initialize a network with weights drawn uniformly within +/- 1/sqrt(fan_in).

        Initialization is deterministic, with an independent random stream per mask and salt.
        """
        if "1" not in mask:
            raise ValueError("a network needs at least one selected feature")
        rng = np.random.default_rng([seed, zlib.crc32(f"{salt}{mask}".encode())])
        layers = [
            rng.uniform(-1, 1, fan_out * (fan_in + 1)) / np.sqrt(fan_in)
            for fan_in, fan_out in layer_sizes(mask.count("1"), n_classes)
        ]
        return cls(mask, n_classes, np.concatenate(layers))

    @cached_property
    def positions(self) -> list[int]:
        """Block row indices used by the first layer: the selected features and the bias row."""
        return [*mask_to_indices(self.mask), len(self.mask)]

    def layers(self) -> list[np.ndarray]:
        """Return each layer's weight matrix, with one row per unit."""
        return split_layers(self.weights, self.mask.count("1"), self.n_classes)


def layer_sizes(n_inputs, n_classes: int) -> list[tuple]:
    """Return the (fan_in, fan_out) of each layer."""
    return list(zip((n_inputs, *HIDDEN_UNITS), (*HIDDEN_UNITS, n_classes)))


def split_layers(
    weights: np.ndarray, n_inputs: int, n_classes: int
) -> list[np.ndarray]:
    """Split flat weight vectors into per-layer matrices."""
    layers = []
    for fan_in, fan_out in layer_sizes(n_inputs, n_classes):
        size = fan_out * (fan_in + 1)
        layers.append(
            weights[..., :size].reshape(*weights.shape[:-1], fan_out, fan_in + 1)
        )
        weights = weights[..., size:]
    return layers


def logits(layers: list[np.ndarray], inputs: np.ndarray) -> np.ndarray:
    """Compute the logits for a block, with one row per class."""
    # Unlike matmul, einsum uses the same summation order for every class, so classes
    # with equal weights tie exactly.
    return np.einsum(
        "...ku,...un->...kn", layers[-1], _layer_inputs(layers, inputs)[-1]
    )


def loss(
    layers: list[np.ndarray], inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Sum the softmax cross-entropy over a block. `targets` is one-hot, scaled by sample weight."""
    workspace = Workspace(layers[0].shape[:-2], *targets.shape, inputs.dtype)
    workspace.forward(layers, -inputs)
    return workspace.loss(targets, targets.sum(axis=0))


def loss_and_gradient(
    layers: list[np.ndarray], inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a block's `loss` and its gradient, flattened in the order of `Network.weights`."""
    workspace = Workspace(layers[0].shape[:-2], *targets.shape, inputs.dtype)
    gradients = [np.empty(layer.shape, inputs.dtype) for layer in layers]
    neg_inputs = -inputs
    sample_weights = targets.sum(axis=0)
    scale = error_scale(sample_weights, inputs.dtype)
    workspace.forward(layers, neg_inputs)
    total_loss = workspace.loss(targets, sample_weights)
    workspace.backward(
        layers, neg_inputs, scale * targets, scale * sample_weights, gradients
    )
    flat_gradients = [gradient.reshape(*total_loss.shape, -1) for gradient in gradients]
    return total_loss, np.concatenate(flat_gradients, axis=-1) / scale


def error_scale(sample_weights: np.ndarray, dtype: np.dtype) -> float:
    """Return a factor that scales sample weights far below an activation's rounding error.

    The factor is a power of two, so scaling and unscaling lose no precision.
    """
    _, max_exponent = math.frexp(sample_weights.max(initial=0))
    return math.ldexp(1, -max_exponent - np.finfo(dtype).nmant - _HEADROOM_BITS)


def allocate_aligned(
    shape: tuple[int, ...], dtype: np.dtype, fill_value: int = 0
) -> np.ndarray:
    """Allocate a cache-line-aligned array for fast SIMD access."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    array = (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )
    array.fill(fill_value)
    return array


class Workspace:
    """Preallocated buffers for a stack of networks, reusable across blocks.

    Inputs, activations and errors are all negated. The signs cancel in the gradient, and negation
    makes backpropagation through ReLU a single operation; see `_mask_inactive_units`.
    """

    def __init__(
        self, stack: tuple[int, ...], n_classes: int, n_samples: int, dtype: np.dtype
    ):
        # Store each unit's row contiguously across networks, so operations have long inner loops.
        def allocate(n_rows: int, fill: int = 0) -> np.ndarray:
            return np.moveaxis(
                allocate_aligned((n_rows, *stack, n_samples), dtype, fill), 0, -2
            )

        n_hidden1, n_hidden2 = HIDDEN_UNITS
        # The first layer's error is computed last, so it can overwrite the later layers' buffers.
        shared = allocate(max(n_hidden1, 2 * n_classes + n_hidden2) + 1, -1)
        self._outputs, self._error, _ = np.split(
            shared, [n_classes, 2 * n_classes], axis=-2
        )
        self._seen = [allocate(n_hidden1 + 1, -1), shared[..., -n_hidden2 - 1 :, :]]
        self._active = [layer_input[..., :-1, :] for layer_input in self._seen]
        self._errors = [shared[..., :n_hidden1, :], allocate(n_hidden2)]
        uint = f"u{dtype.itemsize}"
        self._bits = [
            (e.view(uint), a.view(uint)) for e, a in zip(self._errors, self._active)
        ]
        self._mass = allocate(1)
        # NumPy compares against a full row several times faster than against a scalar.
        self._zeros = allocate(1)

    def forward(self, layers: list[np.ndarray], neg_inputs: np.ndarray) -> None:
        """Run the forward pass on a block's negated inputs."""
        layer_input = neg_inputs
        for layer, activations, with_bias in zip(layers, self._active, self._seen):
            np.matmul(layer, layer_input, out=activations)
            np.minimum(activations, self._zeros, out=activations)
            layer_input = with_bias
        outputs = np.matmul(layers[-1], layer_input, out=self._outputs)
        min_output = np.minimum.reduce(outputs, axis=-2, keepdims=True, out=self._mass)
        np.subtract(min_output, outputs, out=outputs)
        np.exp(outputs, out=self._error)
        np.add.reduce(self._error, axis=-2, keepdims=True, out=self._mass)

    def loss(self, targets: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
        """Return the total loss for the block most recently passed to `forward`."""
        sum_exp = self._mass[..., 0, :]
        target_logit_sum = (
            self._outputs.reshape(*sum_exp.shape[:-1], -1) @ targets.ravel()
        )
        return np.subtract(
            np.log(sum_exp) @ sample_weights, target_logit_sum, dtype=np.float64
        )

    def backward(
        self,
        layers: list[np.ndarray],
        neg_inputs: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        gradients: list[np.ndarray],
    ) -> None:
        """Write each layer's gradient to `gradients`, overwriting the results of `forward`.

        `targets` and `sample_weights` must already be scaled by `error_scale`.
        """
        error = self._error
        np.divide(sample_weights, self._mass, out=self._mass)
        np.multiply(error, self._mass, out=error)
        np.subtract(targets, error, out=error)
        for idx in (1, 0):
            np.matmul(error, self._seen[idx].mT, out=gradients[idx + 1])
            error = np.matmul(
                layers[idx + 1][..., :-1].mT, error, out=self._errors[idx]
            )
            _mask_inactive_units(*self._bits[idx])
        np.matmul(error, neg_inputs.mT, out=gradients[0])


def _mask_inactive_units(error_bits: np.ndarray, activation_bits: np.ndarray) -> None:
    """Zero the errors of inactive ReLU units in place.

    Viewed as an unsigned integer, a negated activation is 0 for an inactive unit and otherwise
    exceeds every float of smaller magnitude. Taking the minimum avoids a slow bool-to-float cast.
    """
    np.minimum(error_bits, activation_bits, out=error_bits)


def _layer_inputs(layers: list[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    activations = [inputs]
    zeros = np.zeros(inputs.shape[1], inputs.dtype)
    for layer in layers[:-1]:
        *stack, fan_out, _ = layer.shape
        output = np.empty((*stack, fan_out + 1, inputs.shape[1]), inputs.dtype)
        np.matmul(layer, activations[-1], out=output[..., :-1, :])
        output[..., -1, :] = 1
        activations.append(np.maximum(output, zeros, out=output))
    return activations
