"""A convolutional classifier for byte windows.

A byte-level version of Kim, "Convolutional neural networks for sentence classification"
(EMNLP 2014): an embedding, filters of several widths, global max pooling and a softmax.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 64
KERNEL_WIDTHS = (2, 3, 4, 5)
MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# With this stride between windows, the filters are applied at every position exactly once.
STRIDE = WINDOW_BYTES - MAX_KERNEL_WIDTH + 1
PADDING = ord(" ")

_EMBEDDING_SIZE = 8
_BATCH_SIZE = 128
_LEARNING_RATE = 0.02
_WINDOWS_IN_CACHE = 32


class ByteCnn(NamedTuple):
    """Model weights. All filters are stored in one kernel, with narrower filters zero-padded."""

    embedding: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of ``WINDOW_BYTES`` bytes."""
        # Fixed-size blocks make floating-point rounding independent of the rest of the batch.
        padded = np.pad(windows, [(0, -len(windows) % _WINDOWS_IN_CACHE), (0, 0)])
        blocks = padded.reshape(-1, _WINDOWS_IN_CACHE, WINDOW_BYTES)
        pooled = np.concatenate(
            [self._responses(block).max(axis=0) for block in blocks]
        )
        return self._classify(pooled[: len(windows)].astype(np.float64))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        feature_maps = self._responses(windows)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)

        # Max pooling passes gradients only to the bytes that produced each filter's maximum.
        max_positions = feature_maps.argmax(axis=0)[:, :, None] + np.arange(
            MAX_KERNEL_WIDTH
        )
        patches = windows[np.arange(len(windows))[:, None, None], max_positions]
        grad_kernel = np.einsum("wf,wfre->ref", grad_pooled, self.embedding[patches])
        taps = np.arange(patches[0].size).reshape(patches[0].shape)
        grad_taps = np.bincount(
            (taps * 256 + patches).ravel(),
            grad_pooled.repeat(MAX_KERNEL_WIDTH),
            taps.size * 256,
        )
        grad_embedding = grad_taps.reshape(-1, 256).T @ np.concatenate(
            self.kernel.transpose(2, 0, 1)
        )
        return ByteCnn(
            grad_embedding,
            grad_kernel,
            grad_pooled.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, with shape (positions, windows, filters)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patch_size = MAX_KERNEL_WIDTH * _EMBEDDING_SIZE
        patches = sliding_window_view(embedded, patch_size, axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        feature_maps = patches.transpose(1, 0, 2).reshape(
            -1, patch_size
        ) @ self.kernel.reshape(patch_size, -1)
        return feature_maps.reshape(STRIDE, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteCnn:
    """Train a model with Adam on ``windows`` and their zero-based class ``labels``.

    Classes are sampled in proportion to the square root of their size, so rare ones are learned too.
    """
    rng = np.random.default_rng(seed)
    kernel_mask = np.arange(MAX_KERNEL_WIDTH)[:, None, None] < np.repeat(
        KERNEL_WIDTHS, filters_per_width
    )
    num_filters = kernel_mask.shape[-1]
    num_classes = labels.max() + 1
    initial_weights = (
        rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
        rng.normal(0, 0.2, (MAX_KERNEL_WIDTH, _EMBEDDING_SIZE, num_filters))
        * kernel_mask,
        np.zeros(num_filters),
        rng.normal(0, 0.1, (num_filters, num_classes)),
        np.zeros(num_classes),
    )
    model = ByteCnn(*(weights.astype(np.float32) for weights in initial_weights))
    moments = [np.zeros((2, *weights.shape)) for weights in model]
    sample_weights = np.bincount(labels)[labels] ** -0.5
    batch_indices = rng.choice(
        len(windows), (steps, _BATCH_SIZE), p=sample_weights / sample_weights.sum()
    )
    for step, indices in enumerate(batch_indices, start=1):
        # Truncate and pad about half of the windows to simulate short texts.
        lengths = rng.integers(
            MAX_KERNEL_WIDTH, 2 * WINDOW_BYTES, size=(_BATCH_SIZE, 1)
        )
        batch = np.where(np.arange(WINDOW_BYTES) < lengths, windows[indices], PADDING)
        gradients = model.gradients(batch, labels[indices])
        gradients.kernel[...] *= kernel_mask
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            model, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
