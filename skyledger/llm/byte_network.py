"""A small byte-level convolutional text classifier, with backpropagation and optimizer implemented in NumPy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    utf8_bytes,
)

# Convolution positions per chunk. Chunks overlap by the filter width minus one, so no window is missed.
CHUNK_POSITIONS = 64
CHUNKS_PER_BLOCK = 128
# Token ID used to pad both ends of a text.
PADDING_ID = 256
# A text n times this long is sampled n times less often, so that very long texts do not dominate training time.
LONG_TEXT_BYTES = 2**15


class PoolingOutput(NamedTuple):
    """Pooling layer output for a batch of texts. ``windows`` is populated only during training."""

    # Maximum activation after ReLU, per chunk and filter.
    peaks: np.ndarray
    # Start offset of each text's chunks in ``peaks``.
    offsets: np.ndarray
    # For each text, the mean and maximum of ``peaks`` over its chunks, concatenated in that order.
    features: np.ndarray
    # Token IDs of the window that produced each maximum, with shape (filter width, chunk, filter).
    windows: np.ndarray | None


class ByteNetwork(NamedTuple):
    """Convolution over one-hot bytes, max-pooled per chunk, then one hidden layer over the chunks' mean and maximum."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        rng: np.random.Generator,
        filters: int = 32,
        width: int = 5,
        hidden: int = 32,
    ) -> "ByteNetwork":
        """Initialize a network that predicts a probability of 0.5 for every text."""
        weights = (
            rng.normal(0, 0.15, (width, PADDING_ID + 1, filters)),
            np.zeros(filters),
            rng.normal(0, filters**-0.5, (2 * filters, hidden)),
            np.zeros(hidden),
            np.zeros(hidden),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self._head(self._pool(texts).features)[1]

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss with respect to each weight."""
        pooled = self._pool(texts, keep_windows=True)
        activations, probability = self._head(pooled.features)
        grad_output = (probability - labels) / len(labels)
        grad_hidden = np.outer(grad_output, self.output) * (1 - activations**2)
        grad_mean, grad_max = np.hsplit(grad_hidden @ self.hidden.T, 2)

        text_idx = offsets_to_parent_indices(pooled.offsets)
        num_filters = self.filter_bias.size
        is_max = pooled.peaks == pooled.features[text_idx, num_filters:]
        ties = np.add.reduceat(is_max, pooled.offsets[:-1], dtype=np.int64)
        grad_peaks = (grad_mean / np.diff(pooled.offsets)[:, None])[
            text_idx
        ] + is_max * (grad_max / ties)[text_idx]
        grad_peaks *= pooled.peaks > 0
        grad_filters = [
            np.bincount(
                (tokens * num_filters + np.arange(num_filters)).ravel(),
                grad_peaks.ravel(),
                (PADDING_ID + 1) * num_filters,
            )
            for tokens in pooled.windows
        ]
        return ByteNetwork(
            np.reshape(grad_filters, self.filters.shape),
            grad_peaks.sum(axis=0),
            pooled.features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_output @ activations,
            grad_output.sum(keepdims=True),
        )

    def _head(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.tanh(features @ self.hidden + self.hidden_bias)
        return activations, 0.5 + 0.5 * np.tanh(
            (activations @ self.output + self.output_bias) / 2
        )

    def _pool(self, texts: pa.Array, keep_windows: bool = False) -> PoolingOutput:
        width = len(self.filters)
        offsets, blocks = _chunk_texts(texts, width)
        peaks, windows = [], []
        for tokens in blocks:
            conv_output = self.filters[0].take(tokens[:CHUNK_POSITIONS], axis=0)
            for shift in range(1, width):
                conv_output += self.filters[shift].take(
                    tokens[shift : shift + CHUNK_POSITIONS], axis=0
                )
            peaks.append(conv_output.max(axis=0))
            if keep_windows:
                positions = np.arange(CHUNK_POSITIONS, dtype=np.uint8)[:, None, None]
                argmax = ((conv_output == peaks[-1]) * positions).max(axis=0)
                windows.append(
                    tokens[
                        argmax + np.arange(width)[:, None, None],
                        np.arange(len(argmax))[:, None],
                    ]
                )
        peaks = np.maximum(np.concatenate(peaks) + self.filter_bias, 0)
        mean = (
            np.add.reduceat(peaks, offsets[:-1], dtype=np.float64)
            / np.diff(offsets)[:, None]
        )
        features = np.hstack([mean, np.maximum.reduceat(peaks, offsets[:-1])])
        return PoolingOutput(
            peaks,
            offsets,
            features,
            np.concatenate(windows, axis=1) if keep_windows else None,
        )


def _chunk_texts(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return per-text chunk offsets and blocks of chunks shaped (position, chunk). An empty text gets one chunk."""
    data, byte_offsets = utf8_bytes(texts)
    chunk_counts = np.diff(byte_offsets) // CHUNK_POSITIONS + 1
    offsets = lengths_to_offsets(chunk_counts)
    text_start, text_end = (
        bound[offsets_to_parent_indices(offsets)]
        for bound in (byte_offsets[:-1], byte_offsets[1:])
    )
    # A text's last chunk is shifted back so that it is full, and its first starts on the padding before the text.
    unclamped_starts = (
        text_start
        + concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * CHUNK_POSITIONS
        - 1
    )
    starts = np.maximum(
        np.minimum(unclamped_starts, text_end - CHUNK_POSITIONS), text_start - 1
    )
    tokens = np.append(data, np.int16(PADDING_ID))

    def iter_blocks() -> Iterator[np.ndarray]:
        for block_start in range(0, len(starts), CHUNKS_PER_BLOCK):
            block = slice(block_start, block_start + CHUNKS_PER_BLOCK)
            idx = starts[block] + np.arange(CHUNK_POSITIONS + width - 1)[:, None]
            yield tokens[
                np.where(
                    (idx >= text_start[block]) & (idx < text_end[block]), idx, len(data)
                )
            ].astype(np.intp)

    return offsets, iter_blocks()


def fit_network(
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
    batch_size: int = 24,
    learning_rate: float = 0.01,
) -> ByteNetwork:
    """Train on ``steps`` random mini-batches of whole texts using Adam, weight decay and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    sizes = np.diff(utf8_bytes(texts)[1])
    network = ByteNetwork.untrained(rng)
    network.output_bias[:] = np.log(
        (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    )
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(labels) else 0):
        batch_idx = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
        batch_idx = batch_idx[
            rng.random(len(batch_idx)) * sizes[batch_idx] < LONG_TEXT_BYTES
        ]
        if not len(batch_idx):
            continue
        grads = network.gradient(texts.take(batch_idx), labels[batch_idx])
        lr = learning_rate * (1 - (step - 1) / steps)
        for weight, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
            )
            weight -= lr * (update + 0.1 * weight)
    return network
