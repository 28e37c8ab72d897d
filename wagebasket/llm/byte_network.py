"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks that cover it completely. Every chunk passes through a
convolution, max pooling and a hidden layer. The chunk logits are then averaged and converted to
one probability per text.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

CHUNK_BYTES = 128
CHUNK_OVERLAP = 8
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_UNITS = 16

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
PADDING = b"\xff"

# Number of chunks convolved at a time, which bounds memory use regardless of text length.
CHUNKS_PER_STEP = 16


class ByteNetwork(NamedTuple):
    """Model weights. ``filters[offset, byte]`` holds a byte's per-filter weights at that offset."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random feature weights and a zero output layer, so every text scores 0.5."""
        weights = (
            rng.normal(0, 0.1, (FILTER_BYTES, 256, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            *(np.zeros(size) for size in (HIDDEN_UNITS, HIDDEN_UNITS, 1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks, text_indices = split_into_chunks(texts)
        pooled = np.concatenate([conv.max(axis=0) for conv in self._responses(chunks)])
        return self._combined(self._judged(pooled), text_indices)

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> "ByteNetwork":
        """Return the gradients of the mean cross-entropy loss, shaped like the weights."""
        chunks, text_indices = split_into_chunks(texts)
        maxima = [
            (conv.max(axis=0), conv.argmax(axis=0)) for conv in self._responses(chunks)
        ]
        pooled, positions = map(np.concatenate, zip(*maxima))
        activations = self._judged(pooled)

        error = (self._combined(activations, text_indices) - labels) / len(texts)
        d_logits = (error / np.bincount(text_indices))[text_indices]
        d_hidden = np.outer(d_logits, self.output) * (1 - activations**2)
        d_pooled = (d_hidden @ self.hidden.T).ravel()
        d_filters = np.empty(self.filters.shape)
        for offset in range(FILTER_BYTES):
            input_bytes = np.take_along_axis(chunks, positions + offset, axis=1).astype(
                np.intp
            )
            flat_indices = (input_bytes * FILTERS + np.arange(FILTERS)).ravel()
            d_filters[offset].flat = np.bincount(flat_indices, d_pooled, 256 * FILTERS)
        return ByteNetwork(
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(0),
            d_logits @ activations,
            error.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs in batches of shape (positions, chunks, filters)."""
        n_positions = CHUNK_BYTES - FILTER_BYTES + 1
        for start in range(0, len(chunks), CHUNKS_PER_STEP):
            inputs = chunks[start : start + CHUNKS_PER_STEP].T.astype(
                np.intp, order="C"
            )
            conv = self.filters[0].take(inputs[:n_positions], axis=0)
            for offset in range(1, FILTER_BYTES):
                conv += self.filters[offset].take(
                    inputs[offset : offset + n_positions], axis=0
                )
            yield conv

    def _judged(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled.astype(np.float64) @ self.hidden + self.hidden_bias)

    def _combined(
        self, activations: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        logits = (
            np.bincount(text_indices, activations @ self.output)
            / np.bincount(text_indices)
            + self.output_bias
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)


def split_into_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's bytes and source text index. A text's last chunk aligns with its end."""
    padded = [text.ljust(CHUNK_BYTES, PADDING) for text in texts]
    lengths = np.array([len(text) for text in padded])
    stride = CHUNK_BYTES - CHUNK_OVERLAP
    counts = (lengths - CHUNK_BYTES + stride - 1) // stride + 1
    text_indices = np.repeat(np.arange(len(texts)), counts)
    chunk_indices = (
        np.arange(len(text_indices)) - (counts.cumsum() - counts)[text_indices]
    )
    starts = np.minimum(chunk_indices * stride, lengths[text_indices] - CHUNK_BYTES)
    flat_bytes = np.frombuffer(b"".join(padded), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(flat_bytes, CHUNK_BYTES)
    return windows[(lengths.cumsum() - lengths)[text_indices] + starts], text_indices


def fit_network(
    texts: Sequence[bytes],
    labels: Sequence[int],
    steps: int = 500,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam and linear learning rate decay. Empty input returns an untrained network."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    moments = [
        (np.zeros(weights.shape), np.zeros(weights.shape)) for weights in network
    ]
    targets = np.array(labels, np.float64)
    for step in range(1, steps + 1 if texts else 0):
        batch_indices = rng.choice(
            len(texts), min(batch_size, len(texts)), replace=False
        )
        gradients = network.gradients(
            [texts[i] for i in batch_indices], targets[batch_indices]
        )
        lr = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
