"""A small byte-level convolutional text classifier, with backpropagation.

Each text is split into overlapping chunks that cover it fully. The byte embeddings of each chunk are convolved with
learned filters and max-pooled. A hidden layer then encodes which patterns are present or, as in repetitive text,
absent. These hidden features are mean- and max-pooled across chunks to produce one probability per text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128
FILTER_BYTES = 4
EMBEDDING_SIZE = 8
FILTERS = 32
HIDDEN_UNITS = 16

# Padding token for texts shorter than one chunk.
PADDING = 256

# Number of chunks convolved at once, chosen so that their activations fit in the CPU cache.
CHUNKS_PER_TILE = 32


def chunks_of(data: bytes) -> np.ndarray:
    """Split bytes into token chunks, one per row. Every ``FILTER_BYTES`` window lies fully in at least one chunk."""
    tokens = np.frombuffer(data, np.uint8).astype(np.int16)
    if len(tokens) <= CHUNK_BYTES:
        return np.pad(tokens, (0, CHUNK_BYTES - len(tokens)), constant_values=PADDING)[
            None
        ]
    last_start = len(tokens) - CHUNK_BYTES
    starts = np.append(
        np.arange(0, last_start, CHUNK_BYTES - FILTER_BYTES + 1), last_start
    )
    return sliding_window_view(tokens, CHUNK_BYTES)[starts]


class ByteNetwork(NamedTuple):
    """The weights of the network, or a gradient with respect to them."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network with random weights and a zeroed output layer, so every text scores 0.5."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        weights = (
            rng.normal(0, 0.5, (PADDING + 1, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            np.full(FILTERS, -1.0),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(2 * HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the probability of label 1 for each text, given as the output of :func:`chunks_of`."""
        chunks = np.concatenate(texts)
        tiles = (
            chunks[start : start + CHUNKS_PER_TILE]
            for start in range(0, len(chunks), CHUNKS_PER_TILE)
        )
        pooled = (
            np.concatenate([self._convolve(tile)[1].max(axis=0) for tile in tiles])
            + self.filter_bias
        )
        return self._combine(pooled, np.array([len(text) for text in texts]))[2]

    def gradient(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "ByteNetwork":
        """Compute the gradient of the weighted sum of per-text cross-entropy losses."""
        chunks = np.concatenate(texts)
        chunk_counts = np.array([len(text) for text in texts])
        windows, activations = self._convolve(chunks)
        pooled = activations.max(axis=0) + self.filter_bias
        chunk_features, text_features, probabilities = self._combine(
            pooled, chunk_counts
        )

        grad_logits = ((probabilities - labels) * sample_weights).astype(np.float32)
        text_idx = np.repeat(np.arange(len(texts)), chunk_counts)
        is_max = chunk_features == text_features[text_idx, HIDDEN_UNITS:]
        max_share = (
            is_max
            / np.add.reduceat(
                is_max, np.cumsum(chunk_counts) - chunk_counts, dtype=np.float32
            )[text_idx]
        )
        mean_weights, max_weights = np.split(self.output, 2)
        grad_features = grad_logits[text_idx, None] * (
            mean_weights / chunk_counts[text_idx, None] + max_weights * max_share
        )
        grad_hidden = (grad_features * (1 - chunk_features**2)).astype(np.float32)
        grad_pooled = grad_hidden @ self.hidden.T

        # Max pooling propagates the gradient only to each filter's argmax window.
        max_offsets = activations.argmax(axis=0)
        chunk_idx = np.arange(len(chunks))[:, None]
        tokens = chunks[
            chunk_idx[..., None], max_offsets[..., None] + np.arange(FILTER_BYTES)
        ].ravel()
        grad_embedded = (grad_pooled[..., None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return ByteNetwork(
            embedding=np.stack(
                [
                    np.bincount(tokens, column, PADDING + 1)
                    for column in grad_embedded.T
                ],
                axis=1,
            ),
            filters=np.einsum(
                "cfi,cf->if", windows[max_offsets, chunk_idx], grad_pooled
            ),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ text_features,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and their filter activations, both indexed by offset and then by chunk."""
        tokens = sliding_window_view(chunks.T, FILTER_BYTES, axis=0)
        windows = self.embedding.take(tokens, axis=0).reshape(*tokens.shape[:2], -1)
        return windows, (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *tokens.shape[:2], -1
        )

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden features of each chunk, and the pooled features and probability of each text."""
        chunk_features = np.tanh(pooled @ self.hidden + self.hidden_bias)
        starts = np.cumsum(chunk_counts) - chunk_counts
        means = (
            np.add.reduceat(chunk_features, starts, dtype=np.float64)
            / chunk_counts[:, None]
        )
        text_features = np.hstack([means, np.maximum.reduceat(chunk_features, starts)])
        return (
            chunk_features,
            text_features,
            0.5 + 0.5 * np.tanh((text_features @ self.output + self.output_bias) / 2),
        )
