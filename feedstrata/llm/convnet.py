"""A small convolutional text classifier in NumPy (Kim, 2014).

Each word vector is the sum of its hash embeddings. Convolution filters of several widths are
applied to the word vectors, followed by global max pooling and a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feedstrata.llm import ragged
from feedstrata.llm.learning import Adam, minibatches, sigmoid

DIMENSIONS = 8
FILTERS_PER_WIDTH = 8
BATCH_TEXTS = 48
LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.5
L2_PENALTY = 2e-4
DROPOUT = 0.3

# Number of hashes scored per batch, to bound memory usage.
_SLICE_SIZE = 1 << 18


@dataclass(frozen=True)
class ConvNet:
    """Classifier weights. Each input text is a list with ``hashes_per_word`` hashes per word.

    Embeddings are stored only for hashes in ``buckets``. Unknown hashes and padding map to the last
    row, which stays zero. This allows a hash space large enough to make collisions negligible.
    """

    hashes_per_word: int
    buckets: pd.Index
    embeddings: np.ndarray
    filters: tuple[np.ndarray, ...]
    filter_bias: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    @classmethod
    def initial(
        cls,
        hashes_per_word: int,
        buckets: np.ndarray,
        evidence: np.ndarray,
        widths: Sequence[int],
        seed: int,
    ) -> "ConvNet":
        """Initialise random weights, with the first filter set to read each hash's evidence score.

        Max pooling propagates the gradient to only one window per filter, so a fully random
        initialisation would almost never find a rare predictive word in a long text.
        """
        rng = np.random.default_rng(seed)

        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        embeddings = sample_normal(0.05, len(buckets) + 1, DIMENSIONS)
        embeddings[:-1, 0], embeddings[-1] = evidence, 0
        filters = tuple(
            sample_normal(0.2, width, FILTERS_PER_WIDTH, DIMENSIONS) for width in widths
        )
        filters[0][:, 0] = 0
        filters[0][0, 0, 0] = 2
        head = sample_normal(0.2, len(widths) * FILTERS_PER_WIDTH)
        head[0] = 3
        head_bias = np.full(1, -3, np.float32)
        index = pd.Index(buckets)
        return cls(
            hashes_per_word, index, embeddings, filters, 0 * head, head, head_bias
        )

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable arrays, in the same order as ``gradients``."""
        return [
            self.embeddings,
            *self.filters,
            self.filter_bias,
            self.head,
            self.head_bias,
        ]

    def predict(self, texts: pa.ListArray) -> np.ndarray:
        """Return the positive-class probability for each text."""
        scores = np.empty(len(texts))
        for batch in ragged.slice_by_size(
            pc.list_value_length(texts).to_numpy(), _SLICE_SIZE
        ):
            indices, spans = self._lay_out(*self._rows(texts[batch]))
            maxima = np.maximum.reduceat(
                self._convolve(self._embed(indices)), spans, axis=1
            )[:, ::2]
            pooled = np.maximum(maxima.T + self.filter_bias, 0).astype(np.float64)
            scores[batch] = sigmoid(pooled @ self.head + self.head_bias)
        return scores

    def pack(self, texts: pa.ListArray) -> pa.BinaryArray:
        """Pack texts as varint-encoded embedding indices for training."""
        indices, offsets = self._rows(texts)
        return ragged.to_varints(indices + 1, offsets)

    def train(
        self, texts: pa.BinaryArray, targets: np.ndarray, steps: int, seed: int
    ) -> None:
        """Minimise cross-entropy on packed texts by backpropagation, with learning rate decay.

        Embeddings use plain SGD, so updates scale with how often a hash contributes and rare hashes
        cannot memorise their texts. The first embedding channel, the evidence score, is frozen.
        """
        rng = np.random.default_rng(seed)
        optimiser = Adam(self.parameters()[1:], LEARNING_RATE, L2_PENALTY)
        for step, batch in enumerate(minibatches(len(texts), BATCH_TEXTS, steps, seed)):
            dropout_mask = (rng.random((len(batch), len(self.head))) >= DROPOUT) / (
                1 - DROPOUT
            )
            dropout_mask[:, 0] = 1
            embedding_grad, *other_grads = self.gradients(
                texts.take(batch), targets[batch], dropout_mask
            )
            lr_scale = 1 - step / steps
            self.embeddings[:, 1:] -= (
                lr_scale * EMBEDDING_LEARNING_RATE * embedding_grad[:, 1:]
            )
            optimiser.step(other_grads, lr_scale)

    def gradients(
        self,
        texts: pa.BinaryArray,
        targets: np.ndarray,
        dropout_mask: np.ndarray | float = 1.0,
    ) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients, applying ``dropout_mask`` after pooling."""
        shifted_indices, offsets = ragged.from_varints(texts)
        indices, spans = self._lay_out(shifted_indices - 1, offsets)
        word_vectors = self._embed(indices)
        feature_maps = self._convolve(word_vectors)
        max_positions = np.array(
            [a + feature_maps[:, a:b].argmax(axis=1) for a, b in spans.reshape(-1, 2)]
        )
        maxima = feature_maps[np.arange(len(self.head)), max_positions]
        pooled = np.maximum(maxima + self.filter_bias, 0) * dropout_mask
        logit_grad = (sigmoid(pooled @ self.head + self.head_bias) - targets) / len(
            targets
        )
        maxima_grad = np.outer(logit_grad, self.head) * dropout_mask * (pooled > 0)

        embedding_grad = np.zeros_like(self.embeddings)
        filter_grads = [np.zeros_like(bank) for bank in self.filters]
        for bank_index, bank in enumerate(self.filters):
            channels = slice(
                bank_index * FILTERS_PER_WIDTH, (bank_index + 1) * FILTERS_PER_WIDTH
            )
            for shift, weights in enumerate(bank):
                positions = max_positions[:, channels] + shift
                output_grad = maxima_grad[:, channels, None]
                filter_grads[bank_index][shift] = (
                    output_grad * word_vectors[positions]
                ).sum(axis=0)
                np.add.at(
                    embedding_grad,
                    indices[positions],
                    (output_grad * weights)[:, :, None],
                )
        embedding_grad[-1] = 0
        head_bias_grad = logit_grad.sum(keepdims=True)
        return [
            embedding_grad,
            *filter_grads,
            maxima_grad.sum(axis=0),
            logit_grad @ pooled,
            head_bias_grad,
        ]

    def _rows(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = ragged.from_lists(texts)
        return self.buckets.get_indexer(hashes), offsets

    def _lay_out(
        self, indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word embedding indices, padded after each text, and each text's start and end.

        Padding keeps windows from crossing into the next text. An empty text has one padding window.
        """
        indices = indices.reshape(-1, self.hashes_per_word)
        offsets = offsets // self.hashes_per_word
        padding = max(map(len, self.filters)) + 1
        indices = np.insert(indices, np.repeat(offsets[1:], padding), -1, axis=0)
        starts = offsets[:-1] + padding * np.arange(len(offsets) - 1)
        return (
            indices,
            np.stack(
                [starts, starts + np.maximum(np.diff(offsets), 1)], axis=1
            ).ravel(),
        )

    def _embed(self, indices: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in indices.T)

    def _convolve(self, word_vectors: np.ndarray) -> np.ndarray:
        """Apply each filter to the window starting at each word."""
        feature_maps = np.zeros(
            (len(self.filters), FILTERS_PER_WIDTH, len(word_vectors)),
            word_vectors.dtype,
        )
        for bank_output, bank in zip(feature_maps, self.filters, strict=True):
            for shift, weights in enumerate(bank):
                bank_output[:, : len(word_vectors) - shift] += (
                    weights @ word_vectors[shift:].T
                )
        return feature_maps.reshape(len(self.head), -1)
