"""Numerical utilities for training the classifiers."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    encoded = texts.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(distinct, categorize=False).view(np.int64)[
        encoded.indices.to_numpy()
    ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -np.asarray(logits, np.float64)))


def minibatches(
    num_rows: int, batch_size: int, steps: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield a batch of row indices for each step, reshuffling every epoch."""
    rng = np.random.default_rng(seed)
    while num_rows and steps:
        batches = np.array_split(
            rng.permutation(num_rows), max(num_rows // batch_size, 1)
        )[:steps]
        steps -= len(batches)
        yield from batches


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with an L2 penalty. Updates parameters in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, l2_penalty: float
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._penalty = l2_penalty
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr_scale: float) -> None:
        """Apply one gradient update, scaling the learning rate by ``lr_scale``."""
        self._steps += 1
        step_size = (
            lr_scale
            * self._rate
            * (1 - 0.999**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        state = zip(self._parameters, gradients, self._moments, strict=True)
        for param, gradient, (first_moment, second_moment) in state:
            gradient = gradient + self._penalty * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
