"""A text quality classifier trained with weak supervision instead of manual labels.

Overlapping heuristic labelling functions vote on every document, and Spark counts each distinct
vote pattern. The label model uses these counts to estimate each function's accuracy. Its posterior
probabilities serve as soft labels for a logistic regression on hashed features, which can also
score texts on which the labelling functions abstain or disagree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from feedstrata.llm import quality_signals as signals
from feedstrata.llm import ragged
from feedstrata.llm.corpus import (
    bounded_sample,
    as_nondeterministic,
    limit_arrow_batch_size,
    text_or_empty,
)
from feedstrata.llm.label_model import LabelModel
from feedstrata.llm.learning import Adam, minibatches, sigmoid

BATCH_TEXTS = 128
LEARNING_RATE = 0.1
L2_PENALTY = 1e-4

# Bytes of text to process at a time, to bound memory usage.
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the weights and bias of the trained linear classifier."""

    labellers: LabelModel
    weights: np.ndarray
    bias: float


def fit_quality(
    documents: DataFrame,
    max_example_bytes: int = 24 << 20,
    steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model using only the ``text`` column.

    The label model is fitted on the votes for all documents. The classifier is trained on a
    deduplicated, soft-labelled sample of untruncated texts totalling at most ``max_example_bytes``.
    An empty input produces a model that keeps every text containing at least one word.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(text_or_empty().alias("text"))
    votes = texts.mapInArrow(_label_batches, "votes array<tinyint>")
    pattern_counts = votes.groupBy("votes").count().toArrow()
    label_model = LabelModel.fit(
        _vote_matrix(pattern_counts), pattern_counts["count"].to_numpy()
    )

    sample = bounded_sample(texts, max_example_bytes)
    repartitioned = sample.repartition(
        documents.sparkSession.sparkContext.defaultParallelism
    )
    schema = "votes array<tinyint>, buckets array<int>, shares array<float>"
    examples = repartitioned.mapInArrow(_featurize_batches, schema).withColumn(
        "order", xxhash64("*")
    )
    return _train(
        label_model, examples.toArrow().sort_by("order").combine_chunks(), steps, seed
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is high quality, and a ``keep`` flag.

    ``keep`` is true when ``score >= threshold``. Null, empty or blank texts score 0. Texts are
    never truncated, duplicate rows are preserved, and no shuffle is required.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.empty(0)]
        for words in map(signals.Words.of, ragged.slice_texts(texts, _SLICE_BYTES)):
            logits = signals.linear_scores(words, model.weights) + model.bias
            scores.append(np.where(words.counts > 0, sigmoid(logits), 0))
        return pa.array(np.concatenate(scores))

    limit_arrow_batch_size(documents.sparkSession)
    scored = documents.withColumn("score", as_nondeterministic(score)(text_or_empty()))
    return scored.withColumn("keep", col("score") >= threshold)


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[signals.Words]:
    for batch in batches:
        yield from map(
            signals.Words.of, ragged.slice_texts(batch["text"], _SLICE_BYTES)
        )


def _vote_lists(words: signals.Words) -> pa.ListArray:
    votes = signals.apply_labelling_functions(words)
    return ragged.to_lists(votes.ravel(), np.arange(len(votes) + 1) * votes.shape[1])


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return ragged.from_lists(table["votes"])[0].reshape(
        -1, len(signals.LABELLING_FUNCTIONS)
    )


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _tokenize_batches(batches):
        yield pa.record_batch({"votes": _vote_lists(words)}).filter(words.counts > 0)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _tokenize_batches(batches):
        columns = [_vote_lists(words), *signals.feature_vectors(words)]
        yield pa.record_batch(columns, ["votes", "buckets", "shares"]).filter(
            words.counts > 0
        )


def _train(
    label_model: LabelModel, examples: pa.Table, steps: int, seed: int
) -> QualityModel:
    soft_labels = label_model.posterior(_vote_matrix(examples))
    weights = np.zeros(1 << signals.FEATURE_BITS, np.float32)
    bias = np.full(1, np.log(label_model.good_share / (1 - label_model.good_share)))
    optimiser = Adam([weights, bias], LEARNING_RATE, L2_PENALTY)
    for step, batch in enumerate(minibatches(len(examples), BATCH_TEXTS, steps, seed)):
        buckets, offsets = ragged.from_lists(examples["buckets"].take(batch))
        feature_values, _ = ragged.from_lists(examples["shares"].take(batch))
        row_indices = ragged.parent_indices(offsets)
        logits = (
            np.bincount(row_indices, weights[buckets] * feature_values, len(batch))
            + bias
        )
        errors = (sigmoid(logits) - soft_labels[batch]) / len(batch)
        weight_grad = np.bincount(
            buckets, errors[row_indices] * feature_values, len(weights)
        )
        optimiser.step(
            [weight_grad.astype(np.float32), errors.sum(keepdims=True)],
            1 - step / steps,
        )
    return QualityModel(label_model, weights, float(bias[0]))
