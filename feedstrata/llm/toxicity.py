"""Toxicity scoring with a convolutional classifier and per-language thresholds.

Spark draws a bounded sample of labelled texts and counts their hashed words, and the network is
trained on that sample in NumPy. Thresholds are then calibrated on all labelled documents. Scoring
processes each full text within its partition, without a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    lower,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedstrata.llm import ragged
from feedstrata.llm.convnet import ConvNet
from feedstrata.llm.corpus import (
    filter_by_doc_ids,
    bounded_sample,
    as_nondeterministic,
    limit_arrow_batch_size,
    text_or_empty,
)
from feedstrata.llm.expressions import find_all_matches
from feedstrata.llm.learning import hash_texts, sigmoid
from feedstrata.storage.tables import materialize

WORD = r"[\p{L}\p{M}\p{N}]+"

# Word prefixes are hashed too, so that unseen inflections share features with known ones.
STEM_LENGTHS = (3, 5, 7)

DEFAULT_THRESHOLD = 0.3

# Candidate threshold range in percent, and the minimum labels per class to calibrate a language.
CANDIDATE_PERCENTS = (10, 90)
MIN_CALIBRATION_LABELS = 20

# Prior: one hash in a few thousand is predictive, meaning most texts containing it are toxic.
_TELLING_ODDS, _TELLING_PRECISION = 3e-4, 0.9

# A hash gets an embedding if it is plausibly predictive or frequent enough to serve as context.
_MIN_LOG_ODDS, _MIN_CONTEXT_TEXTS = -4.0, 30


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and a lookup table of ``threshold`` by ``lang``."""

    network: ConvNet
    thresholds: DataFrame


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_example_bytes: int = 32 << 20,
    kernel_sizes: Sequence[int] = (1, 2, 3),
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on ``documents``, which must include ``lang``, and ``toxic`` labels by id.

    Training uses at most ``max_examples`` labelled ids and ``max_example_bytes`` of their full,
    deduplicated texts. Labels with a null are ignored, and an id with conflicting labels counts
    as toxic. With no labels, the model scores every text low and rejects nothing.
    """
    limit_arrow_batch_size(documents.sparkSession)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = documents.select("doc_id", "lang", text_or_empty().alias("text"))
    labelled = texts.join(broadcast(sampled_labels), "doc_id").select("text", "toxic")
    sample = bounded_sample(
        materialize(labelled, "toxicity-labelled"), max_example_bytes
    )
    repartitioned = sample.repartition(
        documents.sparkSession.sparkContext.defaultParallelism
    )
    hashed = repartitioned.select(word_hashes(col("text")).alias("hashes"), "toxic")
    network = _train(
        materialize(hashed, "toxicity-examples"), kernel_sizes, steps, seed
    )

    score = toxicity_score(network, col("text")).alias("score")
    scored = (
        filter_by_doc_ids(texts, valid_labels)
        .select("doc_id", "lang", score)
        .join(valid_labels, "doc_id")
    )
    return ToxicityModel(
        network, materialize(calibrate_thresholds(scored), "toxicity-thresholds")
    )


def flag_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, the ``threshold`` for ``lang``, and a ``rejected`` flag.

    The score depends only on the text, which can be any length; null and empty texts score like a
    text with no known words. A score equal to the threshold is rejected. A null language, or one
    with too few labels, uses the default threshold. Duplicate rows are kept.
    """
    limit_arrow_batch_size(documents.sparkSession)
    rows = documents.drop("score", "threshold", "rejected").select(
        struct("*").alias("row")
    )
    scored = rows.withColumn("score", toxicity_score(model.network, col("row.text")))
    with_thresholds = scored.join(
        model.thresholds, col("row.lang") == col("lang"), "left"
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    rejected = (col("score") >= threshold).alias("rejected")
    return with_thresholds.select(
        "row.*", "score", threshold.alias("threshold"), rejected
    )


def toxicity_score(network: ConvNet, text: Column) -> Column:
    """Return the predicted probability that a text is toxic."""

    @arrow_udf("double")
    def predict(hashes: pa.Array) -> pa.Array:
        return pa.array(network.predict(hashes))

    return as_nondeterministic(predict)(word_hashes(text))


def word_hashes(text: Column) -> Column:
    """Return 32-bit hashes of each lowercased word and its stems."""
    return arrow_udf(_hash_words, "array<int>")(find_all_matches(lower(text), WORD))


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Find the ``threshold`` that maximizes F1 per ``lang``, given ``score`` and ``toxic``.

    Ties go to the threshold closest to the default.
    """
    toxic = col("toxic")
    row_count = col("count")
    cutoff = col("cut")
    percent = floor(col("score") * 100).alias("percent")
    histogram = scored.dropna(subset="lang").groupBy("lang", "toxic", percent).count()
    candidates = explode(sequence(*map(lit, CANDIDATE_PERCENTS)))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    rejected = col("percent") >= cutoff
    f1 = try_divide(
        2 * count_where(toxic & rejected), count_where(toxic) + count_where(rejected)
    )
    metrics = histogram.withColumn("cut", candidates).groupBy("lang", "cut")
    metrics = metrics.agg(
        f1.alias("f1"), least(count_where(toxic), count_where(~toxic)).alias("labels")
    )
    rank_key = struct("f1", -F.abs(cutoff - round(100 * DEFAULT_THRESHOLD)), cutoff)
    eligible = metrics.filter(col("labels") >= MIN_CALIBRATION_LABELS)
    return eligible.groupBy("lang").agg(
        (max_by(cutoff, rank_key) / 100).alias("threshold")
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    encoded = texts.flatten().dictionary_encode()
    vocab = encoded.dictionary
    forms = [
        vocab,
        *(pc.utf8_slice_codeunits(vocab, 0, length) for length in STEM_LENGTHS),
    ]
    hashes = np.stack(
        [hash_texts(form) + index for index, form in enumerate(forms)], axis=1
    )
    offsets = ragged.lengths_to_offsets(pc.list_value_length(texts).to_numpy()) * len(
        forms
    )
    return ragged.to_lists(
        hashes.astype(np.int32)[encoded.indices.to_numpy()].ravel(), offsets
    )


def _train(
    examples: DataFrame, kernel_sizes: Sequence[int], steps: int, seed: int
) -> ConvNet:
    network = ConvNet.initial(
        1 + len(STEM_LENGTHS), *_select_features(examples), kernel_sizes, seed
    )

    @arrow_udf("binary")
    def pack(hashes: pa.Array) -> pa.Array:
        return network.pack(hashes)

    packed = examples.select(xxhash64("hashes"), "toxic", pack("hashes"))
    table = packed.toDF("order", "toxic", "rows").toArrow()
    table = table.sort_by([("order", "ascending"), ("toxic", "ascending")])
    network.train(table["rows"], table["toxic"].to_numpy(), steps, seed)
    return network


def _select_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes to embed and the probability that each is predictive of toxicity."""
    occurrences = examples.select(
        "toxic", explode(array_distinct("hashes")).alias("bucket")
    )
    toxic_rows, total_rows = occurrences.agg(count_if("toxic"), count("*")).first()
    base_rate = (toxic_rows + 1) / (total_rows + 2)
    toxic_count = count_if("toxic")
    clean_count = count_if(~col("toxic"))
    log_odds = (
        toxic_count * math.log(_TELLING_PRECISION / base_rate)
        + clean_count * math.log((1 - _TELLING_PRECISION) / (1 - base_rate))
        + math.log(_TELLING_ODDS)
    )
    bucket_stats = occurrences.groupBy("bucket").agg(
        log_odds.alias("odds"), count("*").alias("texts")
    )
    is_selected = (col("odds") >= _MIN_LOG_ODDS) | (col("texts") >= _MIN_CONTEXT_TEXTS)
    table = bucket_stats.filter(is_selected).toArrow().sort_by("bucket")
    return table["bucket"].to_numpy(), sigmoid(table["odds"].to_numpy())
