"""Tests for the toxicity model's gradients, held-out accuracy and threshold calibration."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from feedstrata.llm.convnet import ConvNet
from feedstrata.llm.jobs import toxicity_scores
from feedstrata.llm.toxicity import calibrate_thresholds, fit_toxicity, flag_toxic
from tests.comparing import get_physical_plan, collect_sorted_rows, table
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    write_tables,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_text(doc_id: int) -> str:
    """Generate prose, inserting a synthetic toxic term when `doc_id` is a multiple of five."""
    words = prose(doc_id).split()
    rng = random.Random(doc_id)
    if doc_id % 5 == 0:
        toxic_term = rng.choice(["zorblax", "Quenchy"]) + rng.choice(
            ["", "s", "ing", str(doc_id)]
        )
        words.insert(rng.randrange(len(words)), toxic_term)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(n, make_text(n)) for n in range(500)])


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (9999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(corpus), table(spark, LABELS_SCHEMA, labels)
    )


def test_gradients_match_finite_differences():
    network = ConvNet.initial(2, np.arange(6), np.linspace(0, 1, 6), (1, 2, 3), seed=1)
    network.filter_bias[:] = 0.1
    texts = pa.array([[0, 1, 2, 3, 4, 9], [5, 2], []])
    targets = np.array([1, 0, 1])

    def compute_loss() -> float:
        return -np.log(np.abs(network.predict(texts) - 1 + targets)).mean()

    gradients = network.gradients(network.pack(texts), targets)
    for param, gradient in zip(network.parameters(), gradients, strict=True):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        param[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[max_index], rel=0.05
        )
        param[max_index] -= 1e-3


def test_wide_filters_learn_toxic_bigram_of_benign_words():
    rng = np.random.default_rng(0)
    texts = [[*rng.integers(2, 20, 6), n % 2, 1 - n % 2, 7] for n in range(400)]
    network = ConvNet.initial(1, np.arange(20), np.zeros(20), (1, 2, 3), seed=0)
    network.train(
        network.pack(pa.array(texts[:300])), np.arange(300) % 2, steps=400, seed=0
    )
    assert ((network.predict(pa.array(texts[300:])) > 0.5) == np.arange(100) % 2).all()


def test_classifies_unlabelled_texts_and_detects_toxicity_at_end_of_long_text(
    spark, corpus, model
):
    long_doc_df = documents(spark, [(1000, f"{prose(0, 100_000)} zorblaxes")])
    flagged_df = flag_toxic(corpus.filter("doc_id >= 300").union(long_doc_df), model)
    assert collect_sorted_rows(flagged_df.filter("rejected"), "doc_id") == [
        *zip(range(300, 500, 5)),
        (1000,),
    ]


def test_filtering_on_rejected_evaluates_scoring_udf_once(corpus, model):
    accepted_df = flag_toxic(corpus, model).filter("NOT rejected")
    assert get_physical_plan(accepted_df).count("ArrowEvalPython") == 1


def test_edge_case_rows_get_low_scores_and_keep_their_columns(
    model, odd_documents, no_documents
):
    flagged_df = flag_toxic(
        odd_documents.withColumn("lang", lit(None).cast("string")), model
    )
    rows = flagged_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and set(flagged_df.columns) == set(
        odd_documents.columns
    )
    assert all(
        0 < row.score < row.threshold == 0.3 and not row.rejected for row in rows
    )
    assert flag_toxic(no_documents, model).collect() == []


def test_per_language_thresholds_separate_classes(spark, corpus, model):
    scores = {
        "high": (0.625, 0.9),
        "low": (0.05, 0.205),
        "wide": (0.0, 1.0),
        None: (0.6, 0.9),
    }
    rows = [
        (lang, pair[toxic], toxic)
        for lang, pair in scores.items()
        for toxic in (False, True)
    ]
    rare_lang_rows = [("rare", 0.6, False), ("rare", 0.9, True)]
    thresholds_df = calibrate_thresholds(
        table(
            spark,
            "lang string, score double, toxic boolean",
            rows * 20 + rare_lang_rows,
        )
    )
    assert collect_sorted_rows(thresholds_df) == [
        ("high", 0.63),
        ("low", 0.2),
        ("wide", 0.3),
    ]

    strict_model = replace(
        model, thresholds=table(spark, "lang string, threshold double", [("en", 0.0)])
    )
    assert flag_toxic(corpus, strict_model).filter("NOT rejected").isEmpty()


def test_rejects_nothing_without_training_labels(spark, corpus):
    untrained_model = fit_toxicity(corpus, table(spark, LABELS_SCHEMA, []))
    assert flag_toxic(corpus, untrained_model).filter("rejected").isEmpty()


def test_held_out_labels_do_not_leak_into_scores(spark, corpus, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(500)]
    results = []
    for flip_labels in (False, True):
        rows = [
            (n, int((n % 5 == 0) != (flip_labels and held_out[n]))) for n in range(500)
        ]
        labels = table(spark, LABELS_SCHEMA, rows).toArrow()
        data_dir = write_tables(tmp_path, documents=corpus.toArrow(), labels=labels)
        results.append(collect_sorted_rows(toxicity_scores(spark, data_dir)))
    assert results[0] == results[1]
    expected = [(held_out[n], n % 5 == 0) for n in range(500)]
    assert [(row[1], row[3]) for row in results[0]] == expected
