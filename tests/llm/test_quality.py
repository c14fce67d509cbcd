"""Tests for the label model on simulated votes and the quality classifier on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from feedstrata.llm import quality_signals as signals
from feedstrata.llm.jobs import quality_scores
from feedstrata.llm.label_model import ABSTAIN, GOOD, JUNK, LabelModel
from feedstrata.llm.quality import fit_quality, score_quality
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose

# Synthetic corruptions that turn clean prose into low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(word for word in words if len(word) > 3),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:4] for _ in range(30)),
]


def make_mixed_quality_docs(doc_ids: range) -> list[tuple]:
    return [
        (n, prose(n) if n % 6 else TEXT_CORRUPTIONS[n // 6 % 4](prose(n).split()))
        for n in doc_ids
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.97, 0.6])
    accuracy_on_junk = np.array([0.9, 0.6, 0.8, 0.7, 0.45])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, JUNK),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_junk == pytest.approx(accuracy_on_junk, abs=0.05)


def test_labelling_functions_overlap_on_junk_and_abstain_on_short_or_unsegmented_text():
    texts = [
        prose(1),
        "too short",
        "漢字だけの文章には空白がありません。漢字だけの文章。\n" * 9,
    ]
    junk_texts = [corrupt(prose(1).split()) for corrupt in TEXT_CORRUPTIONS]
    clean_votes, short_votes, unsegmented_votes, *junk_votes = (
        signals.apply_labelling_functions(
            signals.Words.of(pa.array(texts + junk_texts))
        )
    )
    assert set(clean_votes) == {GOOD} and set(short_votes) == set(
        unsegmented_votes
    ) == {ABSTAIN}
    assert all((votes == JUNK).sum() >= 3 for votes in junk_votes)


def test_rejects_junk_and_keeps_prose_in_held_out_data(spark):
    model = fit_quality(
        documents(spark, make_mixed_quality_docs(range(400))), max_example_bytes=200_000
    )
    short_docs = [(1001, "Thanks."), (1003, "Call +1 555-0100 or write to us.")]
    scored_df = score_quality(
        documents(spark, make_mixed_quality_docs(range(600, 800)) + short_docs), model
    )
    assert collect_sorted_rows(scored_df.where("NOT keep"), "doc_id") == [
        *zip(range(600, 800, 6))
    ]


def test_single_class_corpus_is_not_split_into_two_classes(spark):
    clean_df = documents(spark, [(n, prose(n, n + 1)) for n in range(150)])
    junk_df = documents(spark, make_mixed_quality_docs(range(0, 600, 6)))
    assert score_quality(clean_df, fit_quality(clean_df)).where("NOT keep").isEmpty()
    assert score_quality(junk_df, fit_quality(junk_df)).where("keep").isEmpty()


def test_edge_case_rows_are_scored_and_blank_texts_score_zero(
    odd_documents, no_documents
):
    rows = score_quality(odd_documents, fit_quality(odd_documents)).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all((row.score == 0) == (not (row.text or "").strip()) for row in rows)
    assert all(row.keep for row in rows if row.doc_id in (None, -7))
    assert score_quality(no_documents, fit_quality(no_documents)).collect() == []


def test_predictions_agree_with_held_out_manual_labels(spark, sample_feed):
    labels_df = spark.read.parquet(f"{sample_feed}/labels.parquet")
    scored_pdf = quality_scores(spark, sample_feed).join(labels_df, "doc_id").toPandas()
    keep_rates = scored_pdf.groupby("quality")["keep"].mean()
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05
