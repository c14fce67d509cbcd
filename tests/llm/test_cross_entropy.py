"""Test cross-entropy difference scores against two in-memory reference n-gram models."""

import math
from collections import Counter

import pytest
import regex

from feedstrata.llm.cross_entropy import cross_entropy_difference
from feedstrata.llm.jobs import target_likeness
from tests.comparing import assert_same_rows, collect_sorted_rows, table
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    write_tables,
)

SCORES_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"
TOKEN_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+|[^ \t-\r\p{L}\p{M}\p{N}]+")


def expected_scores(
    rows: list[tuple], target_texts: list[str], order: int
) -> list[tuple]:
    token_counts = Counter(
        token for text in target_texts for token in TOKEN_PATTERN.findall(text.lower())
    )
    vocab_size = 3 + sum(count > 1 for count in token_counts.values())

    def extract_windows(text: str) -> list[tuple]:
        tokens = [
            token if token_counts[token] > 1 else "UNKNOWN"
            for token in TOKEN_PATTERN.findall(text.lower())
        ]
        padded = ["START"] * order + tokens + ["END"]
        return [
            tuple(padded[start : start + order]) for start in range(len(tokens) + 2)
        ]

    def count_ngrams(*texts: str) -> Counter:
        return Counter(
            window[n:]
            for text in texts
            for window in extract_windows(text)
            for n in range(order + 1)
        )

    corpora = [target_texts, [text or "" for _, text in rows]]
    models = [count_ngrams(*corpus) for corpus in corpora]

    def compute_loss(text: str, corpus: list[str], model: Counter) -> float:
        held_out_counts = count_ngrams(text) if text in corpus else Counter()
        scale = min(counts[()] for counts in models) / model[()]
        token_losses = []
        for window in extract_windows(text)[1:]:
            prob = 1 / vocab_size
            for ngram in (window[n:] for n in reversed(range(order))):
                count, context_count = (
                    scale * (model[key] - held_out_counts[key])
                    for key in (ngram, ngram[:-1])
                )
                prob = (count + 100 * prob) / (context_count + 100)
            token_losses.append(-math.log2(prob))
        return sum(token_losses) / len(token_losses)

    losses = [
        [
            compute_loss(text or "", *corpus_and_model)
            for corpus_and_model in zip(corpora, models)
        ]
        for _, text in rows
    ]
    return [
        (
            doc_id,
            len(extract_windows(text or "")) - 2,
            target_loss,
            background_loss,
            target_loss - background_loss,
        )
        for (doc_id, text), (target_loss, background_loss) in zip(
            rows, losses, strict=True
        )
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 10**6), (2, 20_000), (3, 90_000)]
)
def test_sharded_scores_match_reference_models(spark, order, block_bytes):
    rows = make_edge_case_rows() + [(n, prose(min(n, 40))) for n in range(10, 70)]
    target_texts = [prose(n) for n in range(30, 50)] + ["", "ab ab ab"]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    target_df = with_conflicting_columns(documents(spark, enumerate(target_texts)))
    scores_df = cross_entropy_difference(
        corpus_df, target_df, order, block_bytes=block_bytes
    )
    assert_same_rows(
        scores_df,
        table(spark, SCORES_SCHEMA, expected_scores(rows, target_texts, order)),
    )


def test_vocabulary_over_one_million_words_is_not_truncated(spark):
    lines = [
        " ".join(f"w{n}" for n in range(start, start + 1000))
        for start in range(0, 1_100_000, 1000)
    ]
    target_texts = [*lines, *lines, "once"]
    rows = list(
        enumerate([*lines[::100], "w7 w8 w9", "w9 w8 w7", "once never nowhere"])
    )
    scores_df = cross_entropy_difference(
        documents(spark, rows), documents(spark, enumerate(target_texts))
    )
    assert_same_rows(
        scores_df, table(spark, SCORES_SCHEMA, expected_scores(rows, target_texts, 2))
    )


@pytest.mark.parametrize(("order", "short_ids"), [(1, 5), (2, 0), (3, 20)])
def test_scores_are_independent_of_short_id_limit(spark, monkeypatch, order, short_ids):
    monkeypatch.setattr("feedstrata.llm.cross_entropy.SHORT_IDS", short_ids)
    rows = make_edge_case_rows() + [(n, prose(min(n, 40))) for n in range(10, 70)]
    target_texts = [prose(n) for n in range(30, 50)] + ["", "ab ab ab"]
    target_df = documents(spark, enumerate(target_texts)).select("text")
    scores_df = cross_entropy_difference(
        documents(spark, rows), target_df, order, block_bytes=5_000
    )
    assert_same_rows(
        scores_df,
        table(spark, SCORES_SCHEMA, expected_scores(rows, target_texts, order)),
    )


def test_unlabelled_prose_scores_lower_than_boilerplate(spark, tmp_path):
    # Format every fourth text as a navigation menu to simulate boilerplate.
    rows = [
        (n, prose(n).replace(" ", " | ") if n % 4 == 0 else prose(n))
        for n in range(200)
    ]
    labels_df = table(
        spark, "doc_id long, quality int", [(n, int(n % 4 > 0)) for n in range(100)]
    )
    data_dir = write_tables(
        tmp_path, documents=documents(spark, rows).toArrow(), labels=labels_df.toArrow()
    )
    scores = collect_sorted_rows(
        target_likeness(spark, data_dir).filter("doc_id >= 100"), "score", "doc_id"
    )
    assert [doc_id % 4 == 0 for _, doc_id in scores] == [False] * 75 + [True] * 25


def test_empty_target_scores_zero_and_empty_corpus_returns_no_rows(spark, no_documents):
    documents_df = documents(spark, [(1, prose(1)), (2, None)])
    assert collect_sorted_rows(
        cross_entropy_difference(documents_df, no_documents), "score"
    ) == [(0,), (0,)]
    assert cross_entropy_difference(no_documents, documents_df).collect() == []
