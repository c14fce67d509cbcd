"""Tests that winnowing matches a reference implementation and meets its detection guarantee."""

import random
import re
import struct

import pytest
import xxhash
from pyspark.sql.functions import col, size

from feedstrata.llm.__main__ import main
from feedstrata.llm.winnowing import (
    BASE,
    MODULUS,
    WORD,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)
from tests.comparing import evaluate_expression, get_physical_plan, table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_edge_case_rows, prose, write_tables


def selected_positions(text: str | None, k: int, window: int) -> list[int]:
    words = re.findall(WORD, (text or "").lower(), re.ASCII)
    word_hashes = [
        struct.unpack(">q", xxhash.xxh64_digest(w.encode(), 42))[0] % MODULUS
        for w in words
    ]
    if len(word_hashes) <= k:
        return [0] if word_hashes else []
    kgram_hashes, rolling_hash = [], 0
    for pos, word_hash in enumerate(word_hashes):
        outgoing_term = word_hashes[pos - k] * BASE**k if pos >= k else 0
        rolling_hash = (rolling_hash * BASE + word_hash - outgoing_term) % MODULUS
        kgram_hashes.append(rolling_hash)
    kgram_hashes = kgram_hashes[k - 1 :]
    starts = range(max(len(kgram_hashes) - window + 1, 1))
    spans = [range(start, min(start + window, len(kgram_hashes))) for start in starts]
    return sorted({min(reversed(span), key=kgram_hashes.__getitem__) for span in spans})


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (3, 7), (6, 2)])
def test_selects_rightmost_minimum_rolling_hash_in_each_window(spark, k, window):
    texts_with_ties = [" ".join(random.Random(n).choices("ab", k=n)) for n in range(40)]
    texts = [*EDGE_CASE_TEXTS, *texts_with_ties]
    actual = evaluate_expression(
        spark, lambda text: winnow(text, k, window)["position"], texts
    )
    assert actual == [selected_positions(text, k, window) for text in texts]


def test_detects_and_locates_shared_passage_of_guaranteed_length(spark):
    passages = [prose(n, 12) for n in range(60)]
    fingerprints = evaluate_expression(
        spark, winnow, [f"{prose(100, 30)} {p} {prose(101)}" for p in passages]
    )
    shifted_texts = [
        f"{prose(102, 7)}\n{passage.lower()} {prose(103)}" for passage in passages
    ]
    shifted_fingerprints = evaluate_expression(spark, winnow, shifted_texts)
    for original, shifted in zip(fingerprints, shifted_fingerprints, strict=True):
        matches = [
            (a, b)
            for a, hash_a in original
            for b, hash_b in shifted
            if hash_a == hash_b
        ]
        assert matches and all(a - 30 == b - 7 and 30 <= a < 42 for a, b in matches)


def test_jaccard_similarity_of_identical_disjoint_and_overlapping_texts(spark):
    overlapping_text = f"{prose(1, 300)} {prose(2, 300)}"
    pairs = [(prose(1), prose(1)), (None, ""), (prose(1), None), (prose(1), prose(2))]
    pairs_df = table(
        spark, "a string, b string", [*pairs, (prose(1, 600), overlapping_text)]
    )
    similarity_df = pairs_df.select(
        jaccard_similarity(winnow(pairs_df.a), winnow(pairs_df.b))
    )
    *boundary_scores, overlap_score = [row[0] for row in similarity_df.collect()]
    assert boundary_scores == [1, 1, 0, 0] and 0.2 < overlap_score < 0.45


def test_preserves_edge_case_rows_without_python_udf_or_shuffle(
    spark, odd_documents, no_documents
):
    fingerprinted_df = fingerprint_documents(odd_documents)
    assert fingerprinted_df.columns == odd_documents.columns
    assert (
        fingerprinted_df.filter(size("fingerprint") > 0).count()
        == len(make_edge_case_rows()) - 3
    )
    assert fingerprint_documents(no_documents).collect() == []
    generated_df = spark.range(9).select(col("id").cast("string").alias("text"))
    assert not re.findall(
        "Python|Arrow|Exchange", get_physical_plan(fingerprint_documents(generated_df))
    )


def test_fingerprint_job_runs_from_cli(spark, odd_documents, tmp_path):
    data_dir = write_tables(tmp_path, documents=odd_documents.toArrow())
    main(["document_fingerprints", f"--data={data_dir}", f"--output={tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(make_edge_case_rows())
