"""Tests that packing preserves every document's token IDs and yields full, balanced sequences."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from feedstrata.llm.jobs import PACKING_TOKENIZER, build_packing_manifest
from feedstrata.llm.packing import Piece, balance_steps, fill_tiers, pack_documents
from feedstrata.llm.token_ids import encode_packed_ids
from tests.comparing import evaluate_expression, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/{PACKING_TOKENIZER}"


def encode_with_reference_tokenizer(
    tokenizer_file: str, texts: list[str | None]
) -> list[bytes]:
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts]
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, tokenizer_dir, name):
    fragments = [*" \n\t.,'aZ1éΣ́ ", "'S", "'re", "hello", "aaa", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(random.Random(seed).choices(fragments, k=30)) for seed in range(2000)
    ]
    letters = [chr(code_point) for code_point in range(0x41, 0x530)]
    texts += [
        "".join(random.Random(seed).choices(letters, k=3)) for seed in range(5000)
    ]
    texts += [f"{letter}!! x{letter}." for letter in letters]
    actual = evaluate_expression(
        spark, lambda text: encode_packed_ids(text, f"{tokenizer_dir}/{name}", 1), texts
    )
    assert actual == encode_with_reference_tokenizer(f"{tokenizer_dir}/{name}", texts)


def test_rejects_tokenizer_that_merges_across_word_boundaries(tmp_path):
    metaspace_tokenizer = Tokenizer(models.BPE({"▁": 0, "?": 1}, [], unk_token="?"))
    metaspace_tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    Path(tmp_path / "other.json").write_text(metaspace_tokenizer.to_str())
    with pytest.raises(ValueError, match="must split"):
        encode_packed_ids(None, str(tmp_path / "other.json"), 1)


def test_assigns_documents_to_length_tiers_and_fills_gaps_with_short_pieces():
    assert fill_tiers([19, 6, 4, 3, 5], [4, 8]) == {
        8: [
            [Piece(8, 0, 0)],
            [Piece(8, 0, 8)],
            [Piece(6, 1, 0), Piece(2, 0, 16)],
            [Piece(5, 4, 0), Piece(3, 3, 0)],
        ],
        4: [[Piece(4, 2, 0)], [Piece(1, 0, 18)]],
    }


def test_balances_sequence_cost_across_workers_in_each_step():
    steps = balance_steps(
        [[Piece(n, 0, 0)] for n in [3, 8, 1, 6, 5]], workers=2, per_worker=2
    )
    assignments = [
        [(worker, pieces[0].length) for worker, pieces in step] for step in steps
    ]
    assert assignments == [[(0, 8), (1, 6), (1, 5), (0, 3)], [(0, 1)]]


def test_packing_round_trips_documents_and_fills_sequences(spark, tokenizer_file):
    texts = [
        prose(seed, int(random.Random(seed).lognormvariate(4.5, 1.2)))
        for seed in range(600)
    ]
    corpus_df = documents(spark, enumerate(texts))
    packed_df = pack_documents(
        corpus_df, tokenizer_file, 1, workers=2, pool_bytes=250_000
    )
    pieces = packed_df.orderBy("doc_id", "start").collect()
    rebuilt_ids = [
        b"".join(p.ids for p in group)
        for _, group in groupby(pieces, lambda p: p.doc_id)
    ]
    assert rebuilt_ids == encode_with_reference_tokenizer(tokenizer_file, texts)

    underfilled_count, worker_loads = 0, Counter()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    for _, group in groupby(pieces, lambda piece: piece.sequence_id):
        sequence = list(group)
        *offsets, token_count = accumulate(
            [piece.length for piece in sequence], initial=0
        )
        assert [
            piece.offset for piece in sequence
        ] == offsets and token_count <= sequence[0].tier
        underfilled_count += token_count < sequence[0].tier
        worker_loads[sequence[0].step_id, sequence[0].worker] += sequence[0].tier
    pool_count = len({piece.sequence_id >> 32 for piece in pieces})
    assert underfilled_count <= pool_count and pool_count > 1
    assert {piece.tier for piece in pieces} == {512, 1024, 2048}
    assert len({(p.step_id, p.tier) for p in pieces}) == len(
        {p.step_id for p in pieces}
    )
    assert sum(load != 2048 for load in worker_loads.values()) <= 4 * pool_count

    repacked_df = pack_documents(
        corpus_df.repartition(5), tokenizer_file, 1, workers=2, pool_bytes=250_000
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(packed_df)


def test_preserves_all_token_ids_of_edge_case_rows(
    tokenizer_file, odd_documents, no_documents
):
    doc_ids, texts = zip(*make_edge_case_rows(), strict=True)
    encoded = zip(
        doc_ids, encode_with_reference_tokenizer(tokenizer_file, texts), strict=True
    )
    keyed_ids = [((doc_id, len(ids) // 4), ids) for doc_id, ids in encoded]
    position_counts = Counter()
    for piece in build_packing_manifest(odd_documents).collect():
        key, stop = (piece.doc_id, piece.doc_tokens), piece.start + piece.length
        assert piece.ids_crc32 == zlib.crc32(
            dict(keyed_ids)[key][4 * piece.start : 4 * stop]
        )
        position_counts.update((key, pos) for pos in range(piece.start, stop))
    assert position_counts == Counter(
        (key, pos) for key, _ in keyed_ids for pos in range(key[1])
    )
    assert build_packing_manifest(no_documents).collect() == []
