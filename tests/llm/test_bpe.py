"""Test byte-pair encoding against the tokenizers library, and the lexicon against a dict."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedstrata.llm.bpe import decode_documents, encode_documents
from feedstrata.llm.byte_codec import ByteCodec
from feedstrata.llm.chunks import ChunkEncoder
from feedstrata.llm.jobs import BYTE_TOKENIZER, PACKING_TOKENIZER, token_round_trip
from feedstrata.llm.lexicon import Lexicon
from tests.comparing import collect_sorted_rows, table
from tests.llm.corpora import make_edge_case_rows, write_tables

fragments = st.sampled_from([*" \n\t.,'a1é  ", "  ", "'ll", "the", "<|endoftext|>"])
texts = st.lists(fragments | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return ByteCodec.from_file(f"{tokenizer_dir}/{BYTE_TOKENIZER}")


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(f"{tokenizer_dir}/{BYTE_TOKENIZER}")


def encode_texts(codec: ByteCodec, input_texts: list[str]) -> list[list[int]]:
    lexicon = Lexicon.compile({b"<|endoftext|>": [50256], b" the": [262]})
    encoder = ChunkEncoder(lambda chunks: codec.encode_chunks(chunks, lexicon))
    return encoder.encode(pa.array(input_texts, pa.string())).to_pylist()


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(texts))
def test_encoding_matches_reference_for_arbitrary_text(codec, library, input_texts):
    assert encode_texts(codec, input_texts) == [
        library.encode(text).ids for text in input_texts
    ]


def test_encoding_matches_reference_for_unicode_scripts_and_long_word(codec, library):
    code_points = [
        code_point
        for code_point in range(0, 0x33500, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    long_word = "".join(random.Random(0).choices("etaoinshrdlu", k=20_000))
    input_texts = [
        " ".join(
            f"a{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points
        ),
        long_word,
    ]
    assert encode_texts(codec, input_texts) == [
        library.encode(text).ids for text in input_texts
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 3), max_size=3)
    ),
    st.lists(st.text("abé", max_size=6)),
)
def test_lexicon_lookup_matches_dict(entries, extra_words):
    lexicon = Lexicon.compile({word.encode(): ids for word, ids in entries.items()})
    words = [*extra_words, *entries]
    found_mask, ids = lexicon.look_up(pa.array(words, pa.string()))
    assert found_mask.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_lexicon_shares_suffix_states_and_is_memory_mapped(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"": [], b"ed": [8], b"ing": [9]}
    entries = {
        stem + suffix: [stem_id, *ids]
        for stem, stem_id in stems.items()
        for suffix, ids in suffixes.items()
    }
    (tmp_path / "words").write_bytes(Lexicon.compile(entries).to_bytes())
    lexicon = Lexicon.memory_map(str(tmp_path / "words"))
    assert isinstance(lexicon.keys, np.memmap)
    assert len(lexicon.keys) == len("wt" "alk" "ed" "ing") + 2
    assert lexicon.look_up(pa.array(["talking", "talki"]))[1].to_pylist() == [[2, 9]]


@pytest.mark.parametrize("min_share", [1e-6, 1.0])
def test_edge_case_rows_round_trip_regardless_of_lexicon_contents(
    codec, library, odd_documents, min_share
):
    rows = decode_documents(
        encode_documents(odd_documents, codec, min_share), codec
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (row.ids, row.decoded) == (
            library.encode(row.text or "").ids,
            row.text or "",
        )


def test_decoding_matches_reference_for_edge_case_ids(spark, codec, library):
    partial_char_ids = library.encode("😀").ids[:1]
    id_lists = [None, [], [None, 64, -1, 10**6], partial_char_ids]
    decoded_df = decode_documents(table(spark, "ids array<int>", zip(id_lists)), codec)
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "a",
        library.decode(id_lists[-1]),
    ]


def test_round_trip_job_reports_token_counts_and_digests(
    spark, library, odd_documents, no_documents, tmp_path
):
    def compute_count_and_digests(text: str) -> tuple:
        ids = np.array(library.encode(text).ids, "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result_df = token_round_trip(
        spark, write_tables(tmp_path, documents=odd_documents.toArrow())
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        (doc_id, *compute_count_and_digests(text or ""))
        for doc_id, text in make_edge_case_rows()
    )
    empty_data_dir = write_tables(tmp_path, documents=no_documents.toArrow())
    assert token_round_trip(spark, empty_data_dir).collect() == []


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        ByteCodec.from_file(f"{tokenizer_dir}/{PACKING_TOKENIZER}")
