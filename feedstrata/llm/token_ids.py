"""Tokenization with the ``tokenizers`` library, encoding each distinct word once."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from tokenizers import Tokenizer

from feedstrata.llm import ragged
from feedstrata.llm.chunks import LETTERS, ChunkEncoder, is_unsplittable
from feedstrata.llm.merges import BYTE_SYMBOLS, MergeRules

ID_TYPE = np.dtype("<u4")

# Covers every type of chunk boundary.
_PROBE_TEXT = "It's one, two  and\n\n3 more.\nÉtés... (a.b), c "

# For longer words, the library merges faster than vectorized passes do.
_MAX_PLAIN_BYTES = 256

_CHUNKS_PER_CALL = 10_000


def encode_packed_ids(text: Column, tokenizer_file: str, eos_id: int) -> Column:
    """Encode text as token ids followed by ``eos_id``, packed as little-endian uint32.

    The tokenizer must be a BPE that splits on whitespace and between letters and punctuation,
    as byte-level and word-level BPEs do. Other tokenizers are rejected.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    _require_word_splitting(tokenizer_json)

    @arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = ChunkEncoder(_ChunkTokenizer(tokenizer_json))
        for texts in batches:
            ids, offsets = ragged.from_lists(encoder.encode(texts))
            ids_with_eos = np.insert(ids.astype(ID_TYPE), offsets[1:], eos_id)
            offsets += np.arange(len(offsets))
            yield ragged.to_bytes(
                ids_with_eos.view(np.uint8), offsets * ID_TYPE.itemsize
            )
        # The Python worker is reused and would otherwise retain the chunk cache's memory.
        del encoder
        pa.default_memory_pool().release_unused()

    return tokenize(coalesce(text, lit("")))


class _ChunkTokenizer:
    """Encodes chunks into the same token ids as the ``tokenizers`` library.

    Most distinct chunks are rare words of plain letters, where the library's per-word overhead
    dominates. A word-level BPE only lowercases such words and merges their bytes, so they take a
    vectorized fast path here.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        # Disable the library's word cache: distinct chunks gain nothing and it outlives the tokenizer.
        self._library.model._resize_cache(0)
        model = json.loads(tokenizer_json)["model"]
        self._plain_letters = self._letters_only_lowered(model)
        if self._plain_letters:
            vocab = model["vocab"]
            suffix = model["end_of_word_suffix"]
            self._rules = MergeRules.of_model(model)
            self._inner = np.array([vocab[symbol] for symbol in BYTE_SYMBOLS])
            self._final = np.array([vocab[symbol + suffix] for symbol in BYTE_SYMBOLS])

    def __call__(self, chunks: pa.StringArray) -> pa.ListArray:
        if not self._plain_letters:
            return self.by_library(chunks)
        words = pc.ascii_ltrim(chunks, " \n")
        is_plain = pc.match_substring_regex(words, rf"\A[{self._plain_letters}]+\z")
        is_plain = pc.and_(
            is_plain, pc.less_equal(pc.binary_length(words), _MAX_PLAIN_BYTES)
        )
        fast_path_ids = self._by_rules(pc.utf8_lower(words.filter(is_plain)))
        fallback_ids = self.by_library(chunks.filter(pc.invert(is_plain)))
        return ragged.interleave(
            is_plain.to_numpy(zero_copy_only=False), fast_path_ids, fallback_ids
        )

    def by_library(self, chunks: pa.StringArray) -> pa.ListArray:
        ids = []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL].to_pylist()
            encodings = self._library.encode_batch_fast(batch, add_special_tokens=False)
            ids += [encoding.ids for encoding in encodings]
        return pa.array(ids, pa.list_(pa.int32()))

    def _by_rules(self, words: pa.StringArray) -> pa.ListArray:
        data, offsets = ragged.from_bytes(words)
        symbols = self._inner[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final[data[last_indices]]
        return self._rules.apply(symbols, offsets)

    def _letters_only_lowered(self, model: dict) -> str:
        """Probe for letters that the library lowercases and byte-encodes without splitting a word."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_word_level = model.get("end_of_word_suffix") and not any(
            map(model.get, unsupported_options)
        )
        if normalizer is None or pre_tokenizer is None or not is_word_level:
            return ""

        def is_plain(letter: str, lowercase: str) -> bool:
            words = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f" a{letter}a\nb")
            )
            byte_encoded = "".join(BYTE_SYMBOLS[byte] for byte in lowercase.encode())
            return [word for word, _ in words] == [f"a{byte_encoded}a", "b"]

        pairs = zip(LETTERS, pc.utf8_lower(pa.array(LETTERS)).to_pylist(), strict=True)
        return "".join(
            letter for letter, lowercase in pairs if is_plain(letter, lowercase)
        )


def _require_word_splitting(tokenizer_json: str) -> None:
    tokenizer = _ChunkTokenizer(tokenizer_json)
    probe = pa.array([_PROBE_TEXT])
    added_token_spans_chunks = any(
        token["lstrip"] or token["rstrip"] or not is_unsplittable(token["content"])
        for token in json.loads(tokenizer_json)["added_tokens"]
    )
    if added_token_spans_chunks or ChunkEncoder(tokenizer).encode(
        probe
    ) != tokenizer.by_library(probe):
        raise ValueError(
            "The tokenizer must split texts at white space and punctuation."
        )
