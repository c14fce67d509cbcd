"""A byte-level BPE codec, loaded from a tokenizer file and applied to Arrow batches."""

import json
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from feedstrata.llm import ragged
from feedstrata.llm.chunks import is_unsplittable
from feedstrata.llm.lexicon import Lexicon
from feedstrata.llm.merges import BYTE_SYMBOLS, MergeRules

_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

# The byte-level pre-tokenizer regex; L is letters, N is digits and S is whitespace.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)


@dataclass(frozen=True)
class ByteCodec:
    """Encodes and decodes text using the vocabulary and merge rules from a tokenizer file."""

    word_pattern: re.Pattern
    special_pattern: re.Pattern
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    joinable: np.ndarray
    rules: MergeRules
    token_bytes: pa.BinaryArray

    @classmethod
    def from_file(cls, path: str) -> "ByteCodec":
        """Load a codec from a local file in the JSON format of the ``tokenizers`` library."""
        spec = json.loads(Path(path).read_text("utf-8"))
        _require_plain_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            token_id: bytes(_SYMBOL_TO_BYTE[c] for c in token)
            for token, token_id in vocabulary.items()
        }
        joinable = np.zeros((256, 256), bool)
        for left, right in {
            pair for token in id_to_bytes.values() for pair in zip(token, token[1:])
        }:
            joinable[left, right] = True
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        longest_first = sorted(special_ids, key=len, reverse=True)
        return cls(
            word_pattern=_compile_word_pattern(),
            special_pattern=re.compile(
                f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
            ),
            special_ids=special_ids,
            byte_ids=np.array([vocabulary[symbol] for symbol in BYTE_SYMBOLS]),
            joinable=joinable,
            rules=MergeRules.of_model(spec["model"]),
            token_bytes=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 2)
                ]
            ),
        )

    def split(self, chunks: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split chunks into a flat word array and per-chunk offsets. A special token is one word."""
        special_mask = pc.match_substring_regex(chunks, self._any_special()).to_pylist()
        words = [
            (
                self._split_around_special(chunk)
                if has_special
                else self.word_pattern.findall(chunk)
            )
            for chunk, has_special in zip(chunks.to_pylist(), special_mask, strict=True)
        ]
        flat_words = pa.array(list(chain.from_iterable(words)), pa.string())
        return flat_words, ragged.lengths_to_offsets(list(map(len, words)))

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Apply the merge rules to non-special words and return their token ids.

        Words are first split between bytes that are never adjacent in any token. No merge can
        cross these boundaries, and very long words then need far fewer passes.
        """
        data, offsets = ragged.from_bytes(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids_by_segment = self.rules.apply(self.byte_ids[data], boundaries)
        return ragged.concat_lists(ids_by_segment, np.searchsorted(boundaries, offsets))

    def encode_chunks(self, chunks: pa.StringArray, lexicon: Lexicon) -> pa.ListArray:
        """Return the token ids of each chunk. The lexicon must contain the special tokens."""
        words, offsets = self.split(chunks)
        in_lexicon, lexicon_ids = lexicon.look_up(words)
        ids_by_word = ragged.interleave(
            in_lexicon, lexicon_ids, self.merge(words.filter(~in_lexicon))
        )
        return ragged.concat_lists(ids_by_word, offsets)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each id list, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        empty_id = len(self.token_bytes) - 1
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = []
        for row_slice in ragged.slice_by_size(lengths, 1 << 20):
            flat_ids = pc.list_flatten(ids[row_slice]).fill_null(empty_id).to_numpy()
            tokens = self.token_bytes.take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            )
            data, offsets = ragged.from_bytes(tokens)
            text_bytes = ragged.to_bytes(
                data, offsets[ragged.lengths_to_offsets(lengths[row_slice])]
            )
            texts.append(
                pa.array(
                    [raw.decode(errors="replace") for raw in text_bytes.to_pylist()]
                )
            )
        return pa.concat_arrays([pa.array([], pa.string()), *texts])

    def _any_special(self) -> str:
        return "|".join(rf"\Q{token}\E" for token in self.special_ids) or r"\A\z"

    def _split_around_special(self, chunk: str) -> list[str]:
        parts = enumerate(self.special_pattern.split(chunk))
        words_by_part = (
            [part] if i % 2 else self.word_pattern.findall(part) for i, part in parts
        )
        return list(chain.from_iterable(words_by_part))


def _compile_word_pattern() -> re.Pattern:
    """Compile the word regex using the Unicode character classes from ``tokenizers``.

    Python uses a different Unicode version and would split recently added scripts differently.
    """
    all_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))

    def expand_class(character_class: str) -> str:
        class_filter = normalizers.Replace(Regex(f"[^{character_class}]+"), "")
        matching_chars = class_filter.normalize_str(all_chars)
        code_points = np.frombuffer(matching_chars.encode("utf-32-le"), "<i4")
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)

    return re.compile(
        _WORD_PATTERN_TEMPLATE.format(
            L=expand_class(r"\p{L}"), N=expand_class(r"\p{N}"), S=expand_class(r"\s")
        )
    )


def _require_plain_byte_level(spec: dict) -> None:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    special_tokens = spec["added_tokens"]
    unsupported_token_flags = ("lstrip", "rstrip", "single_word")
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not spec["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag] for token in special_tokens for flag in unsupported_token_flags
        )
        and all(is_unsplittable(token["content"]) for token in special_tokens)
    )
    if not is_supported:
        raise ValueError("Only plain byte-level BPE without a normalizer is supported.")
