"""Split texts into chunks and cache their token ids, so repeated words are tokenised only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedstrata.llm import ragged

# Bytes of text split at a time, and chunks cached per task. Both only bound memory usage.
SLICE_BYTES = 4 << 20
MAX_CACHED_CHUNKS = 1 << 20

_WHITE_SPACE = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]
_MAY_END_SPACE = np.isin(np.arange(256), [space.encode()[-1] for space in _WHITE_SPACE])
_IS_BLANK = np.isin(np.arange(256), list(b" \n"))

_PUNCTUATION = '.,;:!?")#$%&*'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))

# Latin, Greek and Cyrillic letters that remain letters when lowercased. Each takes one or two
# UTF-8 bytes, and Unicode normalisation never combines two of them.
LETTERS = [
    chr(code_point) for code_point in range(0x530) if chr(code_point).lower().isalpha()
]


def _build_letter_end_table() -> np.ndarray:
    """Build a lookup table of whether each byte pair ends in one of the :data:`LETTERS`."""
    table = np.zeros((256, 256), bool)
    for *lead_bytes, last_byte in map(str.encode, LETTERS):
        table[lead_bytes or slice(None), last_byte] = True
    return table


_ENDS_IN_LETTER = _build_letter_end_table()


def is_unsplittable(token: str) -> bool:
    """Return True if no chunk boundary can fall inside the token, as special tokens require."""
    return set(token).isdisjoint([*_WHITE_SPACE, *_PUNCTUATION])


def split_chunks(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into roughly word-sized chunks and return them with per-text offsets.

    Boundaries go before a space or line feed that follows a word, and between a letter and common
    punctuation. Tokenizers that split on whitespace and between letters and punctuation never
    merge across these boundaries.
    """
    data, offsets = ragged.from_bytes(texts)
    candidates = np.flatnonzero((_IS_BLANK | _IS_PUNCTUATION)[data[2:]]) + 2
    is_space_after_word = (
        _IS_BLANK[data[candidates]] & ~_MAY_END_SPACE[data[candidates - 1]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        is_space_after_word
        | _ENDS_IN_LETTER[data[candidates - 2], data[candidates - 1]]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged.to_bytes(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class ChunkEncoder:
    """Encodes batches of texts, calling ``encode_chunks`` only for uncached chunks."""

    def __init__(self, encode_chunks: Callable[[pa.StringArray], pa.ListArray]) -> None:
        self._encode_chunks = encode_chunks
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        parts = [self._encode(part) for part in ragged.slice_texts(texts, SLICE_BYTES)]
        return pa.concat_arrays([self._ids[:0], *parts])

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self._chunks) > MAX_CACHED_CHUNKS:
            self._forget()
        chunks, offsets = split_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        cache_indices = (
            pc.index_in(dict_encoded.dictionary, self._chunks)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._chunks) + np.arange(
                len(cache_misses)
            )
            new_chunks = dict_encoded.dictionary.take(cache_misses)
            self._ids = pa.concat_arrays([self._ids, self._encode_chunks(new_chunks)])
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        return ragged.concat_lists(
            self._ids.take(cache_indices[dict_encoded.indices.to_numpy()]), offsets
        )

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )
