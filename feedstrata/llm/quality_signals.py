"""Quality classifier inputs for a batch of texts: labelling function votes and hashed features."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feedstrata.llm import ragged
from feedstrata.llm.label_model import ABSTAIN, GOOD, JUNK
from feedstrata.llm.learning import hash_texts

FEATURE_BITS = 18

# Added to the word count when normalizing features, so that short texts give weak evidence.
DAMPING_WORDS = 4

# Letters, optionally hyphenated, quoted or bracketed, with at most one trailing punctuation mark.
_PLAIN_WORD = r"""^[("'«„“¡¿]?[\pL\pM]+([-'’][\pL\pM]+)*[)"'»“”]?[.,;:!?]?[)"'»“”]?$"""

# No letters or digits, or consecutive symbols other than ordinary punctuation.
_SYMBOLIC_WORD = r"""^[^\pL\pN]+$|[^\pL\pM\pN.,;:()"'«»„“”’]{2}"""

# A higher mean word length indicates a script that is written without spaces.
_MAX_MEAN_WORD_LENGTH = 20


@dataclass(frozen=True)
class Words:
    """Whitespace-delimited words of a batch of texts. All fields except ``counts`` are per word."""

    counts: np.ndarray
    text: np.ndarray
    spelling: np.ndarray
    length: np.ndarray
    plain: np.ndarray
    cased: np.ndarray
    capitals: np.ndarray
    symbolic: np.ndarray
    echoed: np.ndarray
    repeated_pair: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts into words, computing properties once per distinct word."""
        word_lists = pc.utf8_split_whitespace(texts)
        non_empty = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        vocab = encoded.dictionary
        codes = encoded.indices.to_numpy().astype(np.int64)

        def gather(values: pa.Array) -> np.ndarray:
            return values.to_numpy(zero_copy_only=False)[codes]

        lowercase = pc.utf8_lower(vocab)
        length = gather(pc.utf8_length(vocab))
        word_keys = text_indices * (len(vocab) + 1) + codes
        bigram_keys = word_keys * (len(vocab) + 1) + _lag(codes + 1, text_indices, 1)
        return cls(
            counts=np.bincount(text_indices, minlength=len(texts)),
            text=text_indices,
            spelling=hash_texts(lowercase)[codes],
            length=length,
            plain=gather(pc.match_substring_regex(vocab, _PLAIN_WORD)),
            cased=gather(pc.utf8_is_lower(lowercase)),
            capitals=gather(pc.utf8_is_upper(vocab)) & (length > 1),
            symbolic=gather(pc.match_substring_regex(vocab, _SYMBOLIC_WORD)),
            echoed=sum(
                _lag(codes + 1, text_indices, offset) == codes + 1 for offset in (1, 2)
            )
            > 0,
            repeated_pair=pd.Index(bigram_keys).duplicated(),
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values for each text, returning 0 for texts with no words."""
        return np.bincount(self.text, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def prose(self) -> np.ndarray:
        """Return a mask of the words that look like ordinary prose."""
        return self.plain & ~self.capitals & ~self.echoed


@dataclass(frozen=True)
class LabellingFunction:
    """Votes on a text by its fraction of flagged words, abstaining between the two thresholds."""

    name: str
    objects_to: Callable[[Words], np.ndarray]
    good_below: float
    junk_above: float
    min_words: int = 5


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", lambda words: words.symbolic, 0.1, 0.3),
    LabellingFunction("shouting", lambda words: words.capitals, 0.2, 0.5),
    LabellingFunction("echoes", lambda words: words.echoed, 0.15, 0.35),
    LabellingFunction(
        "repeated phrases", lambda words: words.repeated_pair, 0.3, 0.6, min_words=10
    ),
    LabellingFunction(
        "little prose", lambda words: ~words.prose(), 0.25, 0.45, min_words=10
    ),
    LabellingFunction(
        "no function words",
        lambda words: (words.cased | words.symbolic)
        & ~(words.prose() & (words.length <= 3)),
        0.9,
        0.96,
        min_words=20,
    ),
)


def apply_labelling_functions(words: Words) -> np.ndarray:
    """Return the label matrix, with a row per text and a column per labelling function."""
    is_space_delimited = words.mean(words.length) <= _MAX_MEAN_WORD_LENGTH
    columns = []
    for lf in LABELLING_FUNCTIONS:
        flagged_ratio = words.mean(lf.objects_to(words))
        eligible = is_space_delimited & (words.counts >= lf.min_words)
        conditions = [
            ~eligible,
            flagged_ratio < lf.good_below,
            flagged_ratio > lf.junk_above,
        ]
        columns.append(np.select(conditions, [ABSTAIN, GOOD, JUNK], ABSTAIN))
    return np.stack(columns, axis=1).astype(np.int8)


def hashed_features(words: Words) -> list[np.ndarray]:
    """Return per-word hash buckets for each feature: spelling, shape, shape bigram, repetition."""
    flags = (words.plain, words.capitals, words.symbolic, words.length <= 3)
    shape = 1 + sum(flag << bit for bit, flag in enumerate(flags))
    shape_bigram = shape << 8 | _lag(shape, words.text, 1)
    features = (
        words.spelling,
        shape,
        shape_bigram,
        words.echoed << 1 | words.repeated_pair,
    )
    shift = np.uint64(64 - FEATURE_BITS)
    return [
        (pd.util.hash_array(values ^ (feature_index << 32)) >> shift).astype(np.int32)
        for feature_index, values in enumerate(features)
    ]


def feature_vectors(words: Words) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's sparse feature vector as bucket indices and values."""
    keys = np.concatenate(
        [words.text << FEATURE_BITS | feature for feature in hashed_features(words)]
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_indices, buckets = np.divmod(keys, 1 << FEATURE_BITS)
    offsets = np.searchsorted(text_indices, np.arange(len(words.counts) + 1))
    values = (counts / (words.counts[text_indices] + DAMPING_WORDS)).astype(np.float32)
    return ragged.to_lists(buckets.astype(np.int32), offsets), ragged.to_lists(
        values, offsets
    )


def linear_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Return the dot product of each text's feature vector with the weights."""
    word_scores = sum(weights[buckets] for buckets in hashed_features(words))
    return np.bincount(words.text, word_scores, len(words.counts)) / (
        words.counts + DAMPING_WORDS
    )


def _lag(values: np.ndarray, text_indices: np.ndarray, offset: int) -> np.ndarray:
    """Lag values by ``offset`` words within each text, padding with 0."""
    shifted = np.zeros_like(values)
    shifted[offset:] = np.where(
        text_indices[offset:] == text_indices[:-offset], values[:-offset], 0
    )
    return shifted
