"""Vectorised application of byte-pair encoding (BPE) merge rules."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from feedstrata.llm import ragged

# Byte-to-character mapping used in tokenizer files: printable bytes map to themselves, and the
# rest map to code points starting at 256.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_SYMBOLS = [
    chr(b if b in _PRINTABLE else 256 + _NON_PRINTABLE.index(b)) for b in range(256)
]


@dataclass(frozen=True)
class MergeRules:
    """Token id pairs in rank order, and the merged token id for each pair."""

    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def of_model(cls, model: dict) -> "MergeRules":
        """Build the merge rules from the ``model`` section of a tokenizer file."""
        vocab = model["vocab"]
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in rules], np.int64
        )
        return cls(
            pd.Index(pairs), np.array([vocab[a + b] for a, b in rules], np.int32)
        )

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge each word's token ids until no rule applies.

        Each pass merges all occurrences of the best-ranked pair in every unfinished word, from
        left to right.
        """
        symbols = symbols.astype(np.int32)
        word_ids = ragged.parent_indices(offsets)
        done_symbols = [symbols[:0]]
        done_word_ids = [word_ids[:0]]
        no_merge_rank = len(self.pairs)
        while len(symbols):
            word_ends = np.append(
                np.flatnonzero(word_ids[1:] != word_ids[:-1]), len(word_ids) - 1
            )
            bounds = np.append(0, word_ends + 1)
            ranks = self.pairs.get_indexer(
                symbols.astype(np.int64) << 32 | np.roll(symbols, -1)
            )
            ranks[ranks < 0] = ranks[word_ends] = no_merge_rank
            best_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = best_ranks != no_merge_rank
            done_symbols.append(symbols[~is_active])
            done_word_ids.append(word_ids[~is_active])
            merge_positions = _drop_overlaps(
                np.flatnonzero(is_active & (ranks == best_ranks))
            )
            symbols[merge_positions] = self.merged[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
        word_ids = np.concatenate(done_word_ids)
        token_ids = np.concatenate(done_symbols)[np.argsort(word_ids, kind="stable")]
        lengths = np.bincount(word_ids, minlength=len(offsets) - 1)
        return ragged.to_lists(token_ids, ragged.lengths_to_offsets(lengths))


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping merges, as in ``aaaa``, by keeping every other consecutive position."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]
