"""A minimal acyclic transducer from words to their token ids (Mihov and Maurel, 2001).

Ids are emitted on the earliest arc that determines them. Many prefixes then have the same remaining
output, so their suffixes share states. The automaton is stored as one flat integer array, which
workers memory-map to share a single copy per machine.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from feedstrata.llm import ragged

# Arcs are labelled with a byte or with this marker, which leads to the single final state.
END_OF_WORD = 256
_LABEL_BITS = 9
_CELL_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class Lexicon:
    """Arcs sorted by ``keys`` (state and label), each with a target state and output token ids."""

    root: int
    keys: np.ndarray
    targets: np.ndarray
    id_offsets: np.ndarray
    ids: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[bytes, Sequence[int]]) -> "Lexicon":
        """Build the automaton bottom-up, deduplicating states with identical arcs."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            state_entries: list[tuple[bytes, tuple]], depth: int, num_emitted: int
        ) -> int:
            arcs = []
            for next_byte, group in groupby(
                state_entries, lambda entry: entry[0][depth : depth + 1]
            ):
                arc_entries = list(group)
                prefix_ids = commonprefix([ids for _, ids in arc_entries])
                target = (
                    build_state(arc_entries, depth + 1, len(prefix_ids))
                    if next_byte
                    else 0
                )
                arcs.append(
                    (
                        next_byte[0] if next_byte else END_OF_WORD,
                        target,
                        prefix_ids[num_emitted:],
                    )
                )
            return states.setdefault(tuple(sorted(arcs)), len(states))

        root = build_state(
            sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0
        )
        arcs = [(state_id, *arc) for state, state_id in states.items() for arc in state]
        return cls(
            root,
            np.array(
                [state << _LABEL_BITS | label for state, label, _, _ in arcs],
                _CELL_DTYPE,
            ),
            np.array([target for _, _, target, _ in arcs], _CELL_DTYPE),
            ragged.lengths_to_offsets([len(ids) for *_, ids in arcs]),
            np.array([token for *_, ids in arcs for token in ids], _CELL_DTYPE),
        )

    @classmethod
    def memory_map(cls, path: str) -> "Lexicon":
        """Memory-map a local file containing the output of ``to_bytes()``."""
        data = np.memmap(path, _CELL_DTYPE, "r")
        root, num_arcs = data[:2]
        return cls(
            int(root), *np.split(data[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1])
        )

    def to_bytes(self) -> bytes:
        """Serialise the automaton to bytes."""
        parts = [
            [self.root, len(self.keys)],
            self.keys,
            self.targets,
            self.id_offsets,
            self.ids,
        ]
        return np.concatenate(parts).astype(_CELL_DTYPE).tobytes()

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Run a vectorised lookup, returning a membership mask and the token ids of known words."""
        data, offsets = ragged.from_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        traversed_arcs = np.zeros(len(labels), np.int64)
        is_known = np.zeros(len(words), bool)
        active_words = np.arange(len(words) if len(self.keys) else 0)
        positions = offsets[active_words]
        states = np.full(len(active_words), self.root)
        while len(active_words):
            search_keys = states << _LABEL_BITS | labels[positions]
            arcs = np.minimum(
                np.searchsorted(self.keys, search_keys), len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == search_keys
            is_word_end = labels[positions] == END_OF_WORD
            traversed_arcs[positions] = arcs
            is_known[active_words[has_arc & is_word_end]] = True
            is_active = has_arc & ~is_word_end
            active_words = active_words[is_active]
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]
        lengths = np.diff(offsets)
        arcs = traversed_arcs[np.repeat(is_known, lengths)]
        output_offsets = ragged.lengths_to_offsets(
            self.id_offsets[arcs + 1] - self.id_offsets[arcs]
        )
        ids = self.ids[
            self.id_offsets[arcs][ragged.parent_indices(output_offsets)]
            + ragged.local_indices(output_offsets)
        ]
        word_offsets = output_offsets[ragged.lengths_to_offsets(lengths[is_known])]
        return is_known, ragged.to_lists(np.asarray(ids, np.int32), word_offsets)
