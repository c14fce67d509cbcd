"""Hierarchical packing of documents into training sequences of several context lengths.

Each document is assigned to the shortest tier it fits in. Tiers are packed from longest to
shortest, and unused space in a tier's sequences is filled from the shorter tiers. Each tier's
sequences are then grouped into training steps by attention cost and balanced across the
data-parallel workers to avoid stragglers (based on Yao et al., 2025).

Spark hash-partitions the corpus into pools of bounded size, which are packed independently. Token
ids are shuffled once, and each pool has at most one partially filled sequence.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedstrata.llm import ragged
from feedstrata.llm.corpus import assign_blocks, limit_arrow_batch_size
from feedstrata.llm.token_ids import ID_TYPE, encode_packed_ids

_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
    "worker",
)

# Sequence and step ids store the pool number in their high bits, shifted left by this amount.
_POOL_SHIFT = 32


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids. Pieces sort by length."""

    length: int
    document: int
    start: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    workers: int = 8,
    pool_bytes: int = 16 << 20,
) -> DataFrame:
    """Pack all documents, each followed by ``eos_id``, and return one row per piece.

    Each row has ``doc_id``, the piece's ``start`` and ``length`` within the document, the
    document's token count ``doc_tokens``, the token ``ids`` (little-endian uint32), and the piece's
    ``offset`` within ``sequence_id``. Sequences are filled contiguously with up to ``tier`` tokens.
    All sequences in a ``step_id`` share a tier, and each ``worker`` gets as many tokens as the
    longest tier holds; only the last step of a tier in a pool may be incomplete. Sequence and step
    ids are unique but not consecutive.

    A null or empty text is encoded as just ``eos_id``. A document that exceeds the longest tier is
    split into full sequences and a remainder. Duplicate rows and rows with a null id are all
    packed. Pieces of equal length are taken in ``doc_id`` order.
    """
    tiers = sorted(set(tiers))
    if (
        not tiers
        or tiers[0] < 1
        or workers < 1
        or any(tiers[-1] % tier for tier in tiers)
    ):
        raise ValueError(
            "Give at least one worker, and tiers that divide the longest one."
        )
    limit_arrow_batch_size(documents.sparkSession)
    pools, _ = assign_blocks(documents, pool_bytes)
    ids = encode_packed_ids(col("text"), tokenizer_file, eos_id)
    tokenised = pools.select("block", col("doc_id").cast("long"), ids.alias("ids"))

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, tiers, workers)

    schema = ", ".join(
        ["doc_id long", *(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"]
    )
    return tokenised.groupBy("block").applyInArrow(pack, schema)


def fill_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into sequences by tier. ``tiers`` must be ascending."""
    max_tier = tiers[-1]
    sequences = {tier: [] for tier in tiers}
    pending = []
    for doc_index, length in enumerate(lengths):
        num_full, remainder = divmod(length, max_tier)
        sequences[max_tier] += [
            [Piece(max_tier, doc_index, i * max_tier)] for i in range(num_full)
        ]
        if remainder:
            pending.append(Piece(remainder, doc_index, length - remainder))
    pending.sort()
    while pending:
        tier = tiers[bisect_left(tiers, pending[-1].length)]
        sequences[tier].append(_fill_sequence(pending, tier))
    return sequences


def balance_steps(
    sequences: Sequence[list[Piece]], workers: int, per_worker: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Yield training steps as lists of (worker, sequence) pairs.

    Sequences are sorted by attention cost and assigned to workers in snake order.
    """
    by_cost = sorted(
        sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
    )
    worker_order = [*range(workers), *reversed(range(workers))]
    for start in range(0, len(by_cost), workers * per_worker):
        step = by_cost[start : start + workers * per_worker]
        yield [
            (worker_order[i % len(worker_order)], pieces)
            for i, pieces in enumerate(step)
        ]


def _fill_sequence(pending: list[Piece], capacity: int) -> list[Piece]:
    """Greedily pop the longest pieces that fit, then split the shortest to fill the sequence.

    The remainder of a split piece is still the shortest, so splits affect few documents.
    """
    sequence = []
    while capacity and pending:
        num_fitting = bisect_left(pending, (capacity + 1,))
        piece = pending.pop(max(num_fitting - 1, 0))
        if not num_fitting:
            insort(
                pending,
                Piece(piece.length - capacity, piece.document, piece.start + capacity),
            )
            piece = piece._replace(length=capacity)
        sequence.append(piece)
        capacity -= piece.length
    return sequence


def _pack_pool(pool: pa.Table, tiers: Sequence[int], workers: int) -> pa.Table:
    pool = pool.sort_by([("doc_id", "descending"), ("ids", "descending")])
    data, byte_offsets = ragged.from_bytes(pool["ids"])
    lengths = (np.diff(byte_offsets) // ID_TYPE.itemsize).tolist()
    sequence_id = step_id = pool["block"][0].as_py() << _POOL_SHIFT
    rows, chunks = [], []
    for tier, sequences in fill_tiers(lengths, tiers).items():
        for step in balance_steps(sequences, workers, tiers[-1] // tier):
            for worker, pieces in step:
                offset = 0
                for length, doc_index, start in pieces:
                    placement = (sequence_id, offset, tier, step_id, worker)
                    rows.append(
                        (doc_index, start, length, lengths[doc_index], *placement)
                    )
                    byte_start = byte_offsets[doc_index] + start * ID_TYPE.itemsize
                    chunks.append(
                        data[byte_start : byte_start + length * ID_TYPE.itemsize]
                    )
                    offset += length
                sequence_id += 1
            step_id += 1
    doc_indices, *numeric_cols = np.array(rows, np.int64).T
    ids = ragged.to_bytes(
        np.concatenate(chunks), ragged.lengths_to_offsets(list(map(len, chunks)))
    )
    return pa.table(
        [pool["doc_id"].take(doc_indices), *numeric_cols, ids],
        ["doc_id", *_NUMERIC_COLUMNS, "ids"],
    )
