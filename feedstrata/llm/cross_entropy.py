"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is estimated from a target corpus and a background model from all documents. Both
use the same vocabulary, order and smoothing, with counts scaled to the same corpus size. A
document's score is its mean per-token target loss minus its mean per-token background loss.

The vocabulary and n-gram counts are complete and stay distributed. Texts are partitioned into
blocks. Each block first looks up its rare tokens in the sharded vocabulary, then sends its distinct
n-grams and partial counts to the shards that own them. The shards aggregate the counts and return
the target and background totals, which the block uses to score its documents. A token or n-gram is
shuffled once per block regardless of frequency, so common words and duplicates cause no hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from feedstrata.llm import ragged
from feedstrata.llm.corpus import assign_blocks, limit_arrow_batch_size, text_or_empty
from feedstrata.llm.expressions import find_all_matches
from feedstrata.storage.tables import materialize

TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"

# The most frequent tokens are encoded as short ids, purely to reduce shuffle size. All other
# vocabulary tokens are identified by their hashes and counted in the same way.
_ID_BITS = 18
_START, _END, _UNKNOWN = 1, 2, 3
SHORT_IDS = (1 << _ID_BITS) - _UNKNOWN - 1

# An n-gram of short ids is keyed by its bit-packed ids. Other n-grams and whole texts are keyed by
# this flag plus a 62-bit hash.
_HASHED_FLAG = 1 << 62
MAX_ORDER = 3

_TARGET_BLOCK = -1
_LOOKUP_REQUEST_SCHEMA = "shard long, block long, tokens binary"
_LOOKUP_RESULT_SCHEMA = "block long, shard long, known binary"
_COUNTS_SCHEMA = "shard long, block long, gaps binary, counts binary"
_TOTALS_SCHEMA = "block long, shard long, target binary, background binary"
_SCORES_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    order: int = 2,
    prior_weight: float = 100.0,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Score each document against the ``target`` corpus; lower scores mean greater similarity.

    Returns ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and the loss difference
    ``score``, with losses in bits per token. Tokens are lowercased words and runs of punctuation.
    Those occurring fewer than twice in the target, regardless of its size, map to one unknown token.
    Each order is smoothed with ``prior_weight`` pseudo-counts from the next lower order.

    Scoring is leave-one-out: a document's own counts are subtracted from the background, and from
    the target if it contains the same text. The end marker is also predicted, so null and empty
    texts get a score. Duplicate rows are counted and preserved. An empty target gives scores of 0.
    """
    if not 1 <= order <= MAX_ORDER or prior_weight <= 0:
        raise ValueError(
            f"The order must be 1 to {MAX_ORDER}, and the prior weight positive."
        )
    limit_arrow_batch_size(documents.sparkSession)
    target_columns = [
        monotonically_increasing_id().alias("doc_id"),
        text_or_empty().alias("text"),
    ]
    target = materialize(target.select(target_columns), "target-texts")
    vocabulary = _build_vocabulary(target)
    common_tokens = _collect_common_tokens(vocabulary)
    partitioned_docs, num_blocks = assign_blocks(documents, block_bytes)
    partitioned_target, num_target_blocks = assign_blocks(target, block_bytes)
    steps = _Steps(
        order,
        prior_weight,
        vocabulary.count() + _UNKNOWN,
        num_blocks + num_target_blocks,
    )

    by_block = _encode_texts(partitioned_docs, common_tokens).groupBy("block")
    target_by_block = _encode_texts(partitioned_target, common_tokens).groupBy("block")
    known_tokens = _find_known_tokens(by_block, vocabulary, steps)
    target_known_tokens = _find_known_tokens(target_by_block, vocabulary, steps)
    background_counts = by_block.cogroup(known_tokens.groupBy("block")).applyInArrow(
        lambda texts, lookup_results: steps.count_block(texts, lookup_results),
        _COUNTS_SCHEMA,
    )
    target_counts = target_by_block.cogroup(
        target_known_tokens.groupBy("block")
    ).applyInArrow(
        lambda texts, lookup_results: steps.count_target(texts, lookup_results),
        _COUNTS_SCHEMA,
    )
    totals = (
        background_counts.union(target_counts)
        .groupBy("shard")
        .applyInArrow(_sum_shard_counts, _TOTALS_SCHEMA)
    )
    shard_results = totals.unionByName(known_tokens, allowMissingColumns=True)
    cogrouped = by_block.cogroup(shard_results.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda texts, results: steps.score_block(texts, results), _SCORES_SCHEMA
    )


def _token_hashes() -> Column:
    return transform(
        find_all_matches(lower("text"), TOKEN), lambda token: xxhash64(token)
    )


def _build_vocabulary(target: DataFrame) -> DataFrame:
    """Return the ``token`` hash and ``count`` of each token seen at least twice in the target."""
    counts = (
        target.select(explode(_token_hashes()).alias("token")).groupBy("token").count()
    )
    return materialize(counts.where(col("count") >= 2), "target-tokens")


def _collect_common_tokens(vocabulary: DataFrame) -> pd.Index:
    """Collect the hashes of the tokens that get short ids, most frequent first."""
    common_tokens = vocabulary.orderBy(desc("count"), "token").limit(SHORT_IDS)
    return pd.Index(common_tokens.toArrow()["token"].to_numpy())


def _encode_texts(partitioned_docs: DataFrame, common_tokens: pd.Index) -> DataFrame:
    """Encode each text as token ``ids`` with start and end markers, plus a full-text hash ``key``.

    Tokens without a short id get an unknown placeholder, and ``rare`` stores their hashes in order.
    """

    @arrow_udf("ids binary, rare binary")
    def encode(texts: pa.Array) -> pa.Array:
        id_chunks = [pa.array([], pa.binary())]
        rare_chunks = [pa.array([], pa.binary())]
        for batch in ragged.slice_by_size(
            pc.list_value_length(texts).to_numpy(), 1 << 19
        ):
            tokens, offsets = ragged.from_lists(texts[batch])
            id_offsets = offsets + 2 * np.arange(len(offsets))
            ids = np.full(id_offsets[-1], _END)
            ids[id_offsets[:-1]] = _START
            token_positions = (
                np.arange(len(tokens)) + 2 * ragged.parent_indices(offsets) + 1
            )
            ranks = common_tokens.get_indexer(tokens)
            ids[token_positions] = _UNKNOWN + 1 + ranks
            id_chunks.append(ragged.to_varints(ids, id_offsets))
            rare_chunks.append(
                _pack_hashes(
                    tokens[ranks < 0], ragged.lengths_to_offsets(ranks < 0)[offsets]
                )
            )
        columns = [pa.concat_arrays(id_chunks), pa.concat_arrays(rare_chunks)]
        return pa.StructArray.from_arrays(columns, ["ids", "rare"])

    text_key = shiftrightunsigned(xxhash64("text"), 2).bitwiseOR(_HASHED_FLAG)
    encoded = partitioned_docs.withColumns(
        {"tokens": encode(_token_hashes()), "key": text_key}
    )
    return encoded.select("block", col("doc_id").cast("long"), "tokens.*", "key")


def _find_known_tokens(
    by_block: GroupedData, vocabulary: DataFrame, steps: "_Steps"
) -> DataFrame:
    """Look up rare tokens in the vocabulary, returning membership flags per block and shard."""
    requests = by_block.applyInArrow(
        lambda texts: steps.ask_block(texts), _LOOKUP_REQUEST_SCHEMA
    )
    sharded_vocab = vocabulary.select(
        pmod("token", lit(steps.shards)).alias("shard"), "token"
    )
    return (
        requests.groupBy("shard")
        .cogroup(sharded_vocab.groupBy("shard"))
        .applyInArrow(_look_up_tokens, _LOOKUP_RESULT_SCHEMA)
    )


@dataclass(frozen=True)
class _Steps:
    """Executor-side lookup, counting and scoring steps for a block of encoded texts."""

    order: int
    prior_weight: float
    distinct_ids: int
    shards: int

    def ask_block(self, texts: pa.Table) -> pa.Table:
        tokens = np.unique(_unpack_hashes(texts["rare"])[0])
        sort_order, shards, offsets = self._by_shard(tokens, tokens)
        block = np.full(len(shards), texts["block"][0].as_py())
        columns = [shards, block, _pack_hashes(tokens[sort_order], offsets)]
        return pa.table(columns, ["shard", "block", "tokens"])

    def count_block(self, texts: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return self._counts(texts, lookup_results, texts["block"][0].as_py())

    def count_target(self, texts: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return self._counts(texts, lookup_results, _TARGET_BLOCK)

    def score_block(self, texts: pa.Table, shard_results: pa.Table) -> pa.Table:
        ids, offsets = self._ids(
            texts, shard_results.filter(shard_results["known"].is_valid())
        )
        text_indices = ragged.parent_indices(offsets)
        keys, slots = [], []
        for key_group in self._keys(ids, offsets, texts):
            codes, distinct_keys = pd.factorize(key_group, sort=True)
            slots.append((codes + sum(map(len, keys))).astype(np.int32))
            keys.append(distinct_keys)
        *ngram_slots, text_slots = slots
        doc_counts_by_order = [
            _occurrence_counts(text_indices << 32 | slot) for slot in ngram_slots
        ]
        keys = np.concatenate(keys)
        sort_order, _, _ = self._by_shard(keys, pd.util.hash_array(keys))

        shard_results = shard_results.filter(shard_results["known"].is_null()).sort_by(
            "shard"
        )
        totals = np.empty((2, len(sort_order)))
        totals[0, sort_order] = ragged.from_varints(shard_results["target"])[0]
        totals[1, sort_order] = ragged.from_varints(shard_results["background"])[0]
        corpus_sizes = totals[:, 0]
        num_predictions = np.diff(offsets) - 1
        losses = []
        for counts, size in zip(totals, corpus_sizes, strict=True):
            scale, contains_text = (
                corpus_sizes.min() / max(size, 1),
                counts[text_slots][text_indices] > 0,
            )
            leave_one_out_counts = (
                scale * np.maximum(counts[slot] - contains_text * doc_counts, 0)
                for slot, doc_counts in zip(
                    ngram_slots, doc_counts_by_order, strict=True
                )
            )
            token_losses = -np.log2(self._probabilities(leave_one_out_counts))
            losses.append(
                (np.bincount(text_indices, token_losses) - token_losses[offsets[:-1]])
                / num_predictions
            )
        columns = [texts["doc_id"], num_predictions - 1, *losses, losses[0] - losses[1]]
        return pa.table(
            columns, ["doc_id", "n_tokens", "target_loss", "background_loss", "score"]
        )

    def _probabilities(self, counts_by_order: Iterator[np.ndarray]) -> np.ndarray:
        """Apply Dirichlet smoothing at each order, starting from a uniform prior over all ids."""
        probabilities = 1 / self.distinct_ids
        lower_order_counts = next(counts_by_order)
        for counts in counts_by_order:
            context_counts = np.roll(lower_order_counts, 1) + self.prior_weight
            probabilities = (
                counts + self.prior_weight * probabilities
            ) / context_counts
            lower_order_counts = counts
        return probabilities

    def _ids(
        self, texts: pa.Table, lookup_results: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode token ids and offsets, assigning hashed ids to rare in-vocabulary tokens."""
        ids, offsets = ragged.from_varints(texts["ids"])
        codes, tokens = pd.factorize(_unpack_hashes(texts["rare"])[0], sort=True)
        sort_order, _, _ = self._by_shard(tokens, tokens)
        is_known = np.empty(len(tokens), bool)
        is_known[sort_order] = ragged.from_bytes(
            lookup_results.sort_by("shard")["known"]
        )[0]
        ids[ids == _UNKNOWN] = np.where(is_known, _hash_keys(tokens), _UNKNOWN)[codes]
        return ids, offsets

    def _keys(
        self, ids: np.ndarray, offsets: np.ndarray, texts: pa.Table
    ) -> Iterator[np.ndarray]:
        """Yield keys of the n-grams ending at each token for n from 0 up, then the text keys."""
        ngrams = np.zeros_like(ids)
        positions = ragged.local_indices(offsets)
        yield ngrams
        for lag in range(self.order):
            suffixes = ngrams
            first_ids = np.where(positions >= lag, np.roll(ids, lag), _START)
            ngrams = suffixes | first_ids << _ID_BITS * lag
            rare_indices = np.flatnonzero((suffixes | first_ids) >= _HASHED_FLAG)
            ngrams[rare_indices] = _hash_keys(
                pd.util.hash_array(suffixes[rare_indices]).view(np.int64)
                ^ first_ids[rare_indices]
            )
            yield ngrams
        yield texts["key"].to_numpy()

    def _by_shard(self, keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the key order used by requests and results, the shard ids and their offsets."""
        shards = (hashes % self.shards).astype(np.min_scalar_type(self.shards))
        sort_order = np.lexsort((keys, shards))
        shards = shards[sort_order].astype(np.int64)
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        return sort_order, shards[starts], np.append(starts, len(keys))

    def _counts(
        self, texts: pa.Table, lookup_results: pa.Table, block: int
    ) -> pa.Table:
        """Return one row per shard with its sorted, delta-encoded keys and their counts."""
        key_groups = self._keys(*self._ids(texts, lookup_results), texts)
        keys, counts = np.concatenate(
            [np.unique(k, return_counts=True) for k in key_groups], axis=1
        )
        sort_order, shards, offsets = self._by_shard(keys, pd.util.hash_array(keys))
        deltas = np.diff(keys[sort_order], prepend=0)
        starts = offsets[:-1]
        deltas[starts] = keys[sort_order[starts]]
        return pa.table(
            {
                "shard": shards,
                "block": np.full(len(shards), block),
                "gaps": ragged.to_varints(deltas, offsets),
                "counts": ragged.to_varints(counts[sort_order], offsets),
            }
        )


def _look_up_tokens(asked: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Return one byte per token that each block sent to this shard: 1 if it is in the vocabulary."""
    tokens, offsets = _unpack_hashes(asked["tokens"])
    is_known = pd.Index(tokens).isin(vocabulary["token"].to_numpy()).astype(np.uint8)
    return asked.select(["block", "shard"]).append_column(
        "known", ragged.to_bytes(is_known, offsets)
    )


def _sum_shard_counts(rows: pa.Table) -> pa.Table:
    """Aggregate this shard's counts and return totals for each block's keys, in request order."""
    deltas, offsets = ragged.from_varints(rows["gaps"])
    lengths = np.diff(offsets)
    running_sum = np.cumsum(deltas)
    codes, _ = pd.factorize(
        running_sum - np.repeat((running_sum - deltas)[offsets[:-1]], lengths)
    )
    counts, _ = ragged.from_varints(rows["counts"])
    is_background_row = rows["block"].to_numpy() != _TARGET_BLOCK
    is_background_key = np.repeat(is_background_row, lengths)
    results = rows.select(["block", "shard"]).filter(is_background_row)
    for name, mask in (
        ("target", ~is_background_key),
        ("background", is_background_key),
    ):
        totals = np.bincount(codes, counts * mask).astype(np.int64)[
            codes[is_background_key]
        ]
        packed = ragged.to_varints(
            totals, ragged.lengths_to_offsets(lengths[is_background_row])
        )
        results = results.append_column(name, packed)
    return results


def _hash_keys(values: np.ndarray) -> np.ndarray:
    return (pd.util.hash_array(values) >> 2).astype(np.int64) | _HASHED_FLAG


def _pack_hashes(hashes: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return ragged.to_bytes(hashes.view(np.uint8), 8 * offsets)


def _unpack_hashes(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged.from_bytes(packed)
    return data.view(np.int64), offsets // 8


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    codes, _ = pd.factorize(values)
    return np.bincount(codes).astype(np.int32)[codes]
