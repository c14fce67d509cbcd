"""Near-duplicate clustering with SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some
segment differs in at most one bit. Each segment is indexed as is, and once per bit with that bit
as a wildcard. An equi-join on these signatures finds every near-duplicate pair, and a Hamming
distance check verifies the candidates. Segments are about twice as long as exact matching would
allow, so there are far fewer false positives.

Fingerprints are deduplicated first. A hot signature is split into tiles that are compared in
separate tasks, and each task emits a spanning forest of the edges it finds instead of all pairs.

Tables with a row per fingerprint or cluster use sort-merge joins, which can spill. Without hints,
Spark would broadcast them based on their small files, using many times that size on the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from feedstrata.llm import ragged
from feedstrata.llm.components import connected_components, build_star_forest
from feedstrata.llm.corpus import limit_arrow_batch_size
from feedstrata.llm.expressions import ascii_lower, find_all_matches
from feedstrata.operators.skew import HotKeys, join_skewed_left
from feedstrata.storage.tables import materialize

FINGERPRINT_BITS = 64
WORD = r"[^\x20\x09-\x0D]+"

# Fingerprints per tile, and pairs and hashes per batch within a task.
TILE_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 19
_HASH_BATCH_SIZE = 1 << 18

# Above this many pairs, two tiles are faster to compare in NumPy than in the join condition.
_MAX_PAIRS_IN_JOIN = 64


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    The component id is the smallest ``doc_id`` reachable through fingerprints at most
    ``max_distance`` bits apart. Null texts and texts with no words get fingerprint 0 and cluster
    normally. Duplicate rows are kept and share a cluster. Null ids are clustered too, but
    ``component_id`` is null only if the cluster has no non-null id.
    """
    hashed = materialize(
        compute_simhashes(documents, col("doc_id"), shingle_words), "simhashes"
    )
    clusters = materialize(_cluster_fingerprints(hashed, max_distance), "simhash-roots")
    min_keys = _min_key_per_cluster(clusters).hint("merge")
    cluster_ids = join_skewed_left(
        clusters.drop("first"), min_keys, ["root"], ["fingerprint"]
    ).hint("merge")
    hot_keys = HotKeys.find(clusters, ["fingerprint"], "copies")
    assignments = join_skewed_left(
        hashed, cluster_ids, ["fingerprint"], ["key"], hot=hot_keys
    )
    return assignments.selectExpr(
        "key AS doc_id", "fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row per cluster: the one with the smallest ``doc_id``.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily. Rows
    that share an id but belong to different clusters do not affect each other.
    """
    dedup_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("doc_id"),
        xxhash64("text").alias("content"),
    )
    clusters = _cluster_fingerprints(
        compute_simhashes(documents, dedup_key, shingle_words), max_distance
    )
    min_keys = (
        _min_key_per_cluster(clusters).select(col("first").alias("key")).hint("merge")
    )
    keyed_rows = documents.select(dedup_key.alias("key"), struct("*").alias("row"))
    # Use a semi join so that the texts are never broadcast, however small their files are.
    return (
        keyed_rows.dropDuplicates(["key"]).join(min_keys, "key", "semi").select("row.*")
    )


def compute_simhashes(
    documents: DataFrame, key: Column, shingle_words: int = 4
) -> DataFrame:
    """Return each row's ``key`` and the 64-bit ``fingerprint`` of its full text, as a signed long.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, including
    duplicates; a tie gives 0. A text shorter than ``shingle_words`` is treated as one shingle.
    """

    def hash_shingle(first_word: Column, index: Column) -> Column:
        next_words = [
            get("words", index + offset) for offset in range(1, shingle_words)
        ]
        return xxhash64(concat_ws(" ", first_word, *next_words))

    limit_arrow_batch_size(documents.sparkSession)
    words = find_all_matches(ascii_lower(col("text")), WORD).alias("words")
    num_shingles = greatest(size("words") - shingle_words + 1, lit(1))
    hashes = transform(F.slice("words", 1, num_shingles), hash_shingle)
    fingerprint = arrow_udf(_majority_bits, "long")(hashes).alias("fingerprint")
    return documents.select(key.alias("key"), words).select("key", fingerprint)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``other`` that connect all near-duplicates.

    ``fingerprint`` must be unique. The edges may omit pairs but preserve the connected components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    tiles = materialize(
        _build_tiles(fingerprints, max_distance, tile_size), "segment-tiles"
    )
    hot_segments = tiles.filter("tiles > 1").drop("tile", "members").distinct()
    hot_signatures = materialize(
        _expand_signatures(hot_segments, max_distance), "crowded-signatures"
    )
    # Set the count explicitly, or Spark would size partitions before tiles explode into variants.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    variants = _expand_signatures(
        tiles.repartition(num_partitions, "segment", "value", "tile"), max_distance
    )

    def is_match(a: Column, b: Column) -> Column:
        return bit_count(a.bitwiseXOR(b)).between(1, max_distance)

    # Most candidates are two unrelated fingerprints, which the join condition filters out.
    is_large = size("left") * size("right") > _MAX_PAIRS_IN_JOIN
    has_match = exists("left", lambda a: exists("right", lambda b: is_match(a, b)))
    left = _build_join_side(variants, hot_signatures, "left", "right")
    right = _build_join_side(variants, hot_signatures, "right", "left")
    # Force a sort-merge join: Spark estimates size from the stored tiles and would broadcast.
    candidates = left.join(right.hint("merge"), "meeting").filter(is_large | has_match)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forest = _build_verified_forest(batch["left"], batch["right"], max_distance)
            yield pa.record_batch(list(forest), ["node", "other"])

    return candidates.select("left", "right").mapInArrow(
        verify_candidates, "node long, other long"
    )


def _cluster_fingerprints(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint's count (``copies``), min key (``first``) and cluster ``root``."""
    distinct = hashed.groupBy("fingerprint").agg(
        count("*").alias("copies"), F.min("key").alias("first")
    )
    distinct = materialize(distinct, "distinct-simhashes")
    roots = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    )
    roots = roots.withColumnRenamed("node", "fingerprint").hint("merge")
    clusters = distinct.join(roots, "fingerprint", "left")
    return clusters.withColumn("root", coalesce("root", "fingerprint"))


def _min_key_per_cluster(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("root").agg(F.min("first").alias("first"))


def _majority_bits(shingle_hashes: pa.Array) -> pa.Array:
    hashes, offsets = ragged.from_lists(shingle_hashes)
    counts = np.diff(offsets)
    fingerprints = np.zeros(len(counts), np.int64)
    for batch in ragged.slice_by_size(counts, _HASH_BATCH_SIZE):
        non_empty = batch.start + np.flatnonzero(counts[batch])
        batch_hashes = hashes[offsets[batch.start] : offsets[batch.stop]]
        for bit in range(FINGERPRINT_BITS if len(non_empty) else 0):
            votes = np.add.reduceat(
                batch_hashes >> bit & 1, offsets[non_empty] - offsets[batch.start]
            )
            fingerprints[non_empty] |= (2 * votes > counts[non_empty]).astype(
                np.int64
            ) << bit
    return pa.array(fingerprints)


def _segment_masks(max_distance: int) -> list[list[int]]:
    """Return the signed single-bit masks of each segment."""
    bits = np.int64(1) << np.arange(FINGERPRINT_BITS)
    return [segment.tolist() for segment in np.array_split(bits, max_distance // 2 + 1)]


def _build_tiles(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Group fingerprints by ``segment`` and ``value``, salting hot keys to limit tile size."""
    masks = map(sum, _segment_masks(max_distance))
    values = array(*[col("fingerprint").bitwiseAND(mask) for mask in masks])
    segmented = fingerprints.select(
        "fingerprint", posexplode(values).alias("segment", "value")
    )
    key_cols = ["segment", "value"]
    hot_segments = segmented.groupBy(*key_cols).count().filter(col("count") > tile_size)
    hot_segments = materialize(hot_segments, "crowded-segments")
    with_counts = join_skewed_left(segmented, hot_segments, key_cols, ["fingerprint"])
    num_tiles = ceil(coalesce("count", lit(1)) / tile_size)
    tile_index = pmod(xxhash64("fingerprint"), num_tiles)
    grouped = with_counts.groupBy(
        *key_cols, num_tiles.alias("tiles"), tile_index.alias("tile")
    )
    return grouped.agg(collect_list("fingerprint").alias("members"))


def _expand_signatures(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Explode each tile into a row per ``signature`` of its segment, flagged with its join sides.

    For a wildcard signature, tiles with a 0 in that bit join tiles with a 1. Pairs that agree on
    the bit already match on the exact segment signature, where every tile is on both sides.
    """
    wildcard_masks = array(
        *[lit([0, *bits]).cast("array<long>") for bits in _segment_masks(max_distance)]
    )
    value = col("value")
    wildcard = col("wildcard")
    return (
        tiles.withColumn("wildcard", explode(wildcard_masks[col("segment")]))
        .withColumn(
            "signature", xxhash64("segment", wildcard, value.bitwiseOR(wildcard))
        )
        .withColumn("is_left", value.bitwiseAND(wildcard) == 0)
        .withColumn("is_right", value.bitwiseAND(wildcard) == wildcard)
    )


def _build_join_side(
    variants: DataFrame, hot_signatures: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Replicate one side's tiles per matching tile on the other, with ``meeting`` as join key."""
    other_tile_counts = hot_signatures.filter(f"is_{other_side}").select(
        "signature", col("tiles").alias("facing")
    )
    other_tile_indices = sequence(lit(0).cast("long"), coalesce("facing", lit(1)) - 1)
    tile_cols = {side: "tile", other_side: "partner"}
    join_key = xxhash64("signature", tile_cols["left"], tile_cols["right"])
    return (
        variants.filter(f"is_{side}")
        .join(other_tile_counts, "signature", "left")
        .withColumn("partner", explode(other_tile_indices))
        .select(join_key.alias("meeting"), col("members").alias(side))
    )


def _build_verified_forest(
    left_tiles: pa.ListArray, right_tiles: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    left, left_offsets = ragged.from_lists(left_tiles)
    right, right_offsets = ragged.from_lists(right_tiles)
    row_indices = ragged.parent_indices(left_offsets)
    right_starts = right_offsets[row_indices]
    pair_counts = np.diff(right_offsets)[row_indices]
    nodes = roots = np.empty(0, np.int64)
    for batch in ragged.slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
        src = np.repeat(left[batch], pair_counts[batch])
        positions = ragged.local_indices(ragged.lengths_to_offsets(pair_counts[batch]))
        dst = right[np.repeat(right_starts[batch], pair_counts[batch]) + positions]
        is_match = (src != dst) & (
            np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
        )
        nodes, roots = build_star_forest(
            np.append(nodes, src[is_match]), np.append(roots, dst[is_match])
        )
    return nodes, roots
