"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index.

Sampled vectors serve as pivots. Each candidate is assigned to the cell of its nearest pivot, and
each query probes the cells of its few nearest pivots, so the cost grows with n * sqrt(n) instead
of n * n. The number of probes is calibrated by running a single-pass exact search on a sample of
queries and measuring how many cells that sample needs to reach the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from feedstrata.functions.vectors import vector_dedup_key
from feedstrata.session import pickle_module_by_value
from feedstrata.storage.tables import materialize, create_empty_df

pickle_module_by_value(__name__)

# The calibration sample is sized so that this many standard errors fit within the recall margin.
STANDARD_ERRORS = 3

# A cell with more queries or candidates than this is split into blocks, which are all searched.
ROWS_PER_BLOCK = 20_000

# Similarity scores that one task holds in memory at a time.
MAX_SCORES_PER_BATCH = 4_000_000

_MATCH_SCHEMA = "id string, neighbour_id string, similarity double, cell int"


def find_nearest_neighbours(
    vectors_df: DataFrame,
    k: int,
    tolerance: float,
    recall: float,
    margin: float = 0.02,
    tile_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Find ``k`` neighbours per ``id`` and unit ``vector``, with ``place`` and exact ``similarity``.

    A fraction ``recall`` of the matches, plus or minus ``margin``, is at most ``tolerance`` below
    the similarity of the query's true k-th neighbour. Only the sample queries and the 2 * sqrt(n)
    pivots are collected or broadcast: about 50 MB for ten billion 32-dimensional vectors.
    """
    queries_df = materialize(vectors_df, "vectors")
    if queries_df.isEmpty():
        matches_df = create_empty_df(queries_df.sparkSession, _MATCH_SCHEMA)
    else:
        index = _Index.build(queries_df, k)
        sample_pdf = _sample(queries_df, compute_sample_size(recall, margin))
        num_probes = index.probes_needed(sample_pdf, tolerance, recall)
        # No cell is empty, so probing k + 1 cells always yields enough neighbours.
        matches_df = index.search(queries_df, max(num_probes, k + 1), tile_rows)
    return _keep_top_k_matches(matches_df, k).drop("cell")


def compute_sample_size(recall: float, margin: float) -> int:
    """Return the number of queries needed to distinguish ``recall`` from ``recall - margin``."""
    min_recall = recall - margin
    return math.ceil(STANDARD_ERRORS**2 * min_recall * (1 - min_recall) / margin**2)


@dataclass(frozen=True)
class _Index:
    """IVF index of candidates assigned to cells (``filed``) and each non-empty cell's pivot."""

    filed: DataFrame
    pivots: pd.Series
    count: int

    @classmethod
    def build(cls, vectors_df: DataFrame, k: int) -> "_Index":
        # Duplicate vectors tie for every query, so at most k + 1 copies are needed.
        dedup_window = Window.partitionBy(xxhash64(vector_dedup_key("vector"))).orderBy(
            "id"
        )
        numbered_df = vectors_df.withColumn("copy_no", row_number().over(dedup_window))
        candidates_df = materialize(
            numbered_df.where(col("copy_no") <= k + 1), "candidates"
        )

        distinct_df = candidates_df.where(col("copy_no") == 1)
        pivots = _sample(distinct_df, 2 * math.isqrt(distinct_df.count()))["vector"]
        nearest_cell = _nearest_cells(candidates_df, pivots, 1)[0]
        indexed_df = materialize(
            candidates_df.select("id", "vector", nearest_cell.alias("cell")), "cells"
        )
        non_empty_cells = sorted(
            row.cell for row in indexed_df.select("cell").distinct().collect()
        )
        return cls(indexed_df, pivots.loc[non_empty_cells], k)

    def probes_needed(
        self, sample_pdf: pd.DataFrame, tolerance: float, recall: float
    ) -> int:
        """Return the number of cells the sample queries must probe to reach ``recall``."""
        vectors_by_id = dict(zip(sample_pdf["id"], sample_pdf["vector"], strict=True))
        pivots = np.stack(self.pivots.values)
        probe_counts = [1]
        for query_id, matches_pdf in self._exact_matches(
            sample_pdf, 4 * self.count
        ).groupby("id"):
            threshold = matches_pdf["similarity"].nlargest(self.count).min() - tolerance
            cells = self.pivots.index.get_indexer(
                matches_pdf["cell"][matches_pdf["similarity"] >= threshold]
            )
            pivot_scores = pivots @ vectors_by_id[query_id]
            probe_counts += sorted(
                (pivot_scores >= pivot_scores[cell]).sum() for cell in cells
            )[: self.count]
        return int(np.quantile(probe_counts, recall, method="higher"))

    def search(
        self, queries_df: DataFrame, num_probes: int, tile_rows: int
    ) -> DataFrame:
        """Return each query's top matches within each block of the cells it probes."""
        probes_df = queries_df.withColumn(
            "cell", _nearest_cells(queries_df, self.pivots, num_probes)
        )
        probes_df = materialize(probes_df, "probes").withColumn("cell", explode("cell"))
        k = self.count

        def search_block(
            queries_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            is_empty = queries_pdf.empty or candidates_pdf.empty
            return (
                pd.DataFrame()
                if is_empty
                else _match_block(queries_pdf, candidates_pdf, k)
            )

        query_blocks, candidate_blocks = _build_block_pairs(
            probes_df, self.filed, tile_rows
        )
        return query_blocks.cogroup(candidate_blocks).applyInPandas(
            search_block, _MATCH_SCHEMA
        )

    def _exact_matches(self, sample_pdf: pd.DataFrame, k: int) -> pd.DataFrame:
        def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            top_k_pdf = None
            for batch in batches:
                matches_pdf = pd.concat([top_k_pdf, _match_block(sample_pdf, batch, k)])
                top_k_pdf = matches_pdf.sort_values("similarity").groupby("id").tail(k)
            if top_k_pdf is not None:
                yield top_k_pdf

        return _keep_top_k_matches(
            self.filed.mapInPandas(scan_partition, _MATCH_SCHEMA), k
        ).toPandas()


def _sample(vectors_df: DataFrame, size: int) -> pd.DataFrame:
    """Collect a random sample of up to ``size`` rows."""
    oversampled_df = vectors_df.sample(
        fraction=min(1.0, (2 * size + 100) / vectors_df.count()), seed=0
    )
    sample_df = oversampled_df.orderBy(xxhash64("id", lit(size))).limit(size)
    return sample_df.select("id", "vector").toPandas()


def _nearest_cells(vectors_df: DataFrame, pivots: pd.Series, num_cells: int) -> Column:
    broadcast_pivots = vectors_df.sparkSession.sparkContext.broadcast(
        (np.stack(pivots.values), pivots.index.to_numpy(np.int32))
    )

    def assign_cells(batch: pd.Series) -> pd.Series:
        pivot_matrix, cells = broadcast_pivots.value
        indices, _ = _top_k_scores(np.stack(batch.values), pivot_matrix, num_cells)
        return pd.Series(list(cells[indices]))

    return pandas_udf(assign_cells, "array<int>")(vectors_df["vector"])


def _build_block_pairs(
    queries_df: DataFrame, candidates_df: DataFrame, tile_rows: int
) -> tuple[GroupedData, GroupedData]:
    """Split each cell's queries and candidates into blocks, with one group per pair of blocks."""

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(F.count("*") / tile_rows).alias(output_col))

    # Safe to broadcast: one row per cell, so the size is bounded by the number of pivots.
    block_counts_df = broadcast(
        count_blocks(queries_df, "query_part").join(
            count_blocks(candidates_df, "filed_part"), "cell"
        )
    )

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        return (
            df.join(block_counts_df, "cell")
            .withColumn(block_col, pmod(xxhash64("id"), block_col))
            .withColumn(
                other_block_col, explode(sequence(lit(0), col(other_block_col) - 1))
            )
            .groupBy("cell", "query_part", "filed_part")
        )

    return group_by_block_pair(
        queries_df, "query_part", "filed_part"
    ), group_by_block_pair(candidates_df, "filed_part", "query_part")


def _match_block(
    queries_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame, k: int
) -> pd.DataFrame:
    indices, similarities = _top_k_scores(
        np.stack(queries_pdf["vector"].values),
        np.stack(candidates_pdf["vector"].values),
        k + 1,
    )
    matches_pdf = pd.DataFrame(
        {
            "id": np.repeat(queries_pdf["id"].values, indices.shape[1]),
            "neighbour_id": candidates_pdf["id"].values[indices.ravel()],
            "similarity": similarities.ravel().clip(-1, 1),
            "cell": candidates_pdf["cell"].values[indices.ravel()],
        }
    )
    return matches_pdf[matches_pdf["id"] != matches_pdf["neighbour_id"]]


def _top_k_scores(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each query's ``k`` largest inner products, unsorted."""
    k = min(k, len(candidates))
    indices, values = [], []
    for chunk in np.array_split(
        queries, math.ceil(len(queries) * len(candidates) / MAX_SCORES_PER_BATCH)
    ):
        scores = chunk @ candidates.T
        indices.append(np.argpartition(scores, -k)[:, -k:].copy())
        values.append(np.take_along_axis(scores, indices[-1], axis=1))
    return np.vstack(indices), np.vstack(values)


def _keep_top_k_matches(matches_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy(desc("similarity"), "neighbour_id")
    ranked_df = matches_df.withColumn("place", row_number().over(rank_window))
    return ranked_df.where(col("place") <= k)
