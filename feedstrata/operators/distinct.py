"""Deduplication for tables in which most rows are unique."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedstrata.operators.skew import HotKeys

# Approximate number of distinct rows that each task holds in memory.
ROWS_PER_TASK = 1_000_000


def deduplicate_rows(df: DataFrame, key_col: str) -> DataFrame:
    """Compute ``df.distinct()`` with bounded task size, assuming few distinct rows per key.

    A plain ``distinct`` pre-aggregates every scanned row map-side, which saves nothing when
    duplicates are rare, so this repartitions by ``key_col`` first. Only rows with a null or hot key
    are pre-aggregated before the shuffle, to avoid skew. Hot keys are detected by sampling, which
    affects how a row is processed but never the result.
    """
    min_partitions = max(math.ceil(df.count() / ROWS_PER_TASK), 1)
    num_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    hot_keys = HotKeys.find(
        df.select(key_col).sample(1 / min_partitions, seed=0), [key_col]
    )
    is_hot = col(key_col).isNull() | (hot_keys.slice_count() > 1)
    repartitioned_df = df.filter(~is_hot).repartition(num_partitions, key_col)
    return repartitioned_df.distinct().union(df.filter(is_hot).distinct())
