"""Balanced range partitioning of an ordered key space, using precomputed bounds.

Unlike with ``repartitionByRange``, a row's range index can be computed, so the row can also be
replicated to the neighbouring ranges that need it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, expr, get, lit, pmod, when, xxhash64

from feedstrata.llm.expressions import let

# Sampling affects only partition balance, never results.
SAMPLES_PER_RANGE = 32

Bound = int | bytes


def sample_range_bounds(df: DataFrame, key: Column, num_ranges: int) -> list[Bound]:
    """Sample sorted bounds for about ``num_ranges`` ranges of an integer or short binary key."""
    sample_modulus = df.count() // (num_ranges * SAMPLES_PER_RANGE) + 1
    sampled_keys = (
        df.filter(pmod(xxhash64(key), lit(sample_modulus)) == 0).select(key).distinct()
    )
    return sorted(sampled_keys.toArrow()[0].to_pylist())[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]


def range_index(key: Column, bounds: Sequence[Bound]) -> Column:
    """Return the number of bounds less than or equal to ``key``, using binary search."""
    if not bounds:
        return lit(0)
    literals = (
        f"{bound}L" if isinstance(bound, int) else f"X'{bound.hex()}'"
        for bound in bounds
    )
    bounds_array = expr(f"array({', '.join(literals)})")
    strides = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(bounds_array, index + stride - 1) <= target
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return let(key, binary_search)
