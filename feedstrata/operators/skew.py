"""Salted equi-joins for inputs with skewed join keys.

The headline series appears in every file, and one file or source can be much larger than the rest.
Adaptive query execution handles skew only when both sides come directly from a shuffle, which is
not the case after an aggregation on the join key. These joins count the keys first, salt the rows
of each hot key, and replicate the matching rows on the other side to every salt bucket.
Other keys are joined as usual, and Spark still broadcasts a side that is small enough.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts, by key hash, for keys that exceed half an average shuffle partition.

    These affect only how a join is distributed, never its result. They can therefore be computed
    from any cheaper table with a similar distribution of the join key or a subset of its columns.
    """

    key_hash: Column
    slices: dict[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, key_cols: Sequence[str], count_col: str | None = None
    ) -> "HotKeys":
        """Detect hot keys by counting rows, or by summing ``count_col`` if pre-aggregated."""
        dtypes = dict(df.dtypes)
        key_hash = xxhash64(*[col(name).try_cast(dtypes[name]) for name in key_cols])
        # At most this many keys can each fill half a partition. Take one extra row for the total.
        max_hot_keys = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        top_counts = dict(
            df.dropna(subset=list(key_cols))
            .withColumn("_key", key_hash)
            .rollup("_key")
            .agg(F.sum(count_col or lit(1)).alias("rows"))
            .orderBy(desc("rows"), "_key")
            .take(max_hot_keys + 1)
        )
        total_rows = top_counts.pop(None, 0)
        threshold = max(total_rows / max_hot_keys, 1)
        return cls(
            key_hash,
            {
                key: math.ceil(n / threshold)
                for key, n in top_counts.items()
                if n > threshold
            },
        )

    def slice_count(self) -> Column:
        """Return the number of salt buckets for each row's key."""
        if not self.slices:
            return lit(1)
        entries = ", ".join(f"{key}L, {count}" for key, count in self.slices.items())
        return coalesce(try_element_at(expr(f"map({entries})"), self.key_hash), lit(1))

    def as_parameter(self) -> Column:
        """Return a SQL parameter that maps each key's ``xxhash64`` to its salt bucket count."""
        # The placeholder entry has no effect, but gives the map a type when there are no hot keys.
        entries = {2**40: 1} | self.slices
        return create_map(
            *[lit(number) for entry in entries.items() for number in entry]
        )

    def deal(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row to one of its key's salt buckets (``_slice``).

        Hashing the partition ID distributes even exact duplicates and, unlike a random salt, is
        stable across retries.
        """
        salt = pmod(xxhash64(spark_partition_id(), *spread_by), self.slice_count())
        return df.withColumn("_slice", salt.cast("int"))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets (``_slice``)."""
        return df.withColumn(
            "_slice", explode(sequence(lit(0), self.slice_count() - 1))
        )


def join_skewed_left(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys on the left side.

    ``spread_by`` lists left columns that vary within a key, and ``condition`` is an additional
    join predicate. If ``hot`` is omitted, detecting hot keys takes an extra scan of the left side.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"A {how} join would repeat the copied rows of the right side."
        )
    hot = hot or HotKeys.find(left, on)
    join_keys = list(on)
    if hot.slices:
        left, right, join_keys = (
            hot.deal(left, spread_by),
            hot.copy(right),
            [*on, "_slice"],
        )
    right_keys = {key: f"_right_{key}" for key in join_keys}
    join_conditions = [
        col(key) == col(right_key) for key, right_key in right_keys.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    joined = left.join(right.withColumnsRenamed(right_keys), join_conditions, how)
    return joined.drop("_slice", *right_keys.values())


def join_skewed_right(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Perform a left join, salting the right side's hot keys using its ``spread_by`` columns."""
    hot = HotKeys.find(right, on)
    if not hot.slices:
        return left.join(right, list(on), "left")
    salted_right = hot.deal(right, spread_by).withColumn("_matched", lit(True))
    joined = hot.copy(left).join(salted_right, [*on, "_slice"], "left")
    # A hot key always matches in at least one bucket, so drop its unmatched replicas.
    return joined.filter(col("_matched") | (hot.slice_count() == 1)).drop(
        "_slice", "_matched"
    )
