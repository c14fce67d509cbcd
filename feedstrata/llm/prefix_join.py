"""Sort-merge range join between keys and their matching prefixes.

In byte order, all keys with a given prefix form one interval, and any two such intervals are either
nested or disjoint. Keys, interval starts and interval ends are sorted together. A sweep line then
tracks the stack of open intervals: a running sum gives the stack height, and each level holds the
prefix most recently pushed at that level.

To parallelise the sweep, the key space is split into balanced range partitions, and each interval
is replicated to every range it overlaps. Neither side is broadcast, and no Python runs on the
executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    last,
    lit,
    sequence,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from feedstrata.llm.ranges import sample_range_bounds, range_index
from feedstrata.storage.tables import materialize

# Sentinel bytes that never occur in UTF-8: the key/salt separator and the interval end marker.
_SALTED, _CLOSING = b"\xfe", b"\xff"

# Any byte string is a valid range boundary, so long keys can safely be truncated to this length.
MAX_BOUND_BYTES = 1024


def join_matching_prefixes(
    df: DataFrame, key: Column, prefixes: DataFrame
) -> DataFrame:
    """Add ``stack``: all values of ``prefixes.prefix`` that ``key`` starts with, shortest first.

    Keys and prefixes must be non-null strings. Keys are salted with a hash of the row to spread
    hot keys across ranges. ``df`` is scanned three times, so it should be cheap to read.
    """
    salted_key = concat(key.cast("binary"), lit(_SALTED), unhex(F.hex(xxhash64("*"))))
    probes = df.select(struct("*").alias("row"), salted_key.alias("position"))
    intervals = prefixes.select(
        "prefix", col("prefix").cast("binary").alias("position")
    )
    intervals = intervals.distinct()
    positions = probes.select("position").union(intervals.select("position"))
    num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sample_range_bounds(
        positions, substring("position", 1, MAX_BOUND_BYTES), num_ranges
    )

    endpoints = materialize(_interval_events(intervals, bounds), "interval-edges")
    range_window = Window.partitionBy("range").orderBy("position")
    running_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    height = F.sum("step").over(running_window).cast("int")
    max_height = (
        endpoints.select(height.alias("height")).agg(F.max("height")).first()[0] or 1
    )

    probes = probes.withColumns(
        {"range": range_index(col("position"), bounds), "step": lit(0)}
    )
    events = probes.unionByName(endpoints, allowMissingColumns=True).withColumn(
        "height", height
    )
    levels = [
        last(when((col("step") == 1) & (col("height") == level), col("prefix")), True)
        for level in range(1, max_height + 1)
    ]
    stack = F.slice(
        array(*[level.over(running_window) for level in levels]), 1, col("height")
    )
    return (
        events.withColumn("stack", stack)
        .filter(col("step") == 0)
        .select("row.*", "stack")
    )


def _interval_events(intervals: DataFrame, bounds: Sequence[bytes]) -> DataFrame:
    """Emit a push (``step`` 1) and a pop (-1) event per interval in each range it overlaps."""
    start = col("position")
    end = concat("position", lit(_CLOSING))
    range_id = explode(sequence(range_index(start, bounds), range_index(end, bounds)))
    push = struct(start.alias("position"), lit(1).alias("step"))
    pop = struct(end.alias("position"), lit(-1).alias("step"))
    return intervals.withColumn("range", range_id).select(
        "prefix", "range", inline(array(push, pop))
    )
