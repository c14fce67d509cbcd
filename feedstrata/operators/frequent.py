"""Find frequent column values in a single pass, without shuffling rare values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
)

from feedstrata.functions.text import quoted_col

# Sketches are first merged in this many groups, so no task receives one from every partition.
MERGE_GROUPS = 512


def find_frequent_items(df: DataFrame, min_support: float) -> DataFrame:
    """Return each string column's non-null values that reach ``min_support``, a fraction of rows.

    Each value's ``row_estimate`` comes from a frequent-items sketch with an error under a tenth of
    ``min_support``, so no frequent value is missed and none below 80% of the threshold is reported.
    """
    # A sketch with m counters has a count error of at most 3.5 / m of the rows.
    num_counters = lit(math.ceil(35 / min_support))
    num_candidates = lit(math.ceil(2 / min_support))

    sketches = [
        call_function("approx_top_k_accumulate", quoted_col(name), num_counters).alias(
            f"sketch_{i}"
        )
        for i, name in enumerate(df.columns)
    ]
    merged_sketches = [
        call_function("approx_top_k_combine", col(f"sketch_{i}"), num_counters)
        for i in range(len(sketches))
    ]
    top_items = [
        call_function("approx_top_k_estimate", sketch, num_candidates)
        for sketch in merged_sketches
    ]
    is_frequent = col("row_estimate") >= 0.9 * min_support * col("rows")
    return (
        df.groupBy(pmod(spark_partition_id(), lit(MERGE_GROUPS)))
        .agg(count("*").alias("rows"), *sketches)
        # Spark cannot combine zero sketches; grouping by a constant gives no groups on empty input.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("rows"),
            map_from_arrays(lit(df.columns), array(*top_items)).alias("leaders"),
        )
        .select("rows", explode("leaders").alias("column_name", "items"))
        .select("rows", "column_name", inline("items").alias("item", "row_estimate"))
        .filter(col("item").isNotNull() & is_frequent)
        .drop("rows")
    )
