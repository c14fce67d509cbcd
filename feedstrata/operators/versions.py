"""Latest-record deduplication and change detection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, min_by, row_number, struct


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key according to ``order_cols``, with nulls sorting lowest.

    Map-side aggregation means a hot key shuffles only one row per task.
    All columns pass through the aggregation, so select only the required ones beforehand.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest_record = F.max(struct(*order_cols, *other_cols)).alias("_winner")
    return (
        df.groupBy(*key_cols)
        .agg(latest_record)
        .select(*key_cols, "_winner.*")
        .select(*df.columns)
    )


def get_latest_records_by_id(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Return the record with the highest ID for each non-null key. IDs must be unique.

    Only the key and ID columns are aggregated, which suits rows with large values.
    """
    latest_ids = df.groupBy(key_col).agg(F.max(id_col).alias(id_col))
    return df.join(latest_ids, [key_col, id_col], "semi").select(*df.columns)


def get_change_history(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    value_col: str,
    stretch: Column,
) -> DataFrame:
    """Return the first row per key and each row where the non-null ``value_col`` changes.

    ``version_no`` starts at 1 for each key. To avoid processing a hot key in a single task, its
    history is split into segments by ``stretch``, which must increase with ``order_cols`` (e.g. a
    timestamp truncated to the hour). Changes are detected within each segment, then reconciled
    across segments using one summary row per segment.
    """
    segment_window = Window.partitionBy(key_col, "_stretch").orderBy(*order_cols)
    changes = (
        df.withColumn("_stretch", stretch)
        .withColumn(
            "_repeat", lag(value_col).over(segment_window).eqNullSafe(col(value_col))
        )
        .filter(~col("_repeat"))
        .withColumn("_place", row_number().over(segment_window))
    )
    key_window = Window.partitionBy(key_col).orderBy("_stretch")
    continues_previous = lag("_last").over(key_window).eqNullSafe(col("_first"))
    cumulative_versions = F.sum(col("_count") - col("_continues").cast("int")).over(
        key_window
    )
    segment_offsets = (
        changes.groupBy(key_col, "_stretch")
        .agg(
            min_by(value_col, "_place").alias("_first"),
            max_by(value_col, "_place").alias("_last"),
            count("*").alias("_count"),
        )
        .withColumn("_continues", continues_previous)
        .select(
            key_col,
            "_stretch",
            "_continues",
            (cumulative_versions - col("_count")).alias("_offset"),
        )
    )
    return (
        changes.join(segment_offsets, [key_col, "_stretch"])
        .filter((col("_place") > 1) | ~col("_continues"))
        .select(
            *df.columns,
            (col("_offset") + col("_place")).cast("int").alias("version_no")
        )
    )
