"""Top-N rows per group, including ties."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, rank


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows per group by descending score, with their rank as ``place``.

    Ties share a rank and are all kept. ``NaN`` ranks highest and null lowest. Spark applies the
    limit within each task before the shuffle, so a skewed group is not sorted in a single task.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc_nulls_last(score_col))
    return df.withColumn("place", rank().over(rank_window)).filter(col("place") <= n)
