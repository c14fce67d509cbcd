"""Transform raw observation lines into the latest value per series and period.

* A *valid observation* is a typed line that passes the data quality rules.
* A *parsed observation* also has a non-null period, and its value is finite or null.
* A *point* is the latest parsed observation for a series and quarter, if its value is non-null.

Deduplicating to the latest observation is an aggregation, which also removes the skew of the raw
tables: however many files and releases repeat a series, it keeps at most four points per year.
Per-series work on points is therefore bounded by the date range, not by data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, trim, when

from feedstrata.feed import OBSERVATION_RULES, OBSERVATION_TYPES, QUARTERS
from feedstrata.functions.numbers import (
    finite_or_null,
    round_for_report,
    stable_sum,
    to_double,
)
from feedstrata.functions.periods import quarter_index
from feedstrata.operators.cleaning import cast_columns
from feedstrata.operators.ranking import top_n_per_group
from feedstrata.operators.rules import filter_valid_rows
from feedstrata.operators.versions import get_latest_records

# The natural key of an observation.
KEY_COLUMNS = ("series_id", "year", "period")

# Duplicate keys are resolved by latest release, then latest line. Load time is ignored.
PRECEDENCE_COLUMNS = ("release_no", "line_id")


def observations(lines_df: DataFrame) -> DataFrame:
    """Trim and cast raw lines and drop those that fail a rule. Other columns are preserved."""
    return filter_valid_rows(
        cast_columns(lines_df, OBSERVATION_TYPES), OBSERVATION_RULES
    )


def parse_observations(lines_df: DataFrame) -> DataFrame:
    """Return the parsed observations from all releases. Other columns are preserved."""
    with_period_df = observations(lines_df).filter(col("period").isNotNull())
    return with_period_df.withColumn("value", finite_or_null(col("value")))


def union_current_and_history(
    current_lines_df: DataFrame, history_lines_df: DataFrame
) -> DataFrame:
    """Union and parse the current and full-history lines, adding an ``is_current`` flag."""
    current_df = current_lines_df.withColumn("is_current", lit(True))
    return parse_observations(
        current_df.unionByName(history_lines_df.withColumn("is_current", lit(False)))
    )


def get_latest_observations(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the latest observation per key, with ``value``, precedence and ``keep`` columns."""
    # Deduplication drops most lines, so defer parsing the value until afterwards.
    unparsed_df = parse_observations(lines_df.withColumn("text", trim("value")))
    latest_df = get_latest_records(
        unparsed_df.select(*KEY_COLUMNS, "text", *PRECEDENCE_COLUMNS, *keep),
        KEY_COLUMNS,
        PRECEDENCE_COLUMNS,
    )
    return latest_df.withColumn("value", finite_or_null(to_double(col("text")))).drop(
        "text"
    )


def latest_value_where(condition: Column) -> Column:
    """Aggregate to the ``value`` and ``release_no`` of the latest matching observation."""
    return max_by(
        struct("value", "release_no"), when(condition, struct(*PRECEDENCE_COLUMNS))
    )


def select_quarterly_points(
    latest_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Select points from deduplicated observations: key, ``value``, ``quarter`` and ``keep``."""
    quarter = quarter_index(col("year"), col("period"))
    quarterly_df = latest_df.filter(
        col("period").isin(*QUARTERS) & col("value").isNotNull()
    )
    return quarterly_df.select(*KEY_COLUMNS, "value", quarter.alias("quarter"), *keep)


def points(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract quarterly points from raw lines."""
    return select_quarterly_points(get_latest_observations(lines_df, keep), keep)


def value_at_offset(offset: int) -> Column:
    """Return a window expression for the series value ``offset`` quarters away; null if missing."""
    offset_window = (
        Window.partitionBy("series_id").orderBy("quarter").rangeBetween(offset, offset)
    )
    return F.max("value").over(offset_window)


def value_in(period: str) -> Column:
    """Aggregate the latest observations of a series and year to the value for ``period``."""
    return F.max(when(col("period") == period, col("value")))


def sum_by_year(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the total ``value`` and ``line_count`` per series and year."""
    return df.groupBy(*group_cols, "series_id", "year").agg(
        stable_sum("value").alias("value"), count("*").alias("line_count")
    )


def get_best_years(
    yearly_sums_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the highest yearly sum per series, including ties, with its year as ``best_year``."""
    best_df = top_n_per_group(
        yearly_sums_df.withColumn("value", round_for_report("value")),
        [*group_cols, "series_id"],
        "value",
    )
    return best_df.withColumnRenamed("year", "best_year").drop("place")
