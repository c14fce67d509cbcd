"""Named data quality rules: SQL conditions that each row must pass. A null result is a failure."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

Rules = Mapping[str, str]


def meets(condition: str) -> Column:
    """Return whether a row satisfies a rule's condition; never null."""
    return coalesce(expr(condition), lit(False))


def passes_all_rules(rules: Rules) -> Column:
    """Return whether a row passes every rule; never null."""
    return reduce(and_, map(meets, rules.values()), lit(True))


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(passes_all_rules(rules))


def rejected(df: DataFrame, rules: Rules) -> DataFrame:
    """Return invalid rows with ``failed_rules``: comma-separated rule names in definition order."""
    failed_rule_names = [
        when(~meets(condition), name) for name, condition in rules.items()
    ]
    return df.filter(~passes_all_rules(rules)).withColumn(
        "failed_rules", concat_ws(",", *failed_rule_names)
    )


def enforce_rules(
    df: DataFrame, rules: Rules, observation: Observation | str = "rules"
) -> DataFrame:
    """Drop invalid rows and record failure counts as observed metrics.

    Streaming queries report the metrics in each micro-batch's progress update.
    """
    return filter_valid_rows(
        df.observe(observation, *_build_metric_columns(rules)), rules
    )


def compute_rule_metrics(df: DataFrame, rules: Rules) -> DataFrame:
    """Compute ``total_rows``, ``failed_rows`` and ``dropped_rows`` in one scan; one row per rule."""
    return (
        df.agg(*_build_metric_columns(rules))
        .select("*", explode("failures").alias("rule", "failed_rows"))
        .select("rule", "total_rows", "failed_rows", "dropped_rows")
    )


def _build_metric_columns(rules: Rules) -> list[Column]:
    failure_counts = array(
        *[count_if(~meets(condition)) for condition in rules.values()]
    )
    return [
        count("*").alias("total_rows"),
        count_if(~passes_all_rules(rules)).alias("dropped_rows"),
        map_from_arrays(lit(list(rules)), failure_counts).alias("failures"),
    ]
