"""Test that salted joins match regular joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from feedstrata.operators.skew import HotKeys, join_skewed_left, join_skewed_right
from tests.comparing import assert_same_rows, table

ROW_COUNT = 6_000


@pytest.fixture(autouse=True)
def shuffled_joins(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half of the rows have key 0 and some have a null key."""
    key = when(col("id") < ROW_COUNT / 2, 0).when(
        col("id") < ROW_COUNT - 50, col("id") % 700
    )
    return spark.range(ROW_COUNT).select(key.alias("key"), "id")


@pytest.fixture
def names(spark):
    rows = [(0, "hot"), (0, "hot again"), (1, "cold"), (None, "no key"), (-1, "unused")]
    return table(spark, "key int, name string", rows)


def largest_task_share(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_skewed_left_matches_regular_join(facts, names, how):
    assert_same_rows(
        join_skewed_left(facts, names, ["key"], ["id"], how),
        facts.join(names, "key", how),
    )


@pytest.mark.parametrize("spread_by", ["id", "key"])
def test_join_skewed_right_matches_regular_join_even_with_empty_salt_buckets(
    facts, names, spread_by
):
    joined_df = join_skewed_right(names, facts, ["key"], [spread_by])
    assert_same_rows(joined_df, names.join(facts, "key", "left"))


def test_inaccurate_key_counts_do_not_affect_join_result(facts, names):
    joined_df = join_skewed_left(
        facts, names, ["key"], ["id"], hot=HotKeys.find(names, ["key"])
    )
    assert_same_rows(joined_df, facts.join(names, "key", "left"))


def test_hot_key_is_distributed_across_partitions(facts, names):
    assert largest_task_share(facts.join(names, "key", "left")) > 0.6
    assert largest_task_share(join_skewed_left(facts, names, ["key"], ["id"])) < 0.3
    assert largest_task_share(join_skewed_right(names, facts, ["key"], ["id"])) < 0.3


def test_any_number_of_hot_keys_is_salted(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "true", "spark.sql.shuffle.partitions": "400"}
    )
    df = spark.range(3000).select((col("id") % 300).alias("key"))
    assert list(HotKeys.find(df, ["key"]).slices.values()) == [3] * 300


def test_duplicate_rows_are_distributed_across_partitions(spark, names):
    duplicates_df = spark.range(ROW_COUNT, numPartitions=16).select(
        (col("id") * 0).alias("key")
    )
    assert (
        largest_task_share(join_skewed_left(duplicates_df, names, ["key"], ["key"]))
        < 0.4
    )


def test_salting_is_deterministic_when_task_retry_reorders_rows(facts):
    hot_keys = HotKeys.find(facts, ["key"])
    shuffled_df = facts.repartition(4, "id")
    first_df, retry_df = (
        shuffled_df.sortWithinPartitions("id", ascending=asc) for asc in (True, False)
    )
    assert_same_rows(hot_keys.deal(first_df, ["id"]), hot_keys.deal(retry_df, ["id"]))


def test_rejects_join_types_that_preserve_replicated_side(facts, names):
    with pytest.raises(ValueError, match="full"):
        join_skewed_left(facts, names, ["key"], ["id"], "full")
