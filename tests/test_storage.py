"""Test idempotent writes and failure recovery for stored tables."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from feedstrata.storage.batches import BatchTable
from feedstrata.storage.folders import new_temp_path
from feedstrata.storage.tables import publish, read_published
from tests.comparing import get_file_mtimes, collect_sorted_rows, table

COUNTS_SCHEMA = "key bigint, n bigint"


def add(existing_df, new_df):
    return existing_df.unionByName(new_df).groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def ones(spark):
    return table(spark, COUNTS_SCHEMA, [(key, 1) for key in range(20)])


def test_temp_paths_are_unique_and_under_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=None
    )
    assert new_temp_path(session, "job").startswith("hdfs:///shared/job-")
    assert new_temp_path(session, "job") != new_temp_path(session, "job")


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_local_session_gets_default_checkpoint_dir():
    context = Mock(master="local[2]")
    context.getCheckpointDir.side_effect = [None, "file:/scratch"]
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert new_temp_path(session, "job").startswith("file:/scratch/job-")
    context.setCheckpointDir.assert_called_once()


def test_publish_replaces_existing_table(tmp_path, ones):
    publish(ones, "report", str(tmp_path))
    assert collect_sorted_rows(
        publish(ones.filter("key = 3"), "report", str(tmp_path))
    ) == [(3, 1)]


def with_injected_failure(df):
    return df.withColumn("n", when(col("key") < 19, 1).otherwise(raise_error("stop")))


def test_failed_publish_preserves_previous_version(spark, tmp_path, ones):
    publish(ones, "report", str(tmp_path))
    with pytest.raises(Exception, match="stop"):
        publish(with_injected_failure(ones.repartition(4)), "report", str(tmp_path))
    assert collect_sorted_rows(
        read_published(spark, f"{tmp_path}/report")
    ) == collect_sorted_rows(ones)

    publish(ones.limit(0), "report", str(tmp_path))
    assert read_published(spark, f"{tmp_path}/report").isEmpty()


def test_committed_batch_is_not_rewritten(spark, tmp_path, ones):
    batch_table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    batch_table.append(ones, 0)
    mtimes_before = get_file_mtimes(tmp_path)
    batch_table.append(ones, 0)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_uncommitted_batch_is_not_visible_and_is_rewritten_on_retry(
    spark, tmp_path, ones
):
    batch_table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    batch_table.append(ones, 0)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert batch_table.read().count() == 0
    with pytest.raises(RuntimeError, match="unfinished"):
        batch_table.stream()

    batch_table.append(ones, batch_table.next_batch())
    assert collect_sorted_rows(batch_table.read()) == collect_sorted_rows(ones)


def test_batch_table_supports_schema_evolution(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path))
    batch_table.append(table(spark, "a int", [(1,)]), 9)
    batch_table.append(table(spark, "a int, b int", [(2, 3)]), 10)
    assert collect_sorted_rows(batch_table.read()) == [(1, None), (2, 3)]
