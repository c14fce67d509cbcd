"""Test that per-task memory stays bounded when loading a delivery into the raw layer."""

import re

import pytest
from pyspark.sql.functions import input_file_name

from feedstrata import feed
from feedstrata.layers.catalog import build_raw_table_comments
from feedstrata.layers.raw import RawLayer
from feedstrata.plans.bronze import (
    bronze_load_log,
    bronze_table_catalog,
    load_feed_folders,
    get_raw_records,
)
from feedstrata.plans.landing import mirror_files
from feedstrata.sources.landing_area import LandingArea
from feedstrata.sources.plain_folder import read_folder
from feedstrata.storage.batches import BatchTable
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.feed_rows import make_landed_file, write_feed

FEED_FILES = [
    feed.CURRENT_FILE,
    feed.HISTORY_FILE,
    feed.SERIES_FILE,
    *feed.PASS_THROUGH_FILES,
]
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def steps_of_writing_lines(spark, tmp_path, monkeypatch):
    """Capture the Sort and Generate operators of partitioned writes, in reverse execution order."""
    operators, original_append = [], BatchTable.append

    def capture_plan_and_append(table, df, batch):
        if table.partition_by:
            explain_sql = "EXPLAIN INSERT INTO shelved SELECT fields, shelf FROM {rows}"
            plan = df.sparkSession.sql(explain_sql, rows=df).first()[0]
            operators.extend(re.findall(r"\b(Sort|Generate) ", plan))
        original_append(table, df, batch)

    spark.sql(
        "CREATE TABLE shelved (fields map<string,string>) USING parquet "
        f"PARTITIONED BY (shelf string) LOCATION '{tmp_path}/shelved'"
    )
    monkeypatch.setattr(BatchTable, "append", capture_plan_and_append)
    yield operators
    spark.sql("DROP TABLE shelved")


def test_files_are_sorted_before_exploding_into_lines(
    spark, tmp_path, steps_of_writing_lines
):
    paths = sorted(f"v1/pr/{name}" for name in [*FEED_FILES, "stray"])
    data_dir = write_feed(
        tmp_path / "data",
        landed_files=[make_landed_file(path, "n\n1\n") for path in paths],
    )
    original_max_writers = spark.conf.get(MAX_FILE_WRITERS_KEY)
    log_df = bronze_load_log(spark, data_dir)
    assert collect_sorted_rows(log_df, "source_file", "outcome") == [
        (path, "loaded") for path in paths
    ]
    assert steps_of_writing_lines == ["Generate", "Sort"]
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == original_max_writers


def test_large_folder_is_loaded_with_bounded_task_size(spark, tmp_path, monkeypatch):
    file_count = 60 * spark.sparkContext.defaultParallelism
    line = "x" * 997
    monkeypatch.setattr("feedstrata.storage.tables.BYTES_PER_TASK", 10_000)
    (tmp_path / "files" / "pr").mkdir(parents=True)
    for i in range(file_count):
        (tmp_path / "files" / "pr" / f"n{i}").write_text(f"n\n{line}\n")
    area = LandingArea(spark, f"{tmp_path}/landing")
    mirror_files(area, read_folder(spark, f"{tmp_path}/files"))
    raw = load_feed_folders(area.stream(), f"{tmp_path}/raw")

    expected = sorted((f"n{i}", f"pr/n{i}", f"n={line}") for i in range(file_count))
    assert collect_sorted_rows(get_raw_records(raw)) == expected
    task_counts_df = raw.lines.read().groupBy(input_file_name()).count()
    assert max(line_count for _, line_count in task_counts_df.collect()) <= 30


def test_catalog_covers_all_partitions_without_sorting_lines(
    spark, tmp_path, steps_of_writing_lines
):
    names = [*FEED_FILES, "stray.a", "stray.b"]
    files = [
        make_landed_file(f"v{n}/pr/{name}", "N\n1\n2\n")
        for n in range(20)
        for name in names
    ]
    catalog_df = bronze_table_catalog(
        spark, write_feed(tmp_path / "data", landed_files=files)
    )
    expected = sorted((name.lower().replace(".", "_"), "n", 20, 40) for name in names)
    assert (
        collect_sorted_rows(
            catalog_df, "table_name", "column_name", "file_count", "filled_count"
        )
        == expected
    )
    assert steps_of_writing_lines == ["Generate", "Sort"]


def test_table_comments_deduplicate_file_names_before_sorting(spark, tmp_path):
    raw = RawLayer(spark, f"{tmp_path}/raw")
    path_expr = (
        "concat('v', id, if(id = 7, '/pr/pr.class', '/pr/PR.Class')) AS source_file"
    )
    raw.log.append(
        spark.range(100).selectExpr(path_expr, "'pr_class' AS table_name"), 0
    )
    comments_df = build_raw_table_comments(raw)
    operators = re.findall(
        r"\b(Sort|HashAggregate|FileScan)\b", get_physical_plan(comments_df)
    )
    expected_comment = "Lines of the landed files named pr.class, every value as text."
    assert collect_sorted_rows(comments_df) == [("pr_class", expected_comment)]
    assert operators[-2:] == ["HashAggregate", "FileScan"]
