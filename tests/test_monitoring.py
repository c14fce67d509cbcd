"""Test daily load metrics on large inputs and heavily duplicated lines."""

import re
from datetime import timedelta

from feedstrata.plans.monitoring import summarise_daily_loads, load_run_metrics
from feedstrata.plans.monitoring_sql import DAILY_LOADS
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.feed_rows import START, make_observation, write_feed

ROWS_PER_TASK = "feedstrata.operators.distinct.ROWS_PER_TASK"


def make_numbered_lines(spark, row_count: int, line_id_expr: str = "id"):
    return spark.range(row_count).selectExpr(
        "'obs_current' AS dataset",
        f"{line_id_expr} AS line_id",
        "'v1/pr/pr.data.0.Current' AS source_file",
        "timestamp_seconds(0) AS released_at",
        "timestamp_seconds(60) AS ingested_at",
    )


def test_unique_line_ids_skip_map_side_aggregation(spark):
    plan = get_physical_plan(summarise_daily_loads(make_numbered_lines(spark, 100)))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(.*line_id#.*\n(.*)", plan)
    assert shuffle_inputs and not any("Aggregate" in node for node in shuffle_inputs)


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(ROWS_PER_TASK, 100)
    plan = get_physical_plan(summarise_daily_loads(make_numbered_lines(spark, 50_000)))
    assert re.findall(r"hashpartitioning\(.*line_id#\w+, (\d+)\)", plan) == ["500"]


def test_hot_line_id_is_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(ROWS_PER_TASK, 100)
    loads_df = summarise_daily_loads(make_numbered_lines(spark, 1000, "least(id, 500)"))
    plan = get_physical_plan(loads_df)
    assert re.search(r"Exchange hashpartitioning\(.*line_id#.*\n.*Aggregate", plan)
    assert collect_sorted_rows(
        loads_df, "file_count", "row_count", "redelivered_rows"
    ) == [(1, 1000, 499)]


def test_redeliveries_are_counted_exactly_by_dataset_and_day(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ROWS_PER_TASK, 50)
    lines = [
        make_observation(
            "A",
            "2020",
            "Q01",
            "1",
            1 + n % 3,
            line_id=n**7,
            source_file=f"v{n % 4}/pr/x",
        )
        for n in range(-100, 100)
    ]
    cross_day_duplicates = [
        lines[0] | {"ingested_at": START + timedelta(days=n % 2)} for n in range(90)
    ]
    current_rows = [*lines, *lines[:30], *[lines[0]] * 200, *cross_day_duplicates]
    feed = write_feed(tmp_path, obs_current=current_rows, obs_alldata=lines[:60])
    assert_same_rows(load_run_metrics(spark, feed), run_sql(DAILY_LOADS, feed))
