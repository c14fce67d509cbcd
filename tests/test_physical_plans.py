"""Test the physical plan properties that jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from feedstrata.jobs import JOBS
from feedstrata.model.observations import points
from feedstrata.model.population import get_valid_landed_records
from feedstrata.plans.landing import (
    RequestLogs,
    restore_landing_area,
    plan_website_actions,
)
from feedstrata.sources.landing_area import LandingArea
from feedstrata.sources.tables import read_table
from tests.comparing import get_physical_plan, collect_sorted_rows

# These jobs run linear algebra in NumPy on Arrow batches, or in MLlib.
NUMERICAL_JOBS = {
    "series_forecast",
    "series_robust_trend",
    "series_shape_clusters",
    "similar_series_search",
}

# These run the same plans as another layered job and only return a different table.
REPEATING_JOBS = {
    "bronze_load_log",
    "medallion_best_year_all_labels",
    "medallion_population_stats",
    "medallion_resume",
    "medallion_rule_history",
}


@pytest.fixture(autouse=True)
def as_if_all_tables_were_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def plans_of(spark, awkward_feed, monkeypatch):
    """Provide a function that runs a job and returns the physical plans of its writes and result."""
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        write_plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    def collect_job_plans(name: str) -> str:
        result_plan = get_physical_plan(JOBS[name](spark, awkward_feed))
        return "\n".join([*write_plans, result_plan])

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return collect_job_plans


@pytest.mark.parametrize("name", sorted(set(JOBS) - NUMERICAL_JOBS - REPEATING_JOBS))
def test_jobs_avoid_python_udfs_cross_joins_and_forced_broadcasts(plans_of, name):
    forbidden_operators = "EvalPython|InPandas|InArrow|Cartesian|NestedLoop|Broadcast"
    assert not re.findall(forbidden_operators, plans_of(name))


@pytest.mark.parametrize("form", ["", "_in_sql"])
def test_series_filter_is_pushed_down(plans_of, form):
    plans = plans_of(f"gold_series_yearly_population{form}")
    assert re.search(r"PushedFilters: \[.*StringContains\(series_id,PRS30006032", plans)


@pytest.mark.parametrize("form", ["", "_in_sql"])
def test_series_metadata_join_is_salted_for_hot_keys(plans_of, form):
    plans = plans_of(f"gold_best_year_labelled{form}")
    assert re.search(r"hashpartitioning\(series_id#\d+, _?slice#", plans)


@pytest.mark.parametrize("name", ["silver_population", "bronze_population_documents"])
def test_population_jobs_copy_only_population_files(
    spark, awkward_feed, tmp_path, name
):
    JOBS[name](spark, awkward_feed, str(tmp_path))
    copied_paths = collect_sorted_rows(
        LandingArea(spark, f"{tmp_path}/landing").manifest(), "path"
    )
    assert copied_paths and all(
        path.endswith("population.json") for (path,) in copied_paths
    )


@pytest.mark.parametrize(
    "name",
    [
        "annual_average_check",
        "series_annual_summary",
        "series_coverage_gaps",
        "series_exponential_smoothing",
        "series_outliers",
        "series_quarter_changes",
        "series_robust_trend",
        "series_trend_season_fit",
    ],
)
def test_series_jobs_scan_once_and_shuffle_twice(spark, awkward_feed, name):
    plan = get_physical_plan(JOBS[name](spark, awkward_feed))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_points_aggregates_before_shuffle_and_prunes_unused_columns(
    spark, awkward_feed
):
    plan = get_physical_plan(points(read_table(spark, awkward_feed, "obs_alldata")))
    before_shuffle = plan.partition("Exchange")[2]
    assert "partial_max" in before_shuffle and "IN (Q01,Q02,Q03,Q04)" in before_shuffle
    assert not re.findall("footnote_codes|source_file|ingested_at", before_shuffle)


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_feed):
    plan = get_physical_plan(JOBS["top_series_by_sector"](spark, awkward_feed))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_request_status_filter_is_pushed_down(spark, awkward_feed):
    plan = get_physical_plan(JOBS["listing_links"](spark, awkward_feed))
    assert re.search(r"PushedFilters: \[.*status,200", plan)


def test_file_name_filter_is_pushed_down(spark, awkward_feed):
    plan = get_physical_plan(
        get_valid_landed_records(read_table(spark, awkward_feed, "landed_files"))
    )
    assert re.search(r"PushedFilters: \[.*StringEndsWith\(path,/population.json", plan)


@pytest.mark.parametrize("name", ["land_all_sources", "listing_crawl_depth"])
def test_latest_request_aggregation_excludes_response_body(plans_of, name):
    assert not re.findall(r"max\(struct\(.*\b(?:html|body)#", plans_of(name))


def test_stale_download_filter_is_pushed_down(spark, awkward_feed):
    sources_df = read_table(spark, awkward_feed, "source_list")
    manifest_df = restore_landing_area(spark, awkward_feed).manifest()
    plan = get_physical_plan(
        plan_website_actions(
            sources_df, RequestLogs.read(spark, awkward_feed), manifest_df
        )
    )
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "content#" in line
    ]
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(fetch_id", scan)


def test_manifest_does_not_read_file_contents(spark, awkward_feed):
    assert "content" not in get_physical_plan(
        restore_landing_area(spark, awkward_feed).manifest()
    )
