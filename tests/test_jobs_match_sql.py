"""Verify that every job with an exact result matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedstrata.jobs import JOBS
from tests.comparing import assert_same_rows, run_sql
from tests.job_sql import JOB_SQL

APPROXIMATE_JOBS = {
    "approx_heavy_values",
    "approx_series_counts",
    "approx_value_quantiles",
    "series_forecast",
    "series_robust_trend",
    "series_shape_clusters",
    "similar_series_search",
}


@pytest.fixture(scope="module", params=["sample_feed", "awkward_feed", "empty_feed"])
def feed(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, feed, request):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    test_items = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(spark, feed).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOB_SQL)
def test_job_matches_reference_sql(results, feed, empty_feed, name):
    expected = run_sql(JOB_SQL[name], feed)
    assert expected.num_rows > 0 or feed == empty_feed
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", sorted(APPROXIMATE_JOBS))
def test_approximate_job_handles_empty_input(spark, empty_feed, name):
    expected = [("all", 0, 0, 0)] if name == "approx_series_counts" else []
    assert JOBS[name](spark, empty_feed).collect() == expected
