"""Test the URL filtering and licence family jobs against DuckDB on the sample tables."""

import pytest

from feedstrata.llm import jobs, jobs_sql
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(jobs.url_verdicts, jobs_sql.URL_VERDICTS_SQL, id="urls"),
        pytest.param(
            jobs.licence_report, jobs_sql.LICENCE_FAMILY_MATCHES_SQL, id="licences"
        ),
    ],
)
def test_job_matches_reference_sql(spark, sample_feed, job, sql):
    expected = run_sql(sql, sample_feed)
    assert_same_rows(job(spark, sample_feed).select(*expected.column_names), expected)
