"""Tests for the tables that jobs persist alongside their results, and for job parameters."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from feedstrata.jobs import JOBS
from feedstrata.plans import gold, monitoring, releases, silver, table_checks
from feedstrata.sources.tables import read_table
from feedstrata.storage.tables import read_published
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql, table
from tests.feed_rows import description, make_landed_file, make_observation, write_feed
from tests.job_sql import JOB_SQL


@pytest.mark.parametrize(
    "name",
    [
        "gold_best_year_labelled",
        "gold_population_stats",
        "gold_series_yearly_population",
        "land_api_then_refresh",
        "load_run_metrics",
        "medallion_rule_history",
        "sector_measure_dashboard",
        "silver_population",
        "silver_series_snapshot",
    ],
)
def test_rerun_in_same_directory_is_idempotent(spark, awkward_feed, tmp_path, name):
    JOBS[name](spark, awkward_feed, str(tmp_path))
    rerun_df = JOBS[name](spark, awkward_feed, str(tmp_path))
    assert_same_rows(rerun_df, run_sql(JOB_SQL[name], awkward_feed))


@pytest.mark.parametrize(
    "job", [gold.gold_population_stats, gold.gold_population_stats_in_sql]
)
def test_population_stats_handle_zero_or_one_record(spark, awkward_feed, job):
    assert job(spark, awkward_feed, first_year=1, last_year=2).collect() == [
        (None, None)
    ]
    assert job(spark, awkward_feed, first_year=2013, last_year=2013).collect() == [
        (5.0, None)
    ]


@pytest.mark.parametrize(
    "job",
    [gold.gold_series_yearly_population, gold.gold_series_yearly_population_in_sql],
)
def test_yearly_population_joins_within_each_volume_and_sorts_by_year(
    spark, tmp_path, job
):
    def make_population_json(*populations: tuple) -> str:
        records = [
            {"Nation ID": nation, "Year": 2016, "Population": n}
            for nation, n in populations
        ]
        return json.dumps({"data": records})

    feed = write_feed(
        tmp_path,
        obs_current=[
            make_observation(" A ", "2017", "Q02", "-"),
            make_observation("A", "2016", "Q02", "1"),
            make_observation(
                "A", "2016", "Q02", "2", source_file="v2/pr/pr.data.0.Current"
            ),
            make_observation("A", "2016", "Q01", "3"),
            make_observation("AB", "2016", "Q02", "4"),
        ],
        landed_files=[
            make_landed_file(
                "v1/population.json",
                make_population_json(("N", 5), ("N", 5), (None, 7.9)),
            ),
            make_landed_file("v3/population.json", make_population_json(("N", 9))),
        ],
    )
    report_df = job(spark, feed, series_id="A", period="Q02")
    assert [row.year for row in report_df.collect()] == [2016] * 4 + [2017]
    assert collect_sorted_rows(report_df) == [
        (2016, 1.0, "5"),
        (2016, 1.0, "5"),
        (2016, 1.0, "7"),
        (2016, 2.0, "not available"),
        (2017, None, "not available"),
    ]


@pytest.mark.parametrize(
    "job", [gold.gold_best_year_labelled, gold.gold_best_year_labelled_in_sql]
)
def test_best_year_preserves_ties_when_summing_many_rows(spark, tmp_path, job):
    feed = write_feed(tmp_path)
    value = when(col("id") < 500_000, "100.2").when(col("id") % 2 == 0, "100.1")
    spark.range(1_000_000, numPartitions=1).select(
        lit("A").alias("series_id"),
        when(col("id") < 500_000, "2020").otherwise("2021").alias("year"),
        value.otherwise("100.3").alias("value"),
    ).write.parquet(f"{feed}/obs_current.parquet", mode="append")
    best_years = collect_sorted_rows(job(spark, feed), "best_year", "value")
    assert best_years == [(2020, 50_100_000.0), (2021, 50_100_000.0)]


def test_series_snapshot_preserves_new_source_columns(spark, tmp_path):
    raw_df = table(
        spark, "line_id bigint, series_id string, `base yr.` string", [(1, " A", "17 ")]
    )
    raw_df.write.parquet(str(tmp_path / "series_raw.parquet"))
    (row,) = silver.silver_series_snapshot(spark, str(tmp_path)).collect()
    assert row.asDict() == {"series_id": "A", "base yr.": "17"}


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_feed, tmp_path
):
    quarantined_df = table_checks.observation_quarantine(
        spark, awkward_feed, str(tmp_path)
    )
    accepted_df = read_published(spark, str(tmp_path / "accepted"))
    assert dict(accepted_df.dtypes)["year"] == "int"
    assert_same_rows(
        accepted_df.select("line_id").union(quarantined_df.select("line_id")),
        read_table(spark, awkward_feed, "obs_current").select("line_id"),
    )


def test_load_metrics_overwrite_recomputed_dates_and_retain_expired_dates(
    spark, tmp_path
):
    old, recent, extra = (
        make_observation("A", "2020", "Q01", "1", release) for release in (1, 2, 2)
    )
    for name, rows in {
        "before": [old, recent],
        "after": [recent, recent, extra],
    }.items():
        feed = write_feed(tmp_path / name, obs_current=rows)
        metrics_df = monitoring.load_run_metrics(spark, feed, str(tmp_path / "job"))
    assert collect_sorted_rows(
        metrics_df, "load_date", "row_count", "redelivered_rows"
    ) == [
        (old["ingested_at"].date(), 1, 0),
        (recent["ingested_at"].date(), 3, 1),
    ]


def test_series_history_inserts_late_arriving_release_in_order(spark, tmp_path):
    on_time_rows = [
        description("A", release, sector_code="30") for release in (1, 9, 10)
    ]
    for rows in [on_time_rows, [description("A", 5, sector_code="40")]]:
        feed = write_feed(tmp_path / "feed", series_raw=rows)
        history_df = releases.series_dimension_history(
            spark, feed, str(tmp_path / "job")
        )
    assert collect_sorted_rows(
        history_df, "version_no", "sector_code", "from_release", "to_release"
    ) == [
        (1, "30", 1, 5),
        (2, "40", 5, 9),
        (3, "30", 9, None),
    ]


def test_as_of_cutoff_is_exclusive(spark, tmp_path):
    cutoff = datetime(2024, 7, 1, tzinfo=UTC)
    rows = [
        make_observation(
            "A", "2020", "Q01", "1", 1, ingested_at=cutoff - timedelta(microseconds=1)
        ),
        make_observation("A", "2020", "Q01", "2", 2, ingested_at=cutoff),
        make_observation("B", "2020", "Q01", "3", 1, ingested_at=cutoff),
    ]
    as_of_df = releases.observations_as_of(
        spark, write_feed(tmp_path, obs_current=rows), cutoff
    )
    assert as_of_df.collect() == [("A", 2020, "Q01", 1.0, 1, 2.0, 2)]
