"""Tests for analytical transformations on small inputs with hand-calculated expected results."""

import pytest

from feedstrata.model.observations import points, select_quarterly_points
from feedstrata.plans import (
    population,
    releases,
    series_models,
    series_reports,
    table_checks,
)
from feedstrata.sources.tables import read_table
from feedstrata.streaming.upserts import observations_upsert
from tests.comparing import assert_same_rows, collect_sorted_rows, table
from tests.feed_rows import make_observation, write_feed


@pytest.fixture
def series(spark):
    """Return a factory for consecutive quarterly points starting in 2010; None leaves a gap."""

    def make_points_df(**values_by_series):
        rows = [
            (series_id, 2010 + i // 4, f"Q0{i % 4 + 1}", value)
            for series_id, values in values_by_series.items()
            for i, value in enumerate(values)
        ]
        schema = "series_id string, year int, period string, value double"
        return select_quarterly_points(table(spark, schema, rows))

    return make_points_df


@pytest.fixture
def nation(spark):
    def make_population_df(population_by_year: dict[int, int]):
        rows = [("N", year, count) for year, count in population_by_year.items()]
        return table(spark, "nation_id string, year int, population bigint", rows)

    return make_population_df


def collect_in_time_order(df, column_name: str) -> list:
    return [row[-1] for row in collect_sorted_rows(df, "year", "period", column_name)]


def test_points_from_upserted_table_match_points_from_raw_rows(spark, awkward_feed):
    expected_df = points(read_table(spark, awkward_feed, "obs_current"))
    assert_same_rows(
        select_quarterly_points(observations_upsert(spark, awkward_feed)), expected_df
    )


def test_quarterly_changes_are_null_when_required_quarter_is_missing(series):
    changes_df = series_reports.compute_quarterly_changes(
        series(A=[1, 2, 4, 9, None, 12])
    )
    assert collect_in_time_order(changes_df, "quarter_change") == [None, 1, 2, 5, None]
    assert collect_in_time_order(changes_df, "year_change") == [
        None,
        None,
        None,
        None,
        10,
    ]
    assert collect_in_time_order(changes_df, "moving_mean") == [
        None,
        None,
        None,
        4,
        None,
    ]


def test_annual_summaries_rank_ties_equally_and_compute_change_only_between_complete_years(
    series,
):
    summary_df = series_reports.build_annual_summaries(
        series(A=[1, 1, 1, 1, 2, 2, 2, 2, 8])
    )
    assert collect_sorted_rows(
        summary_df, "year", "total", "total_change", "year_rank"
    ) == [
        (2010, 4, None, 3),
        (2011, 8, 4, 1),
        (2012, 8, None, 1),
    ]


def test_rebasing_requires_four_positive_quarters_in_base_year(series):
    points_df = series(A=[40, 50, 50, 60, 75], short=[1, 1, 1], zero=[0, 1, 1, 1])
    rebased_df = series_reports.rebase_series(points_df, base_year=2010)
    assert collect_in_time_order(rebased_df, "index_value") == [80, 100, 100, 120, 150]


def test_coverage_gaps_exclude_leading_and_trailing_nulls_and_span_years(series):
    gaps_df = table_checks.find_coverage_gaps(
        series(A=[None, 1, 1, None, None, None, 1, None])
    )
    assert collect_sorted_rows(gaps_df) == [("A", 2010, "Q04", 2011, "Q02", 3)]


def test_outliers_must_strictly_exceed_threshold(series):
    baseline_values = [9, 11] * 5 + [10]
    points_df = series(
        edge=[*baseline_values, 0, 20.5], flat=[7] * 11 + [7.1], short=[1] * 10 + [99]
    )
    assert collect_sorted_rows(
        series_models.detect_outliers(points_df),
        "series_id",
        "value",
        "median_deviation",
    ) == [
        ("edge", 20.5, 1),
        ("flat", 7.1, 0),
    ]


def test_seasonal_adjustment_leaves_only_trend(series):
    seasonal_effects = [3, -1, 0, -2]
    points_df = series(
        A=[i + seasonal_effects[i % 4] for i in range(9)], too_short=[1] * 7
    )
    adjusted_df = series_models.adjust_for_seasonality(points_df)
    assert collect_in_time_order(adjusted_df, "adjusted") == pytest.approx(range(9))


def test_exponential_smoothing_skips_missing_quarters(series):
    smoothed_df = series_models.apply_exponential_smoothing(series(A=[10, None, 20, 3]))
    assert collect_in_time_order(smoothed_df, "smoothed") == pytest.approx([10, 13, 10])
    assert collect_in_time_order(smoothed_df, "surprise") == pytest.approx(
        [None, 10, -10]
    )


def test_fit_recovers_trend_and_seasonal_levels(series):
    seasonal_levels = [100, 104, 97, 99]
    values = [2 * i / 4 + seasonal_levels[i % 4] for i in range(14)]
    (fit,) = series_models.fit_trend_and_seasonality(
        series(A=values, thin=values[:11])
    ).collect()
    assert fit == pytest.approx(("A", 14, 2, *seasonal_levels, 0), abs=1e-9)


def test_interpolates_only_short_population_gaps(nation):
    filled_df = population.interpolate_gaps(
        nation({2000: 10, 2003: 16, 2007: 99}), longest_gap=2
    )
    assert collect_sorted_rows(
        filled_df.filter("interpolated"), "year", "population"
    ) == [(2001, 12), (2002, 14)]


def test_population_projection_extrapolates_exponential_growth(nation):
    population_df = nation({2000: 1, 2001: 2, 2002: 4, 2004: 16, 2005: 32, 2006: 0})
    (projection,) = population.project_populations(
        population_df, years_ahead=1
    ).collect()
    assert projection == pytest.approx(("N", 2006, 5, 2, 64))


def test_correlation_is_null_for_constant_series(series, nation):
    points_df = series(falling=range(20, 0, -1), flat=[0.1] * 20).filter(
        "period = 'Q01'"
    )
    correlations_df = population.compute_correlations(
        points_df, nation({year: year for year in range(2010, 2015)})
    )
    assert collect_sorted_rows(correlations_df) == [
        ("falling", 5, pytest.approx(-1)),
        ("flat", 5, None),
    ]


def test_change_feed_deletes_and_reinserts_key_missing_from_one_release(
    spark, tmp_path
):
    values_by_release = {
        2: {"A": "1", "B": "1"},
        9: {"A": "1.0"},
        10: {"A": "-", "B": "1"},
    }
    rows = [
        make_observation(series_id, "2020", "Q01", value, release)
        for release, values in values_by_release.items()
        for series_id, value in values.items()
    ]
    feed = write_feed(tmp_path, obs_current=rows)
    changes_df = releases.release_change_feed(spark, feed).drop(
        "source_file", "year", "period"
    )
    assert collect_sorted_rows(changes_df) == [
        (9, "B", 2, "delete", 1, None),
        (10, "A", 9, "update", 1, None),
        (10, "B", 9, "insert", None, 1),
    ]
