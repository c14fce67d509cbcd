"""Tests for the numeric, whitespace, path and period column functions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substr, when

from feedstrata.functions import paths, periods
from feedstrata.functions.numbers import finite_or_null, stable_sum, to_double, to_int
from feedstrata.functions.text import is_blank, strip_white_space
from tests.comparing import evaluate_expression


def assert_expression_results(spark, expression, expected: dict) -> None:
    assert (
        dict(
            zip(expected, evaluate_expression(spark, expression, expected), strict=True)
        )
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_int_accepts_only_digits_with_optional_sign(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases = {"2013": 2013, "+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    invalid_inputs = ["", "x", "2013.5", "2013.", "1e3", "2_000", "0x1F", "7\t", "7\n"]
    invalid_inputs += ["2147483648", None]
    assert_expression_results(
        spark, to_int, valid_cases | dict.fromkeys(invalid_inputs)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_double_parses_decimals_and_returns_null_for_invalid_input(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases = {
        "1.5E0": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "-2": -2.0,
        "-Infinity": -math.inf,
    }
    invalid_inputs = ["", "-", ".", "1,5", "1.5d", "0x1p3", "1.5*", "\t1", "e5", None]
    assert_expression_results(
        spark, to_double, valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert math.isnan(evaluate_expression(spark, to_double, ["NaN"])[0])


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    expected = {"1e308": 1e308, "1e309": None, "-Infinity": None, "NaN": None}
    assert_expression_results(
        spark, lambda text: finite_or_null(to_double(text)), expected
    )


def test_stable_sum_is_exact_over_millions_of_rows(spark):
    df = spark.range(3_000_000, numPartitions=2).select(lit(100.1).alias("value"))
    builtin_total, stable_total = df.agg(F.sum("value"), stable_sum("value")).first()
    assert round(builtin_total, 6) != stable_total == 300_300_000


def test_stable_sum_handles_extreme_and_null_values(spark):
    for text, expected_total in {
        "1e-9": 2e-9,
        "1e305": 2e305,
        "-Infinity": -math.inf,
        "-": None,
    }.items():
        df = spark.range(2).select(to_double(lit(text)).alias("value"))
        assert df.agg(stable_sum("value")).first() == (expected_total,)


def test_stable_sum_is_exact_when_partial_sums_exceed_double_precision(spark):
    value = when(col("id") < 1000, 8e9).when(col("id") < 2000, 1e-6).otherwise(-8e9)
    df = spark.range(3000, numPartitions=1).select(value.alias("value"))
    assert df.agg(stable_sum("value")).first() == (0.001,)


def test_whitespace_includes_tabs_and_non_breaking_spaces(spark):
    assert_expression_results(
        spark, strip_white_space, {"\xa0\t a  b \r": "a  b", " ": "", "a": "a"}
    )
    assert_expression_results(
        spark, is_blank, {"": True, " \t\xa0\r": True, " . ": False}
    )


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (paths.file_name, {"v/pr/a.b": "a.b", "top": "top", "v/": ""}),
        (paths.folder_of, {"v/pr/島": "v/pr/", "top": ""}),
        (paths.volume_of, {"v/pr/a": "v", "top": "top"}),
        (
            paths.table_name,
            {"v.1/PR.Data.0": "pr_data_0", "pr.notes[1].txt": "pr_notes[1]_txt"},
        ),
        (paths.url_path, {"https://h:8/a b/[1]/?q=/x#f": "/a b/[1]/", "https://h": ""}),
        (paths.url_origin, {"https://h:8/a/": "https://h:8", "/a/": ""}),
        (
            lambda path: paths.has_parent_folder(path, "pr"),
            {
                "pr/a": True,
                "v/pr/a": True,
                "v/xpr/a": False,
                "pr/old/a": False,
                "v/pr": False,
            },
        ),
    ],
)
def test_parses_path_and_url_components(spark, expression, expected):
    assert_expression_results(spark, expression, expected)


def test_quarter_index_rolls_over_to_next_year_after_q4(spark):
    def get_next_quarter(text):
        index = periods.quarter_index(substr(text, lit(4)).cast("int"), text) + 1
        return concat(periods.quarter_period(index), periods.quarter_year(index))

    assert_expression_results(
        spark,
        get_next_quarter,
        {"Q012020": "Q022020", "Q042020": "Q012021", "Q02-1": "Q03-1"},
    )


def test_utc_date_extracts_calendar_date_in_utc(spark):
    expected = {
        "2025-01-01 00:30:00Z": date(2025, 1, 1),
        "1969-12-31 23:59:59.9Z": date(1969, 12, 31),
    }
    assert_expression_results(
        spark, lambda text: periods.utc_date(text.cast("timestamp")), expected
    )
