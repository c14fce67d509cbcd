"""End-to-end edge case tests that run jobs on small inputs with hand-computed results."""

import hashlib
import json
from datetime import UTC, datetime, timedelta

import pytest

from feedstrata.jobs import JOBS
from tests.comparing import assert_same_rows, table
from tests.feed_rows import (
    START,
    make_code_label,
    description,
    make_landed_file,
    make_links_page,
    make_observation,
    make_request,
    make_source,
    write_feed,
)

CURRENT_FILE = "v1/pr/pr.data.0.Current"


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on the given tables and asserts the expected rows."""

    def assert_job_output(
        job_name: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        result_df = JOBS[job_name](spark, write_feed(tmp_path, **tables))
        assert_same_rows(
            result_df, table(spark, result_df.schema.toNullable().toDDL(), expected)
        )

    return assert_job_output


def minutes_after_start(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_quarterly_observations(series_id: str, year: int, *values: str) -> list[dict]:
    return [
        make_observation(series_id, str(year), f"Q0{n}", value)
        for n, value in enumerate(values, 1)
    ]


def document(*records: tuple) -> str:
    keys = ("Nation ID", "Year", "Population")
    return json.dumps(
        {"data": [dict(zip(keys, record, strict=True)) for record in records]}
    )


def make_column_specs(*columns: tuple) -> list[dict]:
    keys = ("spec_id", "file_name", "column_name", "data_type", "required")
    return [
        dict(zip(keys, (n, "f", *column), strict=True))
        for n, column in enumerate(columns)
    ]


def test_listing_deduplicates_links_per_page_and_ignores_failed_pages(check):
    url = "http://h/pr/"
    first_page = make_links_page(
        "/pr/a", "/pr/a", "/pr/b", "c", "http://h/pr/d", "/pr/e/", "/PR/f"
    )
    pages = [
        make_request(url, first_page),
        make_request(url, make_links_page("/pr/a"), minutes=5),
        make_request(url, "", 503),
    ]
    expected = [
        (url, "a", f"{url}a", 2, minutes_after_start(0), minutes_after_start(5), True),
        (url, "b", f"{url}b", 1, minutes_after_start(0), minutes_after_start(0), False),
    ]
    check("listing_file_urls", expected, listing_pages=pages)


def test_manifest_detects_byte_identical_files_and_per_folder_name_collisions(check):
    files = {
        "a/pr.Class": "é\n",
        "a/pr_class": "é\r\n",
        "b/pr.class": "é\n",
        "x[1]": "",
    }
    digests = [
        hashlib.sha256(content.encode()).hexdigest() for content in files.values()
    ]
    expected = [
        ("a/pr.Class", "pr.Class", "pr_class", 3, digests[0], 2, True),
        ("a/pr_class", "pr_class", "pr_class", 4, digests[1], 1, True),
        ("b/pr.class", "pr.class", "pr_class", 3, digests[2], 2, False),
        ("x[1]", "x[1]", "x[1]", 0, digests[3], 1, False),
    ]
    check(
        "landed_file_manifest",
        expected,
        landed_files=[make_landed_file(*file) for file in files.items()],
    )


def test_schema_drift_blocks_only_on_duplicate_or_missing_required_columns(check):
    files = [
        make_landed_file("1/f", "\n b \ta\r\n"),
        make_landed_file("2/f", "A\tc\tc\n"),
        make_landed_file("3/F", "z\n"),
    ]
    expected = [
        ("2/f", "a", "missing", True),
        ("2/f", "b", "missing", False),
        ("2/f", "A", "unexpected", False),
        ("2/f", "c", "repeated", True),
    ]
    specs = make_column_specs(
        ("a", "int", False), ("a", "int", True), ("b", "int", False)
    )
    check("schema_drift_report", expected, landed_files=files, column_specs=specs)


def test_validation_enforces_int32_finite_doubles_and_required_values(check):
    content = "n\tx\n +2147483647 \t1e3\n2147483648\tNaN\n1.0\t \n"
    files = [
        make_landed_file("1/f", content),
        make_landed_file("2/f", "y\n1\n"),
        make_landed_file("3/f", "n\tn\n1\t1\n"),
    ]
    expected = [
        ("1/f", 0, "n", 3, 0, 2, False),
        ("1/f", 1, "x", 3, 1, 1, False),
        ("2/f", 0, "n", 1, 1, 0, False),
        ("2/f", 1, "x", 1, 1, 0, True),
    ]
    specs = make_column_specs(("n", "int", True), ("x", "double", False))
    check("landed_value_validation", expected, landed_files=files, column_specs=specs)


def test_line_numbers_include_blank_lines_and_trailing_tab_adds_field(check):
    content = "\na\tb\n1\t2\n \t \n1\t2\t\r\n 1\n1\t2\t3\t4"
    expected = [
        ("pr/f", 5, 2, 3, "1\t2\t", ""),
        ("pr/f", 6, 2, 1, " 1", None),
        ("pr/f", 7, 2, 4, "1\t2\t3\t4", "3\t4"),
    ]
    files = [make_landed_file("pr/f", content), make_landed_file("xpr/f", content)]
    check("ragged_line_rescue", expected, landed_files=files)


def test_duplicate_json_key_uses_type_of_last_value(check):
    responses = [
        make_request(
            "u", '{"data": [{"Year": "x", "Year": 1}, {"Year": 2}, 5]}', minutes=2
        ),
        make_request(
            "u",
            '{"data": {"Year": 2013.0, "year": null, "Population": 1.5}}',
            minutes=1,
        ),
        make_request("u", '{"data": {"Year": 3}}', status=500),
    ]
    expected = [
        ("Year", "integer", 2, 1, minutes_after_start(2), True),
        ("Year", "decimal", 1, 1, minutes_after_start(1), False),
        ("year", "null", 1, 1, minutes_after_start(1), False),
        ("Population", "decimal", 1, 1, minutes_after_start(1), True),
    ]
    check("json_field_drift", expected, api_responses=responses)


def test_duplicate_check_distinguishes_null_from_empty_and_ignores_null_keys(check):
    duplicate_series = [
        description("A", sector_code="1"),
        description(" A", 2, sector_code="1 "),
    ]
    entries = [("3", None), ("3", " "), ("03", "x"), (None, "x"), (None, "y")]
    check(
        "dimension_key_duplicates",
        [("series_raw", "A", 2, 1), ("code_labels.class", "3", 2, 2)],
        series_raw=[*duplicate_series, description(None), description(None)],
        code_labels=[make_code_label("class", *entry) for entry in entries],
    )


def test_orphan_check_preserves_leading_zeros_flags_blanks_and_ignores_nulls(check):
    observations = [
        make_observation("A ", None, "Q01", None),
        make_observation(None, None, " ", None),
    ]
    observations += [
        make_observation("B", None, None, None, source_file=name) for name in "xxy"
    ]
    expected = [
        ("obs_current", "series_id", "B", 3, 2),
        ("obs_current", "period", "", 1, 1),
        ("series_raw", "measure_code", "3", 1, 1),
    ]
    codes = [("period", "Q01"), ("measure", "03"), ("class", "3")]
    check(
        "orphan_references",
        expected,
        obs_current=observations,
        series_raw=[description("A", measure_code="3", class_code="3")],
        code_labels=[make_code_label(*code, "x") for code in codes],
    )


def test_redeliveries_and_later_releases_are_not_key_conflicts(check):
    redelivered = make_observation("A", "2020", "Q01", "1")
    conflicts = [
        make_observation("B", "2020", "Q01", value)
        for value in ("1.5", "15e-1", "NaN", "2")
    ]
    check(
        "observation_key_conflicts",
        [(CURRENT_FILE, 1, "B", 2020, "Q01", 4, 2, 1.5, 2.0)],
        obs_alldata=[
            redelivered,
            redelivered,
            make_observation("A", "2020", "Q01", "2", 2),
            *conflicts,
            conflicts[0],
        ],
    )


def test_reconciliation_is_null_safe_and_excludes_years_before_2010(check):
    check(
        "current_alldata_reconciliation",
        [("A", 2, 2, 1, 1, 0.2)],
        obs_current=make_quarterly_observations("A", 2010, "1.0", "-", "0.1", "-", "7")
        + make_quarterly_observations("B", 2009, "1"),
        obs_alldata=make_quarterly_observations("A", 2010, "1", "NaN", "0.3", "99")
        + make_quarterly_observations("A", 2011, "1"),
    )


def test_annual_average_tolerance_is_inclusive(check):
    observations = [
        *make_quarterly_observations("A", 2020, "1", "1", "1", "1", "1.1"),
        *make_quarterly_observations("A", 2021, "1", "2", "3", "4", "2.399999"),
        *make_quarterly_observations("A", 2022, "1", "-", "3", "4", "50"),
    ]
    check(
        "annual_average_check",
        [("A", 2021, 2.399999, 2.5, -0.100001)],
        obs_alldata=observations,
    )


def test_failures_since_last_success_exclude_equal_timestamps(check):
    def make_requests(source_id: int, *failure_minutes: int) -> list[dict]:
        failures = [
            make_request("u", "", None, source_id, minutes)
            for minutes in failure_minutes
        ]
        return [make_request("u", "", 200, source_id), *failures]

    check(
        "source_fetch_health",
        [
            (1, 3, 2, minutes_after_start(0), 1, False),
            (2, 3, 2, minutes_after_start(0), 2, True),
            (3, 0, 0, None, 0, True),
        ],
        source_list=[make_source(n, "api", "u", "p") for n in (1, 2, 3)],
        api_responses=make_requests(1, 0, 1),
        file_fetches=make_requests(2, 1, 2),
        listing_pages=make_requests(9, 1),
    )


def test_column_profile_trims_only_spaces_and_counts_code_points(spark, tmp_path):
    years = [None, "  ", " 1", "1", "\t1", "-2", "١", "😀😀😀"]
    feed = write_feed(
        tmp_path, obs_current=[make_observation("A", year, None, "1") for year in years]
    )
    profile_df = JOBS["raw_column_profile"](spark, feed).filter(
        "table_name = 'obs_current'"
    )
    stats = {row.column_name: row[2:] for row in profile_df.collect()}
    assert (stats["year"], stats["period"]) == (
        (8, 1, 1, 2, 3, 6, 3),
        (8, 8, 0, 0, 0, 0, None),
    )


def test_latest_release_is_selected_before_invalid_rows_are_dropped(check):
    retained = [make_observation("A", "2020", "Q01", value, 10) for value in ("1", "2")]
    excluded = [
        make_observation("OLD", "2020", "Q01", "1", 9),
        make_observation("B", "2020", "Q01", "1", 1, source_file="spoilt"),
        make_observation("B", "n/a", "Q01", "1", 2, source_file="spoilt"),
        make_observation("C", "2020", "Q01", "1", source_file="gone"),
    ]
    check(
        "latest_release_snapshot",
        [
            (
                row["line_id"],
                CURRENT_FILE,
                10,
                "A",
                2020,
                "Q01",
                float(row["value"]),
                None,
            )
            for row in retained
        ],
        obs_current=[*retained, retained[0], *excluded],
        landed_files=[
            make_landed_file(CURRENT_FILE, ""),
            make_landed_file("spoilt", ""),
        ],
    )


def test_revision_stats_require_numeric_values_in_two_releases_and_include_zero_deltas(
    check,
):
    updates = [
        ("Q01", "2", 2),
        ("Q01", "-", 3),
        ("Q02", "5", 2),
        ("Q03", "9", 1),
        ("Q04", "-", 2),
    ]
    observations = make_quarterly_observations("A", 2020, "5", "5", "5", "5") + [
        make_observation("A", "2020", *update) for update in updates
    ]
    check(
        "revision_size_by_year",
        [("Unknown", 2020, 2, 1, -1.5, 1.5, 3.0)],
        obs_current=observations,
    )


def test_population_stats_use_latest_fetch_and_inclusive_year_range(check):
    first_doc = document(
        ("N", 2012, 1), ("N", 2013, 99), ("N", 2015, 20), ("N", 2019, 1)
    )
    second_doc = document(
        ("N", 2013, 30.9), ("N", 2018, 10), ("N", 2018, 4), (" N", 2014, 5)
    )
    check(
        "population_stats_by_nation",
        [("N", 3, 20.0, 10.0, -20), (" N", 1, 5.0, None, 0)],
        api_responses=[
            make_request("u", first_doc),
            make_request("u", second_doc),
            make_request("u", first_doc, 503),
        ],
    )


def test_per_capita_sums_max_population_per_non_null_nation(check):
    records = [
        ("N", 2020, 1),
        ("N", 2020, 3),
        ("M", 2020, 1),
        (None, 2020, 50),
        ("N", 2021, 0),
    ]
    expected = [
        ("A", 2020, "Q01", "v1", 2.0, 4, 500_000.0),
        ("A", 2021, "Q01", "v1", 2.0, 0, None),
        ("A", 2022, "Q01", "v1", 2.0, None, None),
    ]
    check(
        "series_per_capita",
        expected,
        obs_current=[
            row
            for year in (2020, 2021, 2022)
            for row in make_quarterly_observations("A", year, "2", "-")
        ],
        landed_files=[
            make_landed_file("v1/population.json", document(*records)),
            make_landed_file("v2/population.json", document(("N", 2022, 9))),
        ],
    )


def test_catalog_uses_latest_label_and_expands_footnotes_in_source_order(check):
    codes = {"sector_code": "1", "measure_code": "3", "seasonal_code": "S"}
    series = [description("A", 2, footnote_codes="R, P,?,R", **codes), description("A")]
    series.append(description("B"))
    entries = [
        ("sector", "1", "Old"),
        ("sector", "1", "New"),
        ("measure", "03", "Yield"),
        ("seasonal", "S", "Adjusted"),
        ("footnote", "P", "Early"),
        ("footnote", "R", "Revised"),
    ]
    expected = [
        ("A", "New", None, None, None, "Adjusted", "Revised; Early; Revised"),
        ("B", None, None, None, None, "Unknown", "Unknown"),
    ]
    labels = [make_code_label(*entry) for entry in entries]
    check("series_catalog_labelled", expected, series_raw=series, code_labels=labels)


def test_corrected_best_year_excludes_annual_averages_and_superseded_values(check):
    observations = [
        *make_quarterly_observations("A", 2020, "0.1", "0.2"),
        *make_quarterly_observations("A", 2021, "0.3"),
        *make_quarterly_observations("A", 2022, "9", "-", "-", "0.1", "9"),
        make_observation("A", "2022", "Q01", "-", 2),
        *make_quarterly_observations("B", 2020, "-"),
    ]
    check(
        "best_year_corrected",
        [
            ("A", 2020, 0.3, 2, None, None, "Adjusted"),
            ("A", 2021, 0.3, 1, None, None, "Adjusted"),
        ],
        obs_current=observations,
        series_raw=[description("A", seasonal_code="S")] * 2,
        code_labels=[make_code_label("seasonal", "S", "Adjusted")],
    )


def test_top_series_keeps_ties_and_ranks_only_complete_years_of_index_series(check):
    values = {"A": "5", "B": "5", "C": "4", "D": "4", "E": "3", "GROWTH": "9"}
    observations = [
        row
        for series_id, value in values.items()
        for row in make_quarterly_observations(series_id, 2020, *[value] * 4)
    ]
    series = [
        description(series_id, sector_code="1", duration_code="3")
        for series_id in [*"ABCDE", "PART"]
    ]
    rankings = [("A", 20.0, 1), ("B", 20.0, 1), ("C", 16.0, 3), ("D", 16.0, 3)]
    check(
        "top_series_by_sector",
        [
            ("1", 2020, series_id, None, total, rank)
            for series_id, total, rank in rankings
        ],
        obs_current=observations
        + make_quarterly_observations("PART", 2020, "99", "99", "99"),
        series_raw=[*series, description("GROWTH", sector_code="1", duration_code="2")],
    )


def test_dashboard_subtotals_weight_by_point_count_and_distinguish_unknown_from_all(
    check,
):
    series = [
        description("A", sector_code="1", measure_code="m", duration_code="3"),
        description("B", measure_code="m", duration_code="3"),
    ]
    a_stats = (1, 2, 2.0, 1.0, 3.0)
    b_stats = (1, 1, 8.0, 8.0, 8.0)
    combined_stats = (2, 3, 4.0, 1.0, 8.0)
    expected = [
        ("detail", 2020, "1", "m", *a_stats),
        ("detail", 2020, "Unknown", "m", *b_stats),
        ("sector", 2020, "1", "All", *a_stats),
        ("sector", 2020, "Unknown", "All", *b_stats),
        ("measure", 2020, "All", "m", *combined_stats),
        ("year", 2020, "All", "All", *combined_stats),
    ]
    observations = (
        make_quarterly_observations("A", 2020, "1", "3")
        + make_quarterly_observations("B", 2020, "8")
        + make_quarterly_observations("C", 2020, "99")
    )
    check(
        "sector_measure_dashboard",
        expected,
        obs_current=observations,
        series_raw=series,
    )


def test_population_upsert_flags_reverted_values_as_revised(check):
    batches = [
        [("N", 1, 5), ("N", 2, 7), ("N", 3, 1), ("N", 3, 2)],
        [("N", 1, 6)],
        [("N", 1, 5)],
    ]
    responses = [make_request("u", document(*records)) for records in batches]
    first_id, _, last_id = (response["fetch_id"] for response in responses)
    check(
        "population_upsert",
        [
            ("N", 1, 5, last_id, 5, True),
            ("N", 2, 7, first_id, 7, False),
            ("N", 3, 2, first_id, 1, True),
        ],
        api_responses=[
            *responses,
            make_request("u", document(("N", 2, 0)), status=500),
        ],
    )


def test_as_of_join_ignores_descriptions_from_later_releases(check):
    observations = [
        make_observation("A", "2020", "Q01", "1", release) for release in (1, 2, 3, 4)
    ]
    labels = [(None, None), (2, "Farms"), (2, "Farms"), (4, "Works")]
    check(
        "stream_labelled_observations",
        [
            (row["line_id"], "A", 2020, "Q01", 1.0, *label, None)
            for row, label in zip(observations, labels)
        ],
        obs_current=observations,
        series_raw=[
            description("A", 4, sector_code="2"),
            description("A", 2, sector_code="1"),
        ],
        code_labels=[
            make_code_label("sector", "1", "Farms"),
            make_code_label("sector", "2", "Works"),
        ],
    )


def test_drop_rate_of_exactly_one_percent_does_not_alert(check):
    def make_rows(source_file: str, valid_count: int) -> list[dict]:
        invalid_row = make_observation(
            None, "2013.5", "Q01", "1", source_file=source_file
        )
        return [
            invalid_row,
            *[make_observation(" ", " 2013", "Q01", "1", source_file=source_file)]
            * valid_count,
        ]

    day = datetime(2024, 4, 9, tzinfo=UTC)
    expected = [("at", day, 100, 1, 1, 1, False), ("above", day, 99, 1, 1, 1, True)]
    check(
        "stream_quality_alerts",
        expected,
        obs_current=make_rows("at", 99) + make_rows("above", 98),
    )


def test_stream_deduplicates_only_by_line_id_and_preserves_raw_text(check):
    first_row, second_row = (make_observation(" A", "n/a", None, "") for _ in range(2))
    expected = [
        (row["line_id"], CURRENT_FILE, 1, " A", "n/a", None, "", None)
        for row in (first_row, second_row)
    ]
    check(
        "stream_dedup_lines", expected, obs_alldata=[first_row, second_row, first_row]
    )


def test_refresh_uses_only_latest_successful_response_per_path(check):
    old_doc = document(("N", 2015, 1))
    new_doc = document(("N", 2013, 2), ("M", 2018, 2), ("N", 2019, 9))
    volumes = ["revised", "shared", "shared", "shared", "added", "down"]
    responses = [
        (new_doc, 200),
        (new_doc, 200),
        (old_doc, 200),
        (new_doc, 503),
        (new_doc, 200),
        ("{", 200),
    ]
    files = [
        make_landed_file(f"{volume}/population.json", old_doc)
        for volume in ("revised", "shared", "down")
    ]
    expected = [
        ("revised", True, 2, 2.0, 0.0),
        ("shared", False, 1, 1.0, None),
        ("added", False, 2, 2.0, 0.0),
        ("down", False, 1, 1.0, None),
        ("broken", False, 0, None, None),
    ]
    # The "{" documents are intentionally truncated JSON.
    check(
        "land_api_then_refresh",
        expected,
        source_list=[
            make_source(n, "api", "u", f"{volume}/population.json")
            for n, volume in enumerate(volumes)
        ],
        api_responses=[
            make_request("u", *response, source_id=n)
            for n, response in enumerate(responses)
        ],
        landed_files=[*files, make_landed_file("broken/population.json", "{")],
    )
