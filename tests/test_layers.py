"""Integration tests for incremental loads through the raw, clean and report layers."""

import json
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from feedstrata.layers.catalog import (
    SchemaNames,
    to_catalog_identifier,
    register_raw_tables,
)
from feedstrata.layers.clean import CleanLayer
from feedstrata.layers.columns import MAX_NAMED_COLUMNS
from feedstrata.layers.raw import RawLayer
from feedstrata.layers.reports import REPORTS, ReportLayer, ReportSettings
from feedstrata.plans.bronze import load_feed_folders, get_raw_records
from feedstrata.plans.landing import mirror_files
from feedstrata.plans.medallion import Medallion, build_volume_overview
from feedstrata.sources.landing_area import LandingArea
from feedstrata.sources.plain_folder import read_folder
from feedstrata.storage.batches import BatchTable
from tests.comparing import get_file_mtimes, collect_sorted_rows, table
from tests.feed_rows import DATA_HEADER, START

SETTINGS = ReportSettings(series_id="A")


def deliver(area: LandingArea, files: dict[str, str | None]) -> None:
    rows = [(path, content, START) for path, content in files.items()]
    area.deliver(
        table(area.spark, "path string, content string, modified_at timestamp", rows)
    )


def population(by_year: dict[int, int]) -> str:
    return json.dumps(
        {"data": [{"Year": y, "Population": p} for y, p in by_year.items()]}
    )


def collect_report_rows(reports: ReportLayer) -> dict[str, list[tuple]]:
    return {name: collect_sorted_rows(reports.read(name)) for name in REPORTS}


def get_loaded_table_names(raw: RawLayer) -> list[str]:
    return sorted({row.table_name for row in raw.loaded_files().collect()})


@pytest.fixture
def area(spark, tmp_path):
    return LandingArea(spark, str(tmp_path / "landing"))


@pytest.fixture
def raw(spark, tmp_path):
    return RawLayer(spark, str(tmp_path / "raw"))


def test_raw_tables_load_each_file_once_and_evolve_catalog_schema(spark, area, raw):
    special_column = "sort no. (new), {a=b}; `x` 'y' \\ $"
    deliver(
        area,
        {"a/pr/pr.class": " code \tText\n1\t one \tsurplus\n", "a/pr/x[1]": "n\n1\n"},
    )
    raw.load(area.stream())
    register_raw_tables(raw, "evolving")
    deliver(
        area, {"b/pr/PR.Class": f"{special_column}\tcode\n9\t2\n", "b/pr/x1": "n\n2\n"}
    )
    raw.load(area.stream())
    raw.load(area.stream())
    register_raw_tables(raw, "evolving")

    assert get_loaded_table_names(raw) == ["pr_class", "x1", "x[1]"]
    assert collect_sorted_rows(
        spark.table(f"evolving.{to_catalog_identifier('x[1]')}"), "n"
    ) == [("1",)]
    for df in [raw.table("pr_class"), spark.table("evolving.pr_class")]:
        assert df.filter("ingested_at IS NULL").isEmpty()
        columns = ["code", "Text", special_column, "rescued_data", "source_file"]
        assert [
            [row[name] for name in columns] for row in df.orderBy("code").collect()
        ] == [
            ["1", " one ", None, "surplus", "a/pr/pr.class"],
            ["2", None, "9", None, "b/pr/PR.Class"],
        ]
    assert "pr.class" in spark.catalog.getTable("evolving.pr_class").description
    properties = dict(spark.sql("SHOW TBLPROPERTIES evolving.pr_class").collect())
    assert properties["feedstrata.layer"] == "raw"


def test_pass_through_tables_load_incrementally_and_evolve_schema(
    spark, tmp_path, area, raw
):
    clean = CleanLayer(spark, str(tmp_path / "clean"))
    for volume, content in {
        "a": "code\n 1 \tsurplus\n",
        "b": "no. [x]\tcode\n  \t2\n",
    }.items():
        deliver(area, {f"{volume}/pr/pr.period": content})
        raw.load(area.stream())
        clean.load(raw)
    period_df = clean.text_table("pr_period").drop("source_file", "delivery")
    assert period_df.columns == ["code", "no. [x]"]
    assert collect_sorted_rows(period_df) == [("1", None), ("2", "")]


def test_rejected_files_are_logged_without_failing_the_load(area, raw, caplog):
    headers = {"good": "a\tb", "twice": "a\t A", "unnamed": "a\t\tb", "none": " \n"}
    deliver(area, {f"pr/{name}": f"{header}\n" for name, header in headers.items()})
    loaded_layer = load_feed_folders(area.stream(), raw.folder)
    assert get_loaded_table_names(loaded_layer) == ["good"]
    assert collect_sorted_rows(
        loaded_layer.log.read(), "source_file", "outcome", "reason"
    ) == [
        ("pr/good", "loaded", None),
        ("pr/none", "rejected", "no header"),
        ("pr/twice", "rejected", "repeated column name"),
        ("pr/unnamed", "rejected", "empty column name"),
    ]
    assert "3 files have been rejected" in caplog.text


def test_partially_written_batch_resumes_without_duplicates(area, raw, monkeypatch):
    deliver(area, {"pr/first": "n\n1\n", "pr/second": "n\n2\n"})
    original_append = BatchTable.append

    def fail_on_log_append(self, df, batch):
        if self.folder.endswith("log"):
            raise ConnectionError("storage went away")
        original_append(self, df, batch)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage went away"
    ):
        patch.setattr(BatchTable, "append", fail_on_log_append)
        raw.load(area.stream())
    assert (raw.lines.read().count(), get_loaded_table_names(raw)) == (2, [])

    raw.load(area.stream())
    assert collect_sorted_rows(get_raw_records(raw), "record") == [("n=1",), ("n=2",)]
    assert raw.log.read().count() == 2


def test_raw_documents_store_values_as_strings_and_rescue_malformed_json(area, raw):
    # The second document is intentionally truncated.
    document = '{"n": 1.0,\n"s": "1", "data": [{}]}'
    deliver(area, {"a/population.json": document, "population.json": "{"})
    raw.load(area.stream())
    df = raw.documents.read().orderBy("source_file").select("fields", "rescued_data")
    assert df.collect() == [
        ({"n": "1.0", "s": '"1"', "data": "[{}]"}, None),
        (None, "{"),
    ]


def test_all_files_in_plain_folder_are_ingested_into_raw_layer(
    spark, tmp_path, area, raw
):
    folder = tmp_path / "files"
    for paths in [
        ["pr/x[1].txt", "pr/_notes"],
        ["pr/x1.txt", "pr/.hidden", "_b/pr/x1.txt"],
    ]:
        for path in paths:
            (folder / path).parent.mkdir(parents=True, exist_ok=True)
            (folder / path).write_text(f"name\n{path}\n")
        mirror_files(area, read_folder(spark, str(folder)))
        raw.load(area.stream())
    assert collect_sorted_rows(get_raw_records(raw)) == [
        ("_hidden", "pr/.hidden", "name=pr/.hidden"),
        ("_notes", "pr/_notes", "name=pr/_notes"),
        ("x1_txt", "_b/pr/x1.txt", "name=_b/pr/x1.txt"),
        ("x1_txt", "pr/x1.txt", "name=pr/x1.txt"),
        ("x[1]_txt", "pr/x[1].txt", "name=pr/x[1].txt"),
    ]


def test_many_distinct_headers_and_file_names_load_in_one_write(spark, tmp_path, area):
    notes = {f"v{n}/pr/pr.txt": f"Note {n:05d}\ntext {n}\n" for n in range(20_001)}
    unknown_files = {f"v/pr/stray{n}": "a\n1\n" for n in range(500)}
    deliver(
        area,
        notes
        | unknown_files
        | {"v/pr/pr.data.0.Current": f"{DATA_HEADER}A\t2020\tQ01\t4\n"},
    )
    layers = Medallion.in_folder(spark, str(tmp_path), SETTINGS)
    layers.refresh(area)
    assert collect_sorted_rows(
        layers.reports.read("best_year"), "series_id", "value"
    ) == [("A", 4.0)]
    assert get_raw_records(layers.raw).count() == 20_502
    assert len(list((tmp_path / "raw").rglob("*.parquet"))) < 100

    last_note_df = layers.raw.table("pr_txt").filter("source_file = 'v20000/pr/pr.txt'")
    assert f"Note {MAX_NAMED_COLUMNS - 1:05d}" in last_note_df.columns
    assert last_note_df.select("other_fields").first() == (
        {"Note 20000": "text 20000"},
    )


def test_refresh_joins_all_six_lookup_tables_and_is_idempotent(spark, tmp_path, area):
    series_header = "series_id\tsector_code\tclass_code\tmeasure_code\tduration_code\tfootnote_codes\n"
    lines = "A\t2013\tQ01\t1\nA\t2013\tQ02\t2\nA\t2020\tQ01\t3\nB\t2013\tQ01\t-\nB\tn/a\tQ01\t9\n"
    deliver(
        area,
        {
            "v/pr/pr.data.0.Current": DATA_HEADER + lines,
            "v/pr/pr.data.1.AllData": DATA_HEADER + " A \t1999\tQ01\t 5.5\tR\n",
            "v/pr/pr.series": series_header + "A \t30\t6\t03\t2\tR\nB\tS\n",
            "v/pr/pr.sector": "sector_code\tsector_name\n30\t Works \n",
            "v/pr/pr.class": "class_code\tclass_text\n6\tStaff\n",
            "v/pr/pr.measure": "measure_code\tmeasure_text\n03\tYield\n",
            "v/pr/pr.duration": "duration_code\tduration_text\n2\tGrowth\n",
            "v/pr/pr.footnote": "footnote_code\tfootnote_text\nR\tRevised\n",
            "v/pr/pr.seasonal": "Seasonal_code\tSeasonal_text\nS\tAdjusted\n",
            "v/population.json": population(
                {2012: 1, 2013: 10, 2015: 20, 2018: 30, 2019: 99}
            ),
        },
    )
    layers = Medallion.in_folder(spark, str(tmp_path), SETTINGS)
    layers.refresh(area)
    expected = {
        "population_stats": [("v", 20.0, 10.0)],
        "best_year": [
            ("v/pr/pr.data.0.Current", "A", 2013, 3.0, 2),
            ("v/pr/pr.data.0.Current", "A", 2020, 3.0, 1),
            ("v/pr/pr.data.0.Current", "B", 2013, None, 1),
        ],
        "best_year_labelled": [
            (
                "v/pr/",
                "A",
                2013,
                3.0,
                "Works",
                "Yield",
                "Revised",
                "Staff",
                "Growth",
                "Unknown",
            ),
            (
                "v/pr/",
                "A",
                2020,
                3.0,
                "Works",
                "Yield",
                "Revised",
                "Staff",
                "Growth",
                "Unknown",
            ),
            ("v/pr/", "B", 2013, None, None, None, "Unknown", None, None, "Adjusted"),
        ],
        "yearly_population": [
            ("v", 2013, 1.0, "10"),
            ("v", 2020, 3.0, "not available"),
        ],
    }
    assert collect_report_rows(layers.reports) == expected
    history_df = layers.clean.observations("pr.data.1.AllData").drop(
        "source_file", "delivery"
    )
    assert collect_sorted_rows(history_df) == [("A", 1999, "Q01", 5.5, "R")]
    assert layers.clean.text_table("pr_seasonal").columns[2:] == [
        "Seasonal_code",
        "Seasonal_text",
    ]

    raw_mtimes = get_file_mtimes(tmp_path / "raw")
    layers.refresh(area)
    assert get_file_mtimes(tmp_path / "raw") == raw_mtimes
    assert collect_report_rows(layers.reports) == expected

    rebuilt_reports = ReportLayer(spark, str(tmp_path / "rebuilt"), SETTINGS)
    rebuilt_reports.build(CleanLayer(spark, layers.clean.folder))
    assert collect_report_rows(rebuilt_reports) == expected


def test_replaced_and_deleted_files_are_excluded_from_reports_but_retained_in_raw_layer(
    spark, tmp_path, area
):
    def get_current_path(volume: str) -> str:
        return f"{volume}/pr/pr.data.0.Current"

    original = f"{DATA_HEADER}A\t2013\tQ01\t9\n"
    layers = Medallion.in_folder(
        spark, str(tmp_path), SETTINGS, SchemaNames.with_prefix("daily")
    )
    initial_files = {
        get_current_path(volume): original
        for volume in ["kept", "edited", "gone", "spoilt", "back"]
    }
    deliver(area, initial_files | {"edited/population.json": population({2014: 1})})
    layers.refresh(area)
    assert spark.table("daily_clean.pr_data_0_current").count() == 5
    assert spark.table("daily_reports.best_year").count() == 5

    deliver(
        area,
        {
            get_current_path("edited"): f"{DATA_HEADER}A\t2014\tQ01\t2\n",
            get_current_path("gone"): None,
            get_current_path("spoilt"): "year\tyear\n",
            get_current_path("back"): None,
            "edited/population.json": population({2014: 7}),
        },
    )
    deliver(area, {get_current_path("back"): original})
    layers.refresh(area)

    assert collect_sorted_rows(layers.reports.read("yearly_population")) == [
        ("back", 2013, 9.0, "not available"),
        ("edited", 2014, 2.0, "7"),
        ("kept", 2013, 9.0, "not available"),
    ]
    delivery_counts_df = (
        layers.raw.table("pr_data_0_current").groupBy("delivery").count()
    )
    assert collect_sorted_rows(delivery_counts_df) == [(0, 5), (1, 1), (2, 1)]

    assert collect_sorted_rows(
        spark.table("daily_clean.pr_data_0_current"), "value"
    ) == [(2,), (9,), (9,)]
    assert collect_sorted_rows(spark.table("daily_reports.best_year"), "value") == [
        (2,),
        (9,),
        (9,),
    ]
    assert collect_sorted_rows(build_volume_overview(spark, layers.schemas)) == [
        ("back", 1, 0, 1, 2013, 1, 1, None, None),
        ("edited", 1, 1, 1, 2014, 1, 0, 7.0, None),
        ("kept", 1, 0, 1, 2013, 1, 1, None, None),
    ]


def test_lookup_and_series_tables_are_registered_with_source_columns(
    spark, tmp_path, area
):
    layers = Medallion.in_folder(
        spark, str(tmp_path), schemas=SchemaNames(clean="lists")
    )
    deliver(area, {"a/pr/pr.series": "series_id\tunit\n A \t%\n\tno id\n"})
    layers.refresh(area)
    sectors = "code\tname [x]\n1\t Works \n"
    deliver(area, {"a/pr/pr.sector": sectors, "b/pr/pr.series": "series_id\nB"})
    layers.refresh(area)
    assert collect_sorted_rows(spark.table("lists.pr_series"), "series_id", "unit") == [
        ("A", "%"),
        ("B", None),
    ]
    assert collect_sorted_rows(spark.table("lists.pr_sector")) == [
        ("a/pr/pr.sector", 1, "1", "Works")
    ]
    assert all(
        entry.description
        for entry in spark.catalog.listTables("lists")
        if entry.namespace
    )


def test_failed_refresh_preserves_reports_and_retry_records_rule_metrics_once(
    spark, tmp_path, area, monkeypatch
):
    layers = Medallion.in_folder(spark, str(tmp_path), SETTINGS)
    lines = f"{DATA_HEADER}A\t2013\tQ01\t1\n\t2013.5\tQ01\t1\n \tn/a\tQ01\t1\n"
    deliver(
        area, {"a/pr/pr.data.0.Current": lines, "a/pr/pr.series": "series_id\tx\n\t1\n"}
    )
    layers.refresh(area)
    reports_before = collect_report_rows(layers.reports)

    deliver(area, {"b/pr/pr.data.0.Current": f"{DATA_HEADER}A\t2014\tQ01\t2\n"})
    for layer, method_name in [
        (CleanLayer, "_count_failures"),
        (CleanLayer, "load_population"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(layer, method_name, Mock(side_effect=ConnectionError))
            layers.refresh(area)
        assert collect_report_rows(layers.reports) == reports_before
    layers.refresh(area)

    history_df = layers.clean.rule_history.read()
    assert history_df.count() == 14
    assert collect_sorted_rows(history_df.filter("total_rows > 0")) == [
        (1, "pr.data.0.Current", "series_id_not_null", 3, 1, 2),
        (1, "pr.data.0.Current", "year_not_null", 3, 2, 2),
        (1, "pr.series", "series_id_not_null", 1, 1, 1),
        (2, "pr.data.0.Current", "series_id_not_null", 1, 0, 0),
        (2, "pr.data.0.Current", "year_not_null", 1, 0, 0),
        (2, "pr.series", "series_id_not_null", 1, 1, 1),
    ]


def test_only_updated_volumes_are_recomputed_unless_settings_change(
    spark, tmp_path, area, monkeypatch
):
    def refresh_and_collect(volume: str, settings: ReportSettings) -> list[tuple]:
        deliver(
            area, {f"{volume}/pr/pr.data.0.Current": f"{DATA_HEADER}A\t2013\tQ01\t1\n"}
        )
        layers = Medallion.in_folder(spark, str(tmp_path), settings)
        layers.refresh(area)
        return collect_sorted_rows(
            layers.reports.read("yearly_population"), "volume", "value"
        )

    assert refresh_and_collect("a", SETTINGS) == [("a", 1)]
    # Override observation values with 2 to identify which volumes are recomputed.
    original = CleanLayer.observations
    overrides = {"value": lit(2.0)}
    monkeypatch.setattr(
        CleanLayer, "observations", lambda clean: original(clean).withColumns(overrides)
    )
    assert refresh_and_collect("b", SETTINGS) == [("a", 1), ("b", 2)]
    assert refresh_and_collect("b", ReportSettings(2000, series_id="A")) == [
        ("a", 2),
        ("b", 2),
    ]
