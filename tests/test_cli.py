"""End-to-end CLI tests, from source files to published reports."""

import pytest

from feedstrata.cli import main
from feedstrata.jobs import JOBS
from feedstrata.storage.tables import read_published
from tests.comparing import collect_sorted_rows
from tests.feed_rows import DATA_HEADER, make_request, write_feed

pytestmark = pytest.mark.usefixtures("spark")


def test_overwritten_source_file_updates_reports(spark, tmp_path):
    source_file = tmp_path / "files" / "v" / "pr" / "pr.data.0.Current"
    source_file.parent.mkdir(parents=True)
    landing_arg = f"--landing={tmp_path}/landing"
    layer_args = [
        f"--{layer}={tmp_path}/{layer}" for layer in ("raw", "clean", "reports")
    ]
    (tmp_path / "dev.args").write_text("\n".join([landing_arg, *layer_args]))

    for value in ("1", "2"):
        source_file.write_text(f"{DATA_HEADER}A\t2020\tQ03\t{value}\n")
        assert main(["mirror", f"--files={tmp_path}/files", landing_arg]) == 0
        assert (
            main(["refresh", f"@{tmp_path}/dev.args", "--series=A", "--period=Q03"])
            == 0
        )
    report_df = read_published(spark, f"{tmp_path}/reports/yearly_population")
    assert collect_sorted_rows(report_df) == [("v", 2020, 2.0, "not available")]

    assert main(["export", landing_arg, f"--files={tmp_path}/copy"]) == 0
    assert (
        tmp_path / "copy" / "v" / "pr" / source_file.name
    ).read_text() == source_file.read_text()


def test_refresh_fails_without_writing_reports_when_landing_dir_is_missing(tmp_path):
    dir_args = [
        f"--{name}={tmp_path}/{name}" for name in ("landing", "raw", "clean", "reports")
    ]
    with pytest.raises(SystemExit, match="Nothing has been landed"):
        main(["refresh", *dir_args])
    assert not (tmp_path / "reports").exists()


def test_land_ingests_valid_sources_then_fails_on_unknown_source_type(tmp_path, capsys):
    feed_dir = write_feed(tmp_path / "feed", api_responses=[make_request("u", "{}")])
    sources_csv = tmp_path / "sources.csv"
    sources_csv.write_text(
        "source_id,source_type,source_url,target_path\n1,api,u,a.json\n2,ftp,u,b/\n"
    )
    args = [
        f"--sources={sources_csv}",
        f"--requests={feed_dir}",
        f"--landing={tmp_path}/landing",
    ]
    assert main(["land", *args, "--offline"]) == 1
    assert capsys.readouterr().out == "ok: 1\nunknown_type: 1\n"


def test_daily_run_publishes_reports_then_exits_nonzero_when_a_source_fails(
    spark, tmp_path
):
    payload = '{"data": {"Year": 2015, "Population": 3}}'
    responses = [
        make_request("u", payload),
        make_request("v", "busy", status=503, source_id=2),
    ]
    feed_dir = write_feed(tmp_path / "feed", api_responses=responses)
    sources_csv = tmp_path / "sources.csv"
    header = "source_id,source_type,source_url,target_path"
    sources_csv.write_text(
        f"{header}\n1,api,u,a/population.json\n2,api,v,b/population.json\n"
    )
    args = [
        f"--sources={sources_csv}",
        f"--requests={feed_dir}",
        f"--landing={tmp_path}/landing",
    ]
    layer_args = [
        f"--{layer}={tmp_path}/{layer}" for layer in ("raw", "clean", "reports")
    ]
    assert main(["land", *args, "--offline"]) == 1
    assert main(["daily", *args, *layer_args, "--offline"]) == 1
    report_df = read_published(spark, f"{tmp_path}/reports/population_stats")
    assert collect_sorted_rows(report_df) == [("a", 3.0, None)]


@pytest.mark.parametrize(
    ("job", "option"),
    [
        ("top_series_by_sector", "--places=0"),
        ("observations_as_of", "--moment=2000-01-01"),
    ],
)
def test_job_parameters_are_exposed_as_cli_options(
    spark, awkward_feed, tmp_path, job, option
):
    assert (
        main(["run", job, f"--data={awkward_feed}", f"--output={tmp_path}/out", option])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
