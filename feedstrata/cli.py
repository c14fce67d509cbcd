"""Land, load, clean and report on a statistics feed.

Arguments can be read from a file, one per line, by passing @FILE; keep one per environment.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from feedstrata.jobs import JOBS
from feedstrata.layers.catalog import SchemaNames
from feedstrata.layers.clean import CleanLayer
from feedstrata.layers.raw import RawLayer
from feedstrata.layers.reports import ReportLayer, ReportSettings
from feedstrata.plans.fetching import fetch_sources
from feedstrata.plans.landing import RequestLogs, land_sources, mirror_files
from feedstrata.plans.medallion import Medallion
from feedstrata.session import build_session
from feedstrata.sources.landing_area import LandingArea
from feedstrata.sources.plain_folder import export_files, read_folder
from feedstrata.sources.tables import SCHEMAS
from feedstrata.sources.web import WebClient

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedstrata").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    return options.command(SparkSession.getActiveSession() or build_session(), options)


def land(spark: SparkSession, options: argparse.Namespace) -> int:
    """Download the sources and land what changed. If a source failed, so does this, in the end."""
    sources = _read_sources(spark, options.sources)
    if options.contact:
        client = WebClient(options.contact, tasks_per_host=options.tasks_per_host)
        logs = fetch_sources(sources, client, options.requests, options.tasks)
    else:
        logs = RequestLogs.read(spark, options.requests)
    outcomes = land_sources(LandingArea(spark, options.landing), sources, logs)
    tally = dict(outcomes.groupBy("outcome").count().collect())
    for outcome, count in sorted(tally.items()):
        print(f"{outcome}: {count}")
    return 0 if set(tally) <= {"ok"} else 1


def mirror(spark: SparkSession, options: argparse.Namespace) -> int:
    """Make the landing area hold what a folder of ordinary files holds."""
    mirror_files(LandingArea(spark, options.landing), read_folder(spark, options.files))
    return 0


def export(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write the files of the landing area into a new folder as ordinary files."""
    count = export_files(
        _require_landing_area(spark, options.landing).files(), options.files
    )
    print(f"{count} files written")
    return 0


def refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Take what is new in the landing area through the raw, clean and report layers."""
    settings = ReportSettings(
        options.first_year, options.last_year, options.series, options.period
    )
    layers = Medallion(
        RawLayer(spark, options.raw),
        CleanLayer(spark, options.clean),
        ReportLayer(spark, options.reports, settings),
        (
            SchemaNames.with_prefix(options.register)
            if options.register
            else SchemaNames()
        ),
    )
    layers.refresh(_require_landing_area(spark, options.landing))
    return 0


def daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Land and then refresh. A failed source fails the run, once all the rest is done."""
    landed = land(spark, options)
    return refresh(spark, options) or landed


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one job on the tables of a data folder, and show or store its result."""
    job = JOBS[options.job]
    settings = {
        each.name: getattr(options, each.name) for each in _get_optional_parameters(job)
    }
    result = job(spark, options.data, **settings)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "feedstrata", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log each batch and its rule counts"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, **folders: str) -> argparse.ArgumentParser:
        purpose = command.__doc__
        sub = commands.add_parser(command.__name__, help=purpose, description=purpose)
        sub.set_defaults(command=command)
        for name, meaning in folders.items():
            sub.add_argument(f"--{name}", required=True, metavar="PATH", help=meaning)
        return sub

    area = {"landing": "folder of the landing area"}
    inputs = {"sources": "source list, CSV or Parquet", "requests": "request logs"}
    layers = {"raw": "raw layer", "clean": "clean layer", "reports": "report layer"}
    _add_landing_options(add(land, **inputs, **area))
    add(mirror, files="folder to read", **area)
    add(export, **area, files="folder to create")
    _add_report_options(add(refresh, **area, **layers))
    both = add(daily, **inputs, **area, **layers)
    _add_landing_options(both)
    _add_report_options(both)
    _add_job_subcommands(add(run))
    return parser


def _add_landing_options(parser: argparse.ArgumentParser) -> None:
    mode = parser.add_mutually_exclusive_group(required=True)
    mode.add_argument(
        "--contact", metavar="E-MAIL", help="address to send with each request"
    )
    mode.add_argument(
        "--offline", action="store_true", help="land the requests logged so far"
    )
    parser.add_argument("--tasks", type=int, help="tasks that download at once")
    parser.add_argument("--tasks-per-host", type=int, default=WebClient.tasks_per_host)


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--register", metavar="PREFIX", help="offer the layers as catalog schemas"
    )
    parser.add_argument("--first-year", type=int, default=ReportSettings.first_year)
    parser.add_argument("--last-year", type=int, default=ReportSettings.last_year)
    parser.add_argument("--series", default=ReportSettings.series_id)
    parser.add_argument("--period", default=ReportSettings.period)


def _add_job_subcommands(parser: argparse.ArgumentParser) -> None:
    """Give each job a sub-command whose options are the job's optional parameters."""
    jobs = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        sub = jobs.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        sub.add_argument(
            "--data", required=True, metavar="PATH", help="folder of the input tables"
        )
        sub.add_argument(
            "--output", metavar="PATH", help="new folder to store the result in"
        )
        for parameter in _get_optional_parameters(job):
            sub.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_argument_type(parameter),
                default=parameter.default,
                help="default: %(default)s",
            )


def _get_optional_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _get_argument_type(parameter: inspect.Parameter) -> Callable[[str], object]:
    kind, *_ = get_args(parameter.annotation) or [parameter.annotation]
    return _instant if kind is datetime else kind


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _require_landing_area(spark: SparkSession, folder: str) -> LandingArea:
    area = LandingArea(spark, folder)
    if not area.deliveries.batches():
        raise SystemExit(f"Nothing has been landed in {folder}.")
    return area


def _read_sources(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS["source_list"])
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)
