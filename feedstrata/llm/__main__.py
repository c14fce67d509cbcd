"""Run one corpus job on a data folder and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedstrata.llm.jobs import JOBS
from feedstrata.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser("feedstrata.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="folder to create"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
