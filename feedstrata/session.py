"""Spark session setup and job submission helpers."""

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 16

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single value can hold a whole file, so the default of 4096 would overflow a column vector.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A stream killed while logging its first offset leaves an orphan file. This check attributes it
    # to another query and blocks the restart. Safe to disable, as no streams share a checkpoint.
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false",
    # Recording the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for the jobs. These settings do not affect results."""
    builder = SparkSession.builder.appName("feedstrata")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that small tables do not leave the cluster idle.

    Results are in input order. If an action fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
