"""Utilities for reading Parquet tables and overwriting them in full or by partition."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, zeroifnull
from pyspark.sql.types import StructType

from feedstrata.storage.folders import (
    exists,
    get_last_committed_number,
    new_temp_path,
    format_numbered_path,
)

# About 1 TB of typical Parquet files. Limits the work lost when a batch fails.
FILES_PER_BATCH = 10_000

# By default, Spark ignores late files with a timestamp over a week older than the latest file.
UNLIMITED_FILE_AGE = "100000d"

# Target uncompressed size for a task that must hold all its rows in memory.
BYTES_PER_TASK = 64 << 20


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return StructType.fromDDL(schema).names


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession, pattern: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files under a path or glob pattern, reading each once."""
    reader = spark.readStream.options(
        maxFileAge=UNLIMITED_FILE_AGE, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(schema).parquet(pattern)


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire table with ``rows`` and return the stored table."""
    _overwrite(rows, path, partition_by, "static")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _overwrite(rows, path, partition_by, "dynamic")


def publish(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Publish the table ``name`` to ``folder`` or a new temp path, and return the stored table.

    Each call writes a new version and leaves earlier versions unchanged. Readers use the latest
    committed version, so failed or in-progress writes do not affect them.
    """
    spark = rows.sparkSession
    prefix = f"{folder or new_temp_path(spark, name)}/{name}/version="
    return replace_table(
        rows, format_numbered_path(prefix, get_last_committed_number(spark, prefix) + 1)
    )


def get_published_path(spark: SparkSession, table_path: str) -> str | None:
    """Return the path of a published table's latest committed version, or None if it has none."""
    version = get_last_committed_number(spark, f"{table_path}/version=")
    return (
        format_numbered_path(f"{table_path}/version=", version)
        if version >= 0
        else None
    )


def read_published(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest committed version of the table published at ``table_path``."""
    version_path = get_published_path(spark, table_path)
    if not version_path:
        raise FileNotFoundError(f"Nothing has been published in {table_path}.")
    return spark.read.parquet(version_path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute an intermediate result once and save it to shared storage to survive executor loss."""
    return replace_table(rows, new_temp_path(rows.sparkSession, purpose))


def rebalance_by(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance for well-sized output files, coalescing small partitions and splitting large ones."""
    return rows.hint("rebalance", column)


def repartition_by_size(rows: DataFrame, column: str, row_bytes: Column) -> DataFrame:
    """Repartition expensive rows to use all cores and limit the bytes per task.

    Scans are split by compressed size, which is a poor estimate of task memory. Partitions are
    measured using ``row_bytes`` and repartitioned by ``column`` if they are too few or too large.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    sizes_df = rows.groupBy(spark_partition_id()).agg(
        zeroifnull(F.sum(row_bytes)).alias("bytes")
    )
    num_partitions, max_bytes, total_bytes = sizes_df.agg(
        count("*"), F.max("bytes"), F.sum("bytes")
    ).first()
    if num_partitions > cores and max_bytes <= BYTES_PER_TASK:
        return rows
    return rows.repartition(
        cores * math.ceil((total_bytes or 1) / (cores * BYTES_PER_TASK)), column
    )


def _overwrite(rows: DataFrame, path: str, partition_by: str | None, mode: str) -> None:
    writer = rows.write.option("partitionOverwriteMode", mode)
    # Readers detect committed writes by the _SUCCESS marker, which a cluster may have disabled.
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
