"""Import and export of landed files as a folder of plain files, for use with external tools.

Spark's built-in file sources skip empty files and names that start with a dot or an
underscore. Here the executors list and read the folder directly, so every file is included.
"""

import math
from collections.abc import Iterator
from itertools import count
from posixpath import dirname, join
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, zeroifnull

from feedstrata.storage.batches import BatchTable
from feedstrata.storage.folders import exists, make_folder, new_temp_path, qualify_path
from feedstrata.storage.tables import materialize

# Target input size per task, and how much a task buffers before emitting a batch.
BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 8 << 20

_ENTRY_SCHEMA = "path string, is_folder boolean, modified_us bigint, size bigint"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as relative ``path``, ``modified_at`` and ``content``.

    Files are materialized once to shared storage. Mirror them into a landing area to load them.
    """
    source_uri = _to_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(source_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(batch["path"].to_pylist(), 1):
                with file_system.open_input_stream(
                    join(root, path), compression=None
                ) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BYTES_PER_BATCH or files_read == len(batch):
                    entries = batch[files_read - len(contents) : files_read]
                    yield entries.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    files = _list_entries(spark, source_uri).filter("NOT is_folder")
    total_bytes = files.agg(zeroifnull(F.sum("size"))).first()[0]
    num_partitions = max(
        math.ceil(total_bytes / BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    content_df = files.repartition(num_partitions, "path").mapInArrow(
        read_files, f"{_ENTRY_SCHEMA}, content binary"
    )
    modified_at = timestamp_micros("modified_us").alias("modified_at")
    return materialize(
        content_df.select("path", modified_at, col("content").cast("string")), "files"
    )


def export_files(files: DataFrame, folder: str) -> int:
    """Write files (``path``, ``content``) to a new folder from the executors; return the count."""
    if exists(files.sparkSession, folder):
        raise FileExistsError(f"{folder} exists already.")
    make_folder(files.sparkSession, folder)
    target_uri = _to_uri(files.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                if ".." in path.split("/"):
                    raise ValueError(f"The landed path {path} leads out of the folder.")
                file_system.create_dir(dirname(f"{root}/{path}"))
                with file_system.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    contents = files.select("path", col("content").cast("binary"))
    return (
        contents.mapInArrow(write_files, "files bigint")
        .agg(zeroifnull(F.sum("files")))
        .first()[0]
    )


def _list_entries(spark: SparkSession, source_uri: str) -> DataFrame:
    """List all files and folders under a URI breadth-first, scanning each level in parallel."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(source_uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                {
                    "path": join(folder, entry.base_name),
                    "is_folder": not entry.is_file,
                    "modified_us": (entry.mtime_ns or 0) // 1000,
                    "size": entry.size or 0,
                }
                for entry in file_system.get_file_info(FileSelector(join(root, folder)))
                if entry.type in (FileType.File, FileType.Directory)
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    listing_table = BatchTable(spark, new_temp_path(spark, "listing"), _ENTRY_SCHEMA)
    folders = spark.sql("SELECT '' AS path")
    for depth in count():
        listing_table.append(folders.mapInArrow(list_folders, _ENTRY_SCHEMA), depth)
        subfolders = listing_table.read(depth).filter("is_folder").select("path")
        if subfolders.isEmpty():
            return listing_table.read()
        folders = subfolders.repartition(spark.sparkContext.defaultParallelism, "path")


def _to_uri(spark: SparkSession, folder: str) -> str:
    return quote(qualify_path(spark, folder), safe="/:@")
