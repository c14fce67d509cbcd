"""Path utilities for shared storage on any Hadoop-compatible file system."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """A path of its own under ``spark.checkpoint.dir``, which every executor can reach.

    Results are read from there lazily, so the library leaves clearing it to the storage's
    expiry rules.
    """
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern, in sorted order."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def format_numbered_path(prefix: str, number: int) -> str:
    """Append a zero-padded number to ``prefix`` so that paths sort in numeric order."""
    return f"{prefix}{number:09d}"


def get_last_committed_number(spark: SparkSession, prefix: str) -> int:
    """Return the highest directory number with a ``_SUCCESS`` marker, or -1 if there is none."""
    paths = reversed(glob_paths(spark, f"{prefix}*"))
    return next(
        (int(path[-9:]) for path in paths if exists(spark, f"{path}/_SUCCESS")), -1
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path: absolute, with a scheme and no trailing slash."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and its parent directories if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.createNewFile(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> str:
    """Write a small file and return its qualified path. The file must not already exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file_system.makeQualified(path).toString()


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="feedstrata-"))
    return context.getCheckpointDir()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
