"""Append-only tables partitioned by batch ID."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedstrata.storage.folders import (
    exists,
    get_last_committed_number,
    glob_paths,
    format_numbered_path,
)
from feedstrata.storage.tables import (
    FILES_PER_BATCH,
    create_empty_df,
    replace_table,
    stream_parquet,
)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one subdirectory per batch, which makes appends idempotent.

    A batch is committed once its write succeeds. Appending a committed batch again is a no-op,
    while an uncommitted batch is overwritten.

    Without ``declared_schema``, the schema is inferred from the latest batch. Appending a batch
    with additional columns evolves the schema; those columns are null for older batches.

    ``partition_by`` names an extra column of the appended rows that is used only to partition
    each batch, so that :meth:`only` can prune partitions.
    """

    spark: SparkSession
    folder: str
    declared_schema: str | None = None
    partition_by: str | None = None
    partitions: Sequence[str] = ("*",)

    def only(self, *partitions: str) -> "BatchTable":
        """Return a view of the given partitions. Names must not contain special characters."""
        return replace(self, partitions=partitions)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob_paths(self.spark, f"{self.folder}/batch=*/_SUCCESS")
        return [int(dirname(marker).rpartition("=")[2]) for marker in markers]

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return get_last_committed_number(self.spark, f"{self.folder}/batch=") + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return exists(self.spark, f"{self._path(batch_id)}/_SUCCESS")

    def schema(self) -> StructType:
        """Return the table schema, which is empty if nothing is declared or committed."""
        if self.declared_schema:
            return StructType.fromDDL(self.declared_schema)
        last_id = self.next_batch() - 1
        return (
            self.spark.read.parquet(self._path(last_id)).schema
            if last_id >= 0
            else StructType()
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if not self.has_batch(batch_id):
            replace_table(df, self._path(batch_id), self.partition_by)

    def read(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [self._path(batch_id) for batch_id in batch_ids or self.batches()]
        if self.partition_by:
            paths = [
                match
                for path in paths
                for match in glob_paths(self.spark, self._parts(path))
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema())
        return self.spark.read.schema(self.schema()).parquet(*paths)

    def stream(self) -> DataFrame:
        """Read the table as a stream. Its writer must have finished, or rows may be read twice."""
        batch_paths = glob_paths(self.spark, f"{self.folder}/batch=*")
        if batch_paths and not exists(self.spark, f"{batch_paths[-1]}/_SUCCESS"):
            raise RuntimeError(
                f"{self.folder} has an unfinished batch; rerun its writer first."
            )
        pattern = self._parts(f"{self.folder}/batch=*")
        return stream_parquet(self.spark, pattern, self.schema(), FILES_PER_BATCH)

    def _path(self, batch_id: int) -> str:
        return format_numbered_path(f"{self.folder}/batch=", batch_id)

    def _parts(self, batch_path: str) -> str:
        values = ",".join(self.partitions)
        return (
            f"{batch_path}/{self.partition_by}={{{values}}}"
            if self.partition_by
            else batch_path
        )
