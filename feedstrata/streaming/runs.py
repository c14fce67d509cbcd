"""Run streaming queries over all available data, checkpointing to ``folder/checkpoint``."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedstrata.storage.keyed import KeyedTable
from feedstrata.storage.tables import column_names

logger = logging.getLogger(__name__)


def append_stream(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> str:
    """Append each new row of a stream to a table exactly once, and return the table's path."""
    path = f"{folder}/data"
    writer = df.writeStream.format("parquet").partitionBy(*partition_by)
    _run_available_now(writer.option("path", path), folder)
    return path


def for_each_batch(
    df: DataFrame, folder: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` on each new micro-batch. The last batch may be replayed after a restart."""
    _run_available_now(df.writeStream.foreachBatch(handler), folder)


def aggregate_stream(
    df: DataFrame,
    table: KeyedTable,
    aggregate: Callable[[DataFrame], DataFrame],
    after_merge: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Aggregate each new micro-batch and merge it into a keyed table exactly once.

    ``df`` must have the table's columns, and ``aggregate`` must return one row per key. It is
    applied to the batch, then to the union of that result and the stored rows. ``after_merge``
    receives the changed rows and the batch ID so that it can update derived tables. Once all
    available data is processed, the table is compacted if needed.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = table.merge(
            aggregate(batch_df),
            lambda old, new: aggregate(old.unionByName(new)),
            batch_id,
        )
        if after_merge:
            after_merge(changed_df, batch_id)

    for_each_batch(df.select(*column_names(table.schema)), table.folder, merge_batch)
    table.compact()


def _run_available_now(writer: DataStreamWriter, folder: str) -> None:
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()
        raise
    if logger.isEnabledFor(logging.INFO):
        for progress in query.recentProgress:
            metrics = {
                name: row.asDict() for name, row in progress.observedMetrics.items()
            }
            logger.info(
                "%s: finished batch %d %s", folder, progress.batchId, metrics or ""
            )
