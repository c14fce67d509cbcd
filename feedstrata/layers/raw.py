"""The raw layer: every version of every landed file, stored as text."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    map_from_entries,
    octet_length,
    struct,
    transform,
    when,
)

from feedstrata import feed
from feedstrata.functions import json_text
from feedstrata.functions.paths import (
    file_name,
    has_parent_folder,
    table_name,
    table_name_for_file,
)
from feedstrata.layers.columns import LINEAGE_COLUMNS, with_named_columns
from feedstrata.model.population import is_population_file
from feedstrata.session import run_concurrently
from feedstrata.sources import delimited
from feedstrata.storage.batches import BatchTable
from feedstrata.storage.tables import repartition_by_size
from feedstrata.streaming.runs import for_each_batch

_FEED_FILES = (
    feed.CURRENT_FILE,
    feed.HISTORY_FILE,
    feed.SERIES_FILE,
    *feed.PASS_THROUGH_FILES,
)
_FEED_TABLES = [table_name_for_file(name) for name in _FEED_FILES]
_OTHER_TABLES = "other"

# Must exceed the partition count: a writer that hits this limit sorts its remaining rows.
_MAX_OPEN_FILES = len(_FEED_TABLES) + 2

_PROVENANCE_SCHEMA = "source_file string, delivery bigint, ingested_at timestamp"
_LINE_SCHEMA = f"{_PROVENANCE_SCHEMA}, table_name string, fields map<string,string>, rescued_data string"
_DOCUMENT_SCHEMA = (
    f"{_PROVENANCE_SCHEMA}, fields map<string,string>, rescued_data string"
)
_LOG_SCHEMA = f"{_PROVENANCE_SCHEMA}, table_name string, header array<string>, outcome string, reason string"


@dataclass(frozen=True)
class RawLayer:
    """Append-only text tables for tab-separated lines (grouped by file name) and JSON documents.

    Values are not cast or trimmed here, so a bad value cannot fail a load. With ``strict_headers``,
    a file is also rejected if it has an unnamed column or names that differ only in case.
    """

    spark: SparkSession
    folder: str
    strict_headers: bool = False

    @property
    def documents(self) -> BatchTable:
        """One row per population document, with its top-level ``fields`` as JSON text.

        If it is not a valid JSON object, ``fields`` is null and ``rescued_data`` holds its text.
        """
        return BatchTable(self.spark, f"{self.folder}/documents", _DOCUMENT_SCHEMA)

    @property
    def log(self) -> BatchTable:
        """One row per file version seen; ``outcome`` is loaded, rejected, removed or ignored."""
        return BatchTable(self.spark, f"{self.folder}/log", _LOG_SCHEMA)

    @property
    def lines(self) -> BatchTable:
        """One row per data line, with its ``table_name`` and its ``fields`` keyed by header name.

        Each feed table has its own partition. All other tables share one, sorted by table name,
        so that unexpected file names cannot inflate the number of output files.
        """
        return BatchTable(
            self.spark, f"{self.folder}/lines", _LINE_SCHEMA, partition_by="shelf"
        )

    def loaded_files(self) -> DataFrame:
        """Return the log entries for successfully loaded tab-separated files."""
        return self.log.read().filter(
            (col("outcome") == "loaded") & col("header").isNotNull()
        )

    def table(self, name: str) -> DataFrame:
        """Read a table's lines, with columns inferred from the headers of all its files."""
        table_filter = col("table_name") == name
        lines = self.lines.only(name if name in _FEED_TABLES else _OTHER_TABLES).read()
        return with_named_columns(
            lines.filter(table_filter), self.loaded_files().filter(table_filter)
        )

    def load(self, files: DataFrame) -> None:
        """Ingest new files from a stream of ``path``, ``delivery`` and ``content``, then stop."""
        for_each_batch(self._classified(files), self.folder, self._load_batch)

    def _classified(self, files: DataFrame) -> DataFrame:
        is_feed_file = file_name("path").isin(*_FEED_FILES)
        is_delimited = is_feed_file | has_parent_folder("path", feed.FEED_FOLDER)
        is_present = col("content").isNotNull()
        outcome = (
            when(~is_present, "removed")
            .when(col("reason").isNotNull(), "rejected")
            .when(col("header").isNotNull() | col("is_document"), "loaded")
            .otherwise("ignored")
        )
        return (
            files.select(
                col("path").alias("source_file"),
                "delivery",
                current_timestamp().alias("ingested_at"),
                table_name("path").alias("table_name"),
                when(is_present & is_delimited, delimited.parse_header()).alias(
                    "header"
                ),
                (is_present & is_population_file("path")).alias("is_document"),
                "content",
            )
            .withColumn(
                "reason", delimited.get_header_error(col("header"), self.strict_headers)
            )
            .withColumn("outcome", outcome)
        )

    def _load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Micro-batches run in the stream's own session, so the caller's config is unaffected.
        batch_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        )
        files = repartition_by_size(
            batch_df, "source_file", octet_length("content")
        ).persist()
        try:
            writes = {
                self.lines: _parse_lines(files),
                self.documents: _parse_documents(files),
                self.log: files.select(*self.log.schema().names),
            }
            run_concurrently(
                self.spark,
                [partial(table.append, df, batch_id) for table, df in writes.items()],
            )
        finally:
            files.unpersist()


def _parse_lines(files: DataFrame) -> DataFrame:
    table_col = col("table_name")
    partition_key = when(table_col.isin(*_FEED_TABLES), table_col).otherwise(
        _OTHER_TABLES
    )
    valid_files = files.filter(col("header").isNotNull() & col("reason").isNull())
    # Sort the files before exploding them into lines, which take many times more space.
    sorted_files = valid_files.withColumn("shelf", partition_key).sortWithinPartitions(
        "shelf", "table_name"
    )
    return delimited.parse_data_lines(sorted_files).select(
        *LINEAGE_COLUMNS,
        "ingested_at",
        "table_name",
        delimited.build_field_map().alias("fields"),
        delimited.get_surplus_text().alias("rescued_data"),
        "shelf",
    )


def _parse_documents(files: DataFrame) -> DataFrame:
    def serialize_entry(entry: Column) -> Column:
        return struct(entry["key"], json_text.as_json(entry["value"]))

    content = col("content")
    entries = when(
        json_text.is_json(content),
        json_text.object_entries(json_text.mark_strings(content)),
    )
    fields = map_from_entries(transform(entries, serialize_entry))
    return (
        files.filter("is_document")
        .select(*LINEAGE_COLUMNS, "ingested_at", fields.alias("fields"), content)
        .withColumn("rescued_data", when(col("fields").isNull(), content))
        .drop("content")
    )
