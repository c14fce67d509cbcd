"""The landing area, which stores fetched source files unmodified."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from feedstrata.functions.json_text import normal_form
from feedstrata.functions.text import sha256_hex
from feedstrata.operators.versions import get_latest_records
from feedstrata.storage.batches import BatchTable

_DELIVERY_SCHEMA = (
    "path string, delivery bigint, modified_at timestamp, size_bytes bigint, sha256 string, "
    "json_sha256 string, content string"
)
_LOG_SCHEMA = (
    "source_id bigint, source_type string, path string, fetch_id bigint, action string, "
    "size_bytes bigint, logged_at timestamp"
)


@dataclass(frozen=True)
class LandingArea:
    """A folder of landed files, created on first use.

    Files arrive in numbered *deliveries*, stored as Parquet with one row per file. A later
    delivery replaces a path with a new row, or deletes it with a tombstone (null content).

    Files are not stored individually because a stream reads each path once, missing updates and
    deletes, and because listing billions of small files takes longer than loading them.
    """

    spark: SparkSession
    folder: str

    @property
    def deliveries(self) -> BatchTable:
        """The full history of file versions and tombstones."""
        return BatchTable(self.spark, f"{self.folder}/files", _DELIVERY_SCHEMA)

    @property
    def log(self) -> BatchTable:
        """The audit log of the action taken for each file, with one batch per landing run."""
        return BatchTable(self.spark, f"{self.folder}/log", _LOG_SCHEMA)

    def deliver(self, files: DataFrame, delivery: int | None = None) -> None:
        """Atomically write files (``path``, ``modified_at``, ``content``); null content deletes.

        Paths must be unique. The write is idempotent when a delivery number is given.
        """
        if delivery is None:
            delivery = self.deliveries.next_batch()
        delivery_df = files.select(
            "path",
            lit(delivery).cast("bigint").alias("delivery"),
            "modified_at",
            octet_length("content").cast("bigint").alias("size_bytes"),
            sha256_hex("content").alias("sha256"),
            sha256_hex(normal_form(col("content"))).alias("json_sha256"),
            "content",
        )
        self.deliveries.append(delivery_df, delivery)

    def manifest(self) -> DataFrame:
        """Return metadata for the current files without reading their content.

        ``sha256`` hashes the raw bytes; ``json_sha256`` hashes the canonical form of a JSON file.
        """
        versions = self.deliveries.read().drop("content")
        return get_latest_records(versions, ["path"], ["delivery"]).filter(
            col("sha256").isNotNull()
        )

    def files(self) -> DataFrame:
        """Return the current files as ``path``, ``modified_at`` and ``content``."""
        current_files = self.deliveries.read().join(
            self.manifest(), ["path", "delivery"], "semi"
        )
        return current_files.select("path", "modified_at", "content")

    def stream(self) -> DataFrame:
        """Stream file upserts and deletes as ``path``, ``delivery`` and ``content``."""
        return self.deliveries.stream().select("path", "delivery", "content")
