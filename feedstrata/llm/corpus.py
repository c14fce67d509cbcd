"""Utilities for reading, sampling, filtering and partitioning the corpus tables."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from feedstrata.operators.skew import HotKeys

# Added to each row's text size, so that a byte budget also limits the number of empty rows.
ROW_OVERHEAD_BYTES = 64

# Number of hash slots in ``filter_by_doc_ids``, which caps its broadcast at 48 MB of numeric data.
FILTER_SLOTS = 2**21

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With full texts it uses hundreds of megabytes per worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def as_nondeterministic(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark a UDF as nondeterministic so that filtering on its result does not evaluate it twice."""
    return udf.asNondeterministic()


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def bounded_sample(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct rows by text hash, up to a total text size of ``max_bytes``."""
    fraction = max_bytes / max(_total_bytes(texts), 1)
    sample_key = shiftrightunsigned(xxhash64(text_or_empty()), 11) / 2.0**53
    sampled = texts.filter(
        (sample_key < fraction) & (_row_bytes() <= max_bytes)
    ).distinct()
    running_window = Window.orderBy(sample_key, *texts.columns).rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_running_total = sampled.withColumn(
        "_spent", F.sum(_row_bytes()).over(running_window)
    )
    return with_running_total.filter(col("_spent") <= max_bytes).drop("_spent")


def filter_by_doc_ids(
    documents: DataFrame, selected_ids: DataFrame, num_slots: int = FILTER_SLOTS
) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``selected_ids``, shuffling as little text as possible.

    The minimum and maximum selected id of each hash slot are broadcast as a prefilter. Only
    documents with an id strictly between those bounds need a regular join.
    """
    doc_id = col("doc_id").cast("long")
    slot = pmod(xxhash64(doc_id), lit(num_slots))
    slot_bounds = selected_ids.groupBy(slot.alias("slot")).agg(
        F.min(doc_id), F.max(doc_id)
    )
    rows = documents.select("doc_id", slot.alias("slot"), struct("*").alias("row"))
    rows = rows.join(broadcast(slot_bounds.toDF("slot", "least", "greatest")), "slot")
    boundary_matches = rows.filter("doc_id IN (least, greatest)").select("row.*")
    candidates = rows.filter("least < doc_id AND doc_id < greatest")
    # Avoid a semi join, which Spark would push below the filter.
    join_matches = candidates.join(selected_ids.select("doc_id").distinct(), "doc_id")
    return boundary_matches.union(join_matches.select("row.*"))


def assign_blocks(documents: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Hash-partition documents into blocks of roughly ``block_bytes`` of text.

    Returns a DataFrame of ``doc_id``, ``text`` and ``block``, and the number of blocks. Hashing
    distributes sources and groups of duplicates evenly. Hot ids are salted, which spreads even
    identical rows across blocks.
    """
    keyed = documents.select(
        "doc_id", text_or_empty().alias("text"), xxhash64("doc_id").alias("key")
    )
    num_blocks = max(math.ceil(_total_bytes(keyed) / block_bytes), 1)
    salted = HotKeys.find(keyed, ["key"]).deal(keyed, [])
    block = pmod(xxhash64("key", "text", "_slice"), lit(num_blocks))
    return salted.select("doc_id", "text", block.alias("block")), num_blocks


def _row_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def _total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(_row_bytes())).first()[0] or 0
