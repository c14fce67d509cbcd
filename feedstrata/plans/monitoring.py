"""Monitoring metrics for daily requests and loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, when

from feedstrata.functions.periods import SECONDS_PER_DAY, utc_date
from feedstrata.operators.distinct import deduplicate_rows
from feedstrata.operators.skew import HotKeys, join_skewed_left
from feedstrata.operators.stacking import union_tables
from feedstrata.sources.listings import request_succeeded
from feedstrata.sources.tables import (
    LINE_AUDIT_COLUMNS,
    LINE_TABLES,
    REQUEST_TABLES,
    read_table,
)
from feedstrata.storage.folders import new_temp_path
from feedstrata.storage.keyed import KeyedTable
from feedstrata.storage.tables import materialize

LATE_AFTER_SECONDS = 7 * SECONDS_PER_DAY
FAILURES_BEFORE_ALERT = 2

_DAILY_LOADS_SCHEMA = (
    "dataset string, load_date date, file_count bigint, row_count bigint, redelivered_rows bigint, "
    "late_rows bigint, mean_delay_seconds double, max_delay_seconds double"
)


def summarise_daily_loads(lines: DataFrame) -> DataFrame:
    """Aggregate files, rows, redeliveries and ingestion delay per ``dataset`` and UTC load date."""
    delay_seconds = (unix_micros("ingested_at") - unix_micros("released_at")) / 1e6
    load_date = utc_date("ingested_at").alias("load_date")
    file_metrics = lines.groupBy("dataset", load_date, "source_file").agg(
        count("*").alias("rows"),
        count_if(delay_seconds > LATE_AFTER_SECONDS).alias("late"),
        F.sum(delay_seconds).alias("total_delay"),
        F.max(delay_seconds).alias("max_delay"),
    )
    distinct_ids = deduplicate_rows(
        lines.select("dataset", load_date, "line_id"), "line_id"
    )
    daily_counts = distinct_ids.groupBy("dataset", "load_date").agg(
        count("line_id").alias("lines")
    )
    metrics = file_metrics.unionByName(daily_counts, allowMissingColumns=True)
    return metrics.groupBy("dataset", "load_date").agg(
        count("rows").alias("file_count"),
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("lines")).alias("redelivered_rows"),
        F.sum("late").alias("late_rows"),
        (F.sum("total_delay") / F.sum("rows")).alias("mean_delay_seconds"),
        F.max("max_delay").alias("max_delay_seconds"),
    )


def compute_source_health(sources: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each source's request and failure counts, last success time and alert flag."""
    totals = requests.groupBy("source_id").agg(
        count("*").alias("request_count"),
        count_if(~request_succeeded()).alias("failure_count"),
        F.max(when(request_succeeded(), col("fetched_at"))).alias("last_success_at"),
    )
    totals = materialize(totals, "request-totals")
    hot_keys = HotKeys.find(totals, ["source_id"], "failure_count")
    never_succeeded = col("last_success_at").isNull()
    recent_failures = (
        join_skewed_left(
            requests.filter(~request_succeeded()),
            totals,
            ["source_id"],
            ["fetch_id"],
            hot=hot_keys,
        )
        .filter(never_succeeded | (col("fetched_at") > col("last_success_at")))
        .groupBy("source_id")
        .agg(count("*").alias("failures_since_success"))
    )
    reached_alert_threshold = col("failures_since_success") >= FAILURES_BEFORE_ALERT
    return (
        sources.select("source_id")
        .join(totals, "source_id", "left")
        .join(recent_failures, "source_id", "left")
        .fillna(0)
        .withColumn("alert", never_succeeded | reached_alert_threshold)
    )


def load_run_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert daily loads into the monitoring table, retaining days no longer in the raw tables."""
    lines = _read_and_union_tables(spark, data_dir, LINE_TABLES, LINE_AUDIT_COLUMNS)
    key_cols = ["dataset", "load_date"]
    table = KeyedTable(
        spark, folder or new_temp_path(spark, "loads"), _DAILY_LOADS_SCHEMA, key_cols
    )
    table.upsert(summarise_daily_loads(lines))
    table.compact()
    return table.read()


def source_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests per source, flagging sources that never succeeded or keep failing."""
    columns = ("source_id", "fetch_id", "status", "fetched_at")
    requests = _read_and_union_tables(spark, data_dir, REQUEST_TABLES, columns)
    return compute_source_health(read_table(spark, data_dir, "source_list"), requests)


def _read_and_union_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    tables = {
        name: read_table(spark, data_dir, name).select(*columns) for name in table_names
    }
    return union_tables(tables, "dataset")
