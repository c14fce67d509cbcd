"""Incremental tables built from the stream of raw observation lines.

Lines can arrive weeks late and must still be included, so no watermark can safely expire a key.
These jobs therefore keep their state in tables instead of the streaming state store.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    window,
)

from feedstrata.feed import OBSERVATION_RULES, OBSERVATION_TYPES
from feedstrata.functions.numbers import stable_sum
from feedstrata.functions.periods import utc_date
from feedstrata.model.observations import get_best_years, observations
from feedstrata.model.series import (
    MEASURE,
    SECTOR,
    get_codes_by_release,
    get_latest_code_lists,
)
from feedstrata.operators.cleaning import trim_string_columns, cast_columns
from feedstrata.operators.lookups import with_labels
from feedstrata.operators.rules import meets, passes_all_rules
from feedstrata.operators.skew import HotKeys, join_skewed_left
from feedstrata.sources.tables import SCHEMAS, read_table, stream_table
from feedstrata.storage.batches import BatchTable
from feedstrata.storage.folders import new_temp_path
from feedstrata.storage.keyed import KeyedTable
from feedstrata.storage.tables import column_names, publish
from feedstrata.streaming.runs import aggregate_stream, for_each_batch

ALERT_THRESHOLD_PERCENT = 1

_YEARLY_SUMS_SCHEMA = "series_id string, year int, value double, line_count bigint"
_BEST_YEARS_SCHEMA = "series_id string, best array<struct<best_year int, value double, line_count bigint>>"
_LABELLED_SCHEMA = (
    "line_id bigint, series_id string, year int, period string, value double, "
    "described_release int, sector_name string, measure_text string"
)
_QUALITY_SCHEMA = (
    "source_file string, window_start timestamp, total_rows bigint, null_series_rows bigint, "
    "bad_year_rows bigint, dropped_rows bigint, alert boolean"
)


def append_deduplicated_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Deduplicate a stream by ``line_id`` across batches, append it and return the table."""
    schema = f"{SCHEMAS['obs_alldata']}, load_date date"
    table = BatchTable(lines_df.sparkSession, f"{folder}/data", schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.dropDuplicates(["line_id"])
        if table.batches():
            # Duplicates keep their original load time, so only scan the dates in this batch.
            load_dates = [
                row.load_date
                for row in batch_df.select("load_date").distinct().collect()
            ]
            new_df = new_df.join(
                table.read().filter(col("load_date").isin(load_dates)),
                "line_id",
                "anti",
            )
        table.append(new_df.sortWithinPartitions("load_date"), batch_id)

    for_each_batch(
        lines_df.withColumn("load_date", utc_date("ingested_at")), folder, append_batch
    )
    return table.read()


def track_best_years(
    lines_df: DataFrame, folder: str, buckets: int | None = None
) -> DataFrame:
    """Merge each batch into the yearly sums, re-rank the affected series and return the report."""
    spark = lines_df.sparkSession
    sums_table = KeyedTable(
        spark,
        f"{folder}/sums",
        _YEARLY_SUMS_SCHEMA,
        ["series_id", "year"],
        ["series_id"],
        buckets,
    )
    report_table = KeyedTable(
        spark, f"{folder}/report", _BEST_YEARS_SCHEMA, ["series_id"], buckets=buckets
    )

    def sum_by_year(df: DataFrame) -> DataFrame:
        return df.groupBy("series_id", "year").agg(
            stable_sum("value").alias("value"), F.sum("line_count").alias("line_count")
        )

    def update_best_years(changed_df: DataFrame, batch_id: int) -> None:
        tied_years = sort_array(
            collect_list(struct("best_year", "value", "line_count"))
        )
        best_df = (
            get_best_years(sums_table.groups_of(changed_df))
            .groupBy("series_id")
            .agg(tied_years.alias("best"))
        )
        report_table.upsert(best_df, batch_id)

    aggregate_stream(
        observations(lines_df).withColumn("line_count", lit(1)),
        sums_table,
        sum_by_year,
        update_best_years,
    )
    report_table.compact()
    return report_table.read().select("series_id", inline("best"))


def build_label_intervals(
    series_lines_df: DataFrame, code_labels_df: DataFrame
) -> DataFrame:
    """Return series labels with their validity interval, ``[described_release, next_release)``."""
    codes_df = get_codes_by_release(
        series_lines_df, [SECTOR.code_column, MEASURE.code_column]
    )
    release_window = Window.partitionBy("series_id").orderBy("release_no")
    return with_labels(
        codes_df, [SECTOR, MEASURE], get_latest_code_lists(code_labels_df)
    ).select(
        "series_id",
        col("release_no").alias("described_release"),
        lead("release_no").over(release_window).alias("next_release"),
        SECTOR.label_column,
        MEASURE.label_column,
    )


def append_labelled_observations(
    lines_df: DataFrame, intervals_df: DataFrame, folder: str
) -> DataFrame:
    """Append streamed observations with the labels as of their release, and return the table."""
    table = BatchTable(lines_df.sparkSession, f"{folder}/data", _LABELLED_SCHEMA)
    intervals_df = publish(intervals_df, "label_periods", folder)
    release = col("release_no")
    next_release = col("next_release")
    in_interval = (release >= col("described_release")) & (
        next_release.isNull() | (release < next_release)
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        hot_keys = HotKeys.find(
            trim_string_columns(batch_df.select("series_id")), ["series_id"]
        )
        labelled_df = join_skewed_left(
            observations(batch_df),
            intervals_df,
            ["series_id"],
            ["line_id"],
            condition=in_interval,
            hot=hot_keys,
        )
        table.append(labelled_df.select(*column_names(_LABELLED_SCHEMA)), batch_id)

    for_each_batch(
        lines_df.select("line_id", "release_no", *OBSERVATION_TYPES),
        folder,
        append_batch,
    )
    return table.read()


def track_rule_failures(
    lines_df: DataFrame, folder: str, buckets: int | None = None
) -> DataFrame:
    """Merge each batch into the rule failure counts per file and release day, and return them."""
    key_columns = ["source_file", "window_start"]
    table = KeyedTable(
        lines_df.sparkSession,
        folder,
        _QUALITY_SCHEMA,
        key_columns,
        ["window_start"],
        buckets,
    )
    metrics = {
        "total_rows": lit(True),
        "null_series_rows": ~meets(OBSERVATION_RULES["series_id_not_null"]),
        "bad_year_rows": ~meets(OBSERVATION_RULES["year_not_null"]),
        "dropped_rows": ~passes_all_rules(OBSERVATION_RULES),
    }
    alert = 100 * col("dropped_rows") > ALERT_THRESHOLD_PERCENT * col("total_rows")

    def sum_metrics(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*key_columns)
        return grouped.agg(*[F.sum(name).alias(name) for name in metrics]).withColumn(
            "alert", alert
        )

    line_metrics_df = cast_columns(lines_df, OBSERVATION_TYPES).select(
        "source_file",
        window("released_at", "1 day")["start"].alias("window_start"),
        *[condition.cast("int").alias(name) for name, condition in metrics.items()],
    )
    aggregate_stream(line_metrics_df.withColumn("alert", alert), table, sum_metrics)
    return table.read()


def stream_dedup_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once stream of full-history lines into a table."""
    lines_df = stream_table(spark, data_dir, "obs_alldata")
    deduplicated_df = append_deduplicated_lines(
        lines_df, folder or new_temp_path(spark, "lines")
    )
    return deduplicated_df.select(
        "line_id", "source_file", "release_no", *OBSERVATION_TYPES
    )


def stream_best_year(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Incrementally update each series' best year without reprocessing earlier lines."""
    lines_df = stream_table(spark, data_dir, "obs_current")
    return track_best_years(
        lines_df, folder or new_temp_path(spark, "best-years"), buckets
    )


def stream_labelled_observations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich streaming observations with their series' point-in-time sector and measure labels."""
    intervals_df = build_label_intervals(
        read_table(spark, data_dir, "series_raw"),
        read_table(spark, data_dir, "code_labels"),
    )
    lines_df = stream_table(spark, data_dir, "obs_current")
    return append_labelled_observations(
        lines_df, intervals_df, folder or new_temp_path(spark, "labelled")
    )


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Count rule failures per file and release day, and flag drop rates above the threshold."""
    lines_df = stream_table(spark, data_dir, "obs_current")
    return track_rule_failures(
        lines_df, folder or new_temp_path(spark, "quality"), buckets
    )
