"""The three standard feed-wide reports, implemented in both the DataFrame API and Spark SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedstrata import feed
from feedstrata.functions.numbers import REPORT_DECIMALS, stable_sum_sql
from feedstrata.functions.paths import volume_of
from feedstrata.layers.reports import population_stats, yearly_population
from feedstrata.model.observations import get_best_years, observations, sum_by_year
from feedstrata.model.population import get_valid_landed_records
from feedstrata.model.series import BEST_YEAR_LABELS, get_code_lists, clean_series_lines
from feedstrata.operators.cleaning import trim_string_columns
from feedstrata.operators.lookups import with_labels
from feedstrata.operators.skew import HotKeys, join_skewed_right
from feedstrata.sources.tables import read_table
from feedstrata.storage.tables import publish

POPULATION_STATS_SPARK_SQL = """
SELECT mean(population) AS mean_population, stddev_samp(population) AS stddev_population
FROM {records}
WHERE year BETWEEN :first_year AND :last_year
"""

# :slices maps the hash of each hot series to the number of salt buckets for its descriptions.
# A hot series always matches in at least one bucket, so its unmatched replicas are dropped.
BEST_YEAR_SPARK_SQL = f"""
WITH sums AS (
    SELECT series_id, year, round({stable_sum_sql("value")}, {REPORT_DECIMALS}) AS total
    FROM {{observations}}
    GROUP BY series_id, year
),
best AS (
    SELECT *, explode(sequence(0, slices - 1)) AS slice
    FROM (
        SELECT *, rank() OVER (PARTITION BY series_id ORDER BY total DESC) AS place,
               nvl(try_element_at(:slices, xxhash64(series_id)), 1) AS slices
        FROM sums
    )
    WHERE place = 1
),
described AS (
    SELECT *, true AS is_described,
           int(pmod(xxhash64(spark_partition_id(), line_id),
                    nvl(try_element_at(:slices, xxhash64(series_id)), 1))) AS slice
    FROM {{series}}
)
SELECT series_id, year AS best_year, total AS value,
       sector.label AS sector_name, measure.label AS measure_text,
       nvl(footnote.label, :unknown) AS footnote, class.label AS class_text,
       duration.label AS duration_text, nvl(seasonal.label, :unknown) AS seasonal
FROM best
LEFT JOIN described USING (series_id, slice)
LEFT JOIN {{codes}} sector ON sector.list_name = 'sector' AND sector.code = sector_code
LEFT JOIN {{codes}} measure ON measure.list_name = 'measure' AND measure.code = measure_code
LEFT JOIN {{codes}} footnote ON footnote.list_name = 'footnote' AND footnote.code = footnote_codes
LEFT JOIN {{codes}} class ON class.list_name = 'class' AND class.code = class_code
LEFT JOIN {{codes}} duration ON duration.list_name = 'duration' AND duration.code = duration_code
LEFT JOIN {{codes}} seasonal ON seasonal.list_name = 'seasonal' AND seasonal.code = sector_code
WHERE is_described OR slices = 1
"""

YEARLY_POPULATION_SPARK_SQL = """
WITH chosen AS (
    SELECT volume, year, value,
           int(pmod(xxhash64(spark_partition_id(), value),
                    nvl(try_element_at(:slices, xxhash64(volume, year)), 1))) AS slice
    FROM {observations}
    WHERE series_id = :series_id AND period = :period
),
figures AS (
    SELECT volume, year, string(population) AS figure,
           explode(sequence(0, nvl(slices, 1) - 1)) AS slice
    FROM (SELECT *, try_element_at(:slices, xxhash64(volume, year)) AS slices FROM {records})
)
SELECT year, value, nvl(figure, :not_available) AS population
FROM chosen
LEFT JOIN figures USING (volume, year, slice)
ORDER BY year, value
"""


def get_labelled_best_years(
    observation_lines: DataFrame, series_lines: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the year with the largest sum for each series, over all lines, with six labels.

    Duplicate series descriptions or lookup codes produce multiple output rows.
    """
    best_years = get_best_years(sum_by_year(observations(observation_lines)))
    joined = join_skewed_right(
        best_years, clean_series_lines(series_lines), ["series_id"], ["line_id"]
    )
    labelled = with_labels(joined, BEST_YEAR_LABELS, get_code_lists(codes))
    label_cols = [lookup.label_column for lookup in BEST_YEAR_LABELS]
    return labelled.select("series_id", "best_year", "value", *label_cols)


def gold_population_stats(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_year: int = feed.FIRST_REPORT_YEAR,
    last_year: int = feed.LAST_REPORT_YEAR,
) -> DataFrame:
    """Report the mean and sample standard deviation of all population records in a year range."""
    records = get_valid_landed_records(read_table(spark, data_dir, "landed_files"))
    return publish(
        population_stats(records, first_year, last_year), "population_stats", folder
    )


def gold_best_year_labelled(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report the best year of each series, including ties, with codes resolved to labels."""
    report = get_labelled_best_years(
        read_table(spark, data_dir, "obs_current"),
        read_table(spark, data_dir, "series_raw"),
        read_table(spark, data_dir, "code_labels"),
    )
    return publish(report, "best_year_labelled", folder)


def gold_series_yearly_population(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    series_id: str = feed.DEFAULT_SERIES_ID,
    period: str = feed.DEFAULT_PERIOD,
) -> DataFrame:
    """Report one series and period by year, joined to population records on volume and year."""
    report = yearly_population(
        *_read_inputs_with_volume(spark, data_dir, series_id), series_id, period
    )
    published = publish(report.drop("volume"), "yearly_population", folder)
    # Year has low cardinality; the extra sort keys let Spark split each year across many tasks.
    return published.orderBy("year", "value", "_metadata.row_index")


def gold_population_stats_in_sql(
    spark: SparkSession,
    data_dir: str,
    first_year: int = feed.FIRST_REPORT_YEAR,
    last_year: int = feed.LAST_REPORT_YEAR,
) -> DataFrame:
    """Compute the population statistics using Spark SQL."""
    return spark.sql(
        POPULATION_STATS_SPARK_SQL,
        {"first_year": first_year, "last_year": last_year},
        records=get_valid_landed_records(read_table(spark, data_dir, "landed_files")),
    )


def gold_best_year_labelled_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labelled best-year report using Spark SQL."""
    series = clean_series_lines(read_table(spark, data_dir, "series_raw"))
    return spark.sql(
        BEST_YEAR_SPARK_SQL,
        {
            "unknown": feed.UNKNOWN,
            "slices": HotKeys.find(series, ["series_id"]).as_parameter(),
        },
        observations=observations(read_table(spark, data_dir, "obs_current")),
        series=series,
        codes=trim_string_columns(read_table(spark, data_dir, "code_labels")),
    )


def gold_series_yearly_population_in_sql(
    spark: SparkSession,
    data_dir: str,
    series_id: str = feed.DEFAULT_SERIES_ID,
    period: str = feed.DEFAULT_PERIOD,
) -> DataFrame:
    """Compute the yearly-population report using Spark SQL."""
    observation_lines, records = _read_inputs_with_volume(spark, data_dir, series_id)
    return spark.sql(
        YEARLY_POPULATION_SPARK_SQL,
        {
            "series_id": series_id,
            "period": period,
            "not_available": feed.NOT_AVAILABLE,
            "slices": HotKeys.find(
                observation_lines, ["volume", "year"]
            ).as_parameter(),
        },
        observations=observation_lines,
        records=records,
    )


def _read_inputs_with_volume(
    spark: SparkSession, data_dir: str, series_id: str
) -> tuple[DataFrame, DataFrame]:
    """Read candidate observations for a series and all population records, adding ``volume``."""
    # Equality on a trimmed column prevents predicate pushdown, so prefilter with ``contains``.
    observation_lines = read_table(spark, data_dir, "obs_current").filter(
        col("series_id").contains(series_id)
    )
    records = get_valid_landed_records(read_table(spark, data_dir, "landed_files"))
    return (
        observations(observation_lines).withColumn("volume", volume_of("source_file")),
        records.withColumn("volume", volume_of("path")),
    )
