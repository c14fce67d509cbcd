"""Series reports built from the latest values and metadata, without double counting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    desc,
    grouping_id,
    lag,
    lit,
    posexplode_outer,
    rank,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from feedstrata.feed import INDEX_DURATION, QUARTERS, UNKNOWN
from feedstrata.functions.numbers import round_for_report
from feedstrata.model.observations import (
    KEY_COLUMNS,
    get_best_years,
    points,
    value_at_offset,
    value_in,
    sum_by_year,
)
from feedstrata.model.series import (
    CLASS,
    DURATION,
    MEASURE,
    SEASONAL,
    SECTOR,
    get_latest_code_lists,
    get_latest_series_codes,
)
from feedstrata.operators.lookups import CodeLists, Lookup, with_labels
from feedstrata.operators.ranking import top_n_per_group
from feedstrata.sources.tables import read_table
from feedstrata.storage.tables import publish

BASE_YEAR = 2018
TOP_N = 3


def label_series(codes: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Look up each series' labels, concatenating footnote labels in their original order."""
    lookups = (SECTOR, MEASURE, CLASS, DURATION, SEASONAL)
    exploded_codes = posexplode_outer(split("footnote_codes", ",")).alias(
        "at", "note_code"
    )
    footnotes = codes.select("*", exploded_codes).withColumn(
        "note_code", trim("note_code")
    )
    ordered_footnotes = sort_array(collect_list(struct("at", "note")))["note"]
    footnote_text = when(
        count("note") > 0, array_join(ordered_footnotes, "; ")
    ).otherwise(UNKNOWN)
    series = (
        with_labels(footnotes, [Lookup("footnote", "note_code", "note")], code_lists)
        .groupBy("series_id", *[lookup.code_column for lookup in lookups])
        .agg(footnote_text.alias("footnote"))
    )
    label_columns = [lookup.label_column for lookup in lookups]
    return with_labels(series, lookups, code_lists).select(
        "series_id", *label_columns, "footnote"
    )


def get_best_years_from_points(
    series_points: DataFrame, codes: DataFrame, code_lists: CodeLists
) -> DataFrame:
    """Return each series' highest-total years, with its sector, measure and seasonal labels."""
    lookups = (SECTOR, MEASURE, SEASONAL)
    best_years = get_best_years(sum_by_year(series_points)).join(
        codes, "series_id", "left"
    )
    return with_labels(best_years, lookups, code_lists).select(
        "series_id",
        "best_year",
        "value",
        col("line_count").cast("int").alias("quarters"),
        *[lookup.label_column for lookup in lookups],
    )


def build_annual_summaries(series_points: DataFrame) -> DataFrame:
    """Pivot quarters into one row per series and year, with total, rank and year-over-year change.

    The change is null unless both the year and the previous year have all four quarters.
    """
    series_window = Window.partitionBy("series_id")
    ordered_window = series_window.orderBy("year")
    full_year_total = when(col("quarters") == 4, col("total"))
    is_consecutive = lag("year").over(ordered_window) == col("year").cast("bigint") - 1
    yoy_change = when(
        is_consecutive, full_year_total - lag(full_year_total).over(ordered_window)
    )
    return (
        # Repartition up front so that the aggregation and both windows share one shuffle.
        series_points.repartition("series_id")
        .groupBy("series_id", "year")
        .agg(
            *[
                value_in(period).alias(f"q{quarter}")
                for quarter, period in enumerate(QUARTERS, start=1)
            ],
            round_for_report(F.sum("value")).alias("total"),
            count("*").alias("quarters"),
        )
        .withColumns(
            {
                "total_change": round_for_report(yoy_change),
                "year_rank": rank().over(series_window.orderBy(desc("total"))),
            }
        )
        .drop("quarters")
    )


def get_top_series_by_sector(
    series_points: DataFrame,
    codes: DataFrame,
    code_lists: CodeLists,
    places: int = TOP_N,
) -> DataFrame:
    """Return the top index series per sector and year, ranked by total (complete years only)."""
    totals = (
        sum_by_year(series_points)
        .filter(col("line_count") == 4)
        .join(_filter_index_series(codes).dropna(subset=["sector_code"]), "series_id")
        .withColumn("total", round_for_report("value"))
    )
    top_series = top_n_per_group(totals, ["sector_code", "year"], "total", places)
    return with_labels(top_series, [SECTOR], code_lists).select(
        "sector_code", "year", "series_id", "sector_name", "total", "place"
    )


def aggregate_index_levels(series_points: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute yearly counts, mean, min and max of the index series over four grouping sets."""
    # Pre-aggregate to one row per series and year, so counting series needs no distinct count.
    series_years = (
        series_points.groupBy("series_id", "year")
        .agg(
            count("*").alias("points"),
            F.sum("value").alias("total"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .join(_filter_index_series(codes).fillna(UNKNOWN), "series_id")
    )
    year = "year"
    sector = "sector_code"
    measure = "measure_code"
    # Must be in grouping_id order, because the id is used to look up the level name.
    grouping_sets = {
        "detail": [year, sector, measure],
        "sector": [year, sector],
        "measure": [year, measure],
        "year": [year],
    }
    aggregated = series_years.groupingSets(
        list(grouping_sets.values()), year, sector, measure
    ).agg(
        lit(list(grouping_sets))[grouping_id().cast("int")].alias("level"),
        count("*").alias("series_count"),
        F.sum("points").alias("point_count"),
        (F.sum("total") / F.sum("points")).alias("mean_value"),
        F.min("lowest").alias("min_value"),
        F.max("highest").alias("max_value"),
    )
    return aggregated.select("level", *aggregated.drop("level").columns).fillna("All")


def compute_quarterly_changes(series_points: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year changes and a four-quarter moving average.

    Each metric is null if a quarter that it depends on is missing.
    """
    value = col("value")
    return series_points.select(
        *KEY_COLUMNS,
        value,
        round_for_report(value - value_at_offset(-1)).alias("quarter_change"),
        round_for_report(value - value_at_offset(-4)).alias("year_change"),
        round_for_report(
            (value + value_at_offset(-1) + value_at_offset(-2) + value_at_offset(-3))
            / 4
        ).alias("moving_mean"),
    )


def rebase_series(series_points: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Express each point as a percentage of its series' base-year mean.

    Series without four positive points in the base year are dropped.
    """
    series_window = Window.partitionBy("series_id")
    base_point = when((col("year") == base_year) & (col("value") > 0), col("value"))
    base_mean = when(
        count(base_point).over(series_window) == 4, avg(base_point).over(series_window)
    )
    return (
        series_points.withColumn("base_value", base_mean)
        .dropna(subset=["base_value"])
        .withColumn("index_value", 100 * col("value") / col("base_value"))
        .select(*KEY_COLUMNS, "base_value", "index_value")
    )


def series_catalog_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series, with all its codes and footnotes resolved to labels."""
    return label_series(
        _read_series_codes(spark, data_dir), _read_code_lists(spark, data_dir)
    )


def best_year_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' best year using only its quarterly points.

    The seasonal label is looked up by the series' seasonal code.
    """
    current_points = points(read_table(spark, data_dir, "obs_current"))
    return get_best_years_from_points(
        current_points,
        _read_series_codes(spark, data_dir),
        _read_code_lists(spark, data_dir),
    )


def series_annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly values, total, year-over-year change and rank per series and year."""
    return build_annual_summaries(points(read_table(spark, data_dir, "obs_alldata")))


def top_series_by_sector(
    spark: SparkSession, data_dir: str, places: int = TOP_N
) -> DataFrame:
    """Rank the top index series of each sector and year by full-year total."""
    current_points = points(read_table(spark, data_dir, "obs_current"))
    return get_top_series_by_sector(
        current_points,
        _read_series_codes(spark, data_dir),
        _read_code_lists(spark, data_dir),
        places,
    )


def sector_measure_dashboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish index levels by year, sector and measure, with sector, measure and year subtotals."""
    current_points = points(read_table(spark, data_dir, "obs_current"))
    return publish(
        aggregate_index_levels(current_points, _read_series_codes(spark, data_dir)),
        "dashboard",
        folder,
    )


def series_quarter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each point's quarterly and year-over-year changes and four-quarter moving average."""
    return compute_quarterly_changes(points(read_table(spark, data_dir, "obs_alldata")))


def series_rebased_index(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Rebase each index series so that the quarters of the base year average 100."""
    history = points(read_table(spark, data_dir, "obs_alldata"))
    index_series = _filter_index_series(_read_series_codes(spark, data_dir))
    return rebase_series(history.join(index_series, "series_id", "semi"), base_year)


def _filter_index_series(codes: DataFrame) -> DataFrame:
    return codes.filter(col("duration_code") == INDEX_DURATION)


def _read_series_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_series_codes(read_table(spark, data_dir, "series_raw"))


def _read_code_lists(spark: SparkSession, data_dir: str) -> CodeLists:
    return get_latest_code_lists(read_table(spark, data_dir, "code_labels"))
