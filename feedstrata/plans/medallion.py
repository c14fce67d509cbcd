"""End-to-end medallion pipeline from landed files to reports."""

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from feedstrata import feed
from feedstrata.functions.paths import has_file_name, table_name_for_file, volume_of
from feedstrata.layers import catalog
from feedstrata.layers.catalog import SchemaNames
from feedstrata.layers.clean import CleanLayer
from feedstrata.layers.raw import RawLayer
from feedstrata.layers.reports import DeliveryManifest, ReportLayer, ReportSettings
from feedstrata.model.population import is_population_file
from feedstrata.model.series import MEASURE, SECTOR
from feedstrata.plans.landing import (
    RequestLogs,
    plan_api_actions,
    apply_actions,
    restore_landing_area,
    plan_website_actions,
)
from feedstrata.sources.landing_area import LandingArea
from feedstrata.sources.tables import read_table
from feedstrata.storage.folders import new_temp_path

logger = logging.getLogger(__name__)

SECOND_DELIVERY_START = datetime(2025, 4, 10, tzinfo=UTC)


@dataclass(frozen=True)
class Medallion:
    """The raw, clean and report layers. All state is persisted, so a new instance can resume."""

    raw: RawLayer
    clean: CleanLayer
    reports: ReportLayer
    schemas: SchemaNames = SchemaNames()

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        settings: ReportSettings | None = None,
        schemas: SchemaNames | None = None,
    ) -> "Medallion":
        """Create a pipeline that stores each layer in a subfolder of ``folder``."""
        return cls(
            RawLayer(spark, f"{folder}/raw"),
            CleanLayer(spark, f"{folder}/clean"),
            ReportLayer(spark, f"{folder}/reports", settings or ReportSettings()),
            schemas or SchemaNames(),
        )

    def refresh(self, area: LandingArea) -> None:
        """Process new deliveries through each layer in order, then update the catalog."""
        delivery_count = area.deliveries.next_batch()
        self.raw.load(area.stream())
        self.clean.load(self.raw, run=delivery_count)
        self.reports.build(
            self.clean, DeliveryManifest(self.raw.log.read(), delivery_count)
        )
        if self.schemas.raw:
            catalog.register_raw_tables(self.raw, self.schemas.raw)
        if self.schemas.clean:
            catalog.register_clean_tables(self.clean, self.schemas.clean)
        if self.schemas.reports:
            catalog.register_reports(self.reports, self.schemas.reports)


def build_volume_overview(spark: SparkSession, schemas: SchemaNames) -> DataFrame:
    """Summarise each volume for the dashboard, using only catalog tables."""
    observations = spark.table(
        f"{schemas.clean}.{table_name_for_file(feed.CURRENT_FILE)}"
    )
    population = spark.table(f"{schemas.clean}.population")
    best_years, yearly_population, population_stats = (
        spark.table(f"{schemas.reports}.{name}")
        for name in ("best_year_labelled", "yearly_population", "population_stats")
    )

    def count_by_volume(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(volume_of("source_file").alias("volume")).agg(
            count("*").alias(count_col)
        )

    current = observations.filter(has_file_name("source_file", feed.CURRENT_FILE))
    volume_counts = count_by_volume(current, "observation_count").join(
        count_by_volume(population, "record_count"), "volume", "full"
    )
    best_years = best_years.withColumn(
        "volume", volume_of(concat("folder", lit(feed.CURRENT_FILE)))
    )
    series_count = count_distinct("series_id").alias("series_count")
    peak_year = max_by("best_year", struct("series_count", "best_year")).alias(
        "peak_year"
    )
    unmatched_year = when(col("population") == feed.NOT_AVAILABLE, col("year"))
    metrics = [
        best_years.groupBy("volume").agg(series_count),
        best_years.groupBy("volume", "best_year")
        .agg(series_count)
        .groupBy("volume")
        .agg(peak_year),
        yearly_population.groupBy("volume").agg(
            count_distinct("year").alias("headline_years"),
            count_distinct(unmatched_year).alias("years_without_population"),
        ),
        population_stats,
    ]
    overview = reduce(
        lambda left, right: left.join(right, "volume", "left"), metrics, volume_counts
    )
    return overview.fillna(
        0, [name for name, dtype in overview.dtypes if dtype == "bigint"]
    )


def medallion_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the pipeline on all landed files; return the best years with sector and measure."""
    settings = ReportSettings(labels=(SECTOR, MEASURE))
    return _refresh_reports(spark, data_dir, folder, settings).read(
        "best_year_labelled"
    )


def medallion_best_year_all_labels(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the pipeline on all landed files; return the best years with all six labels."""
    return _refresh_reports(spark, data_dir, folder).read("best_year_labelled")


def medallion_population_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the pipeline on all landed files; return each volume's population statistics."""
    return _refresh_reports(spark, data_dir, folder).read("population_stats")


def medallion_resume(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    second_delivery_from: datetime = SECOND_DELIVERY_START,
) -> DataFrame:
    """Load the older landed files, stop, resume with the rest, and return yearly populations."""
    layers = _refresh_twice(spark, data_dir, folder, second_delivery_from)
    return layers.reports.read("yearly_population")


def medallion_rule_history(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    second_delivery_from: datetime = SECOND_DELIVERY_START,
) -> DataFrame:
    """Load the landed files in two runs, and return data quality results per rule and run."""
    return _refresh_twice(
        spark, data_dir, folder, second_delivery_from
    ).clean.rule_history.read()


def catalog_volume_overview(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    raw_schema: str | None = None,
    clean_schema: str | None = None,
    report_schema: str | None = None,
) -> DataFrame:
    """Run the pipeline, register its catalog tables, and build the volume overview from them."""
    folder = folder or new_temp_path(spark, "medallion")
    defaults = SchemaNames.with_prefix(f"feed_{uuid.uuid4().hex}")
    schemas = SchemaNames(
        raw_schema, clean_schema or defaults.clean, report_schema or defaults.reports
    )
    area = restore_landing_area(spark, data_dir, f"{folder}/landing")
    Medallion.in_folder(spark, folder, schemas=schemas).refresh(area)
    return build_volume_overview(spark, schemas)


def land_then_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the layers, land the websites' changes, refresh, and return each file's best years."""
    folder = folder or new_temp_path(spark, "medallion")
    area = restore_landing_area(spark, data_dir, f"{folder}/landing")
    layers = Medallion.in_folder(spark, folder)
    layers.refresh(area)

    sources = read_table(spark, data_dir, "source_list")
    logs = RequestLogs.read(spark, data_dir)
    apply_actions(area, plan_website_actions(sources, logs, area.manifest()), logs)
    layers.refresh(area)
    return layers.reports.read("best_year").withColumnRenamed("source_file", "path")


def land_api_then_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the layers, land the APIs' revisions, refresh, and return each volume's statistics."""
    folder = folder or new_temp_path(spark, "medallion")
    area = restore_landing_area(spark, data_dir, f"{folder}/landing")
    layers = Medallion.in_folder(spark, folder)
    layers.refresh(area)

    sources = read_table(spark, data_dir, "source_list")
    logs = RequestLogs.read(spark, data_dir)
    actions = apply_actions(
        area, plan_api_actions(sources, logs, area.manifest()), logs
    )
    layers.refresh(area)
    if failed_count := actions.filter(col("action") == "failed").count():
        logger.error(
            "%d API sources failed; %s says which.", failed_count, area.log.folder
        )

    def get_population_volumes(files: DataFrame) -> DataFrame:
        population_files = files.filter(is_population_file("path"))
        return population_files.select(volume_of("path").alias("volume")).distinct()

    settings = layers.reports.settings
    version_counts = (
        area.deliveries.read().groupBy("path").agg(count("sha256").alias("versions"))
    )
    revised_volumes = get_population_volumes(version_counts.filter("versions > 1"))
    record_counts = (
        layers.clean.population()
        .filter(col("year").between(settings.first_year, settings.last_year))
        .groupBy(volume_of("source_file").alias("volume"))
        .agg(count("*").alias("record_count"))
    )
    return (
        get_population_volumes(area.manifest())
        .join(revised_volumes.withColumn("revised", lit(True)), "volume", "left")
        .join(record_counts, "volume", "left")
        .fillna({"revised": False, "record_count": 0})
        .join(layers.reports.read("population_stats"), "volume", "left")
    )


def _refresh_twice(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    second_delivery_from: datetime,
) -> Medallion:
    folder = folder or new_temp_path(spark, "medallion")
    files = read_table(spark, data_dir, "landed_files")
    is_before_cutoff = col("modified_at") < second_delivery_from
    area = LandingArea(spark, f"{folder}/landing")
    for delivery_id, delivery in enumerate(
        [files.filter(is_before_cutoff), files.filter(~is_before_cutoff)]
    ):
        area.deliver(delivery, delivery_id)
        layers = Medallion.in_folder(spark, folder)
        layers.refresh(area)
    return layers


def _refresh_reports(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    settings: ReportSettings | None = None,
) -> ReportLayer:
    folder = folder or new_temp_path(spark, "medallion")
    layers = Medallion.in_folder(spark, folder, settings)
    layers.refresh(restore_landing_area(spark, data_dir, f"{folder}/landing"))
    return layers.reports
