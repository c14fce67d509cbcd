"""The report layer: standard reports for each volume, computed from the clean layer."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, stddev_samp

from feedstrata import feed
from feedstrata.functions.paths import folder_of, volume_of
from feedstrata.layers.clean import CleanLayer
from feedstrata.model.observations import get_best_years, sum_by_year
from feedstrata.model.series import BEST_YEAR_LABELS
from feedstrata.operators.lookups import Lookup, with_labels
from feedstrata.operators.skew import join_skewed_left, join_skewed_right
from feedstrata.session import run_concurrently
from feedstrata.storage.folders import glob_paths, touch
from feedstrata.storage.tables import (
    materialize,
    publish,
    get_published_path,
    read_published,
)

REPORTS = {
    "population_stats": "Mean and sample standard deviation of each volume's yearly population.",
    "best_year": "The years in which each series of each current file sums highest.",
    "best_year_labelled": "The best years, with the codes of their series spelled out.",
    "yearly_population": "One series and period by year, beside its volume's population.",
}


@dataclass(frozen=True)
class ReportSettings:
    """Year range, series, period and label lookups for the standard reports."""

    first_year: int = feed.FIRST_REPORT_YEAR
    last_year: int = feed.LAST_REPORT_YEAR
    series_id: str = feed.DEFAULT_SERIES_ID
    period: str = feed.DEFAULT_PERIOD
    labels: Sequence[Lookup] = BEST_YEAR_LABELS


def population_stats(
    records: DataFrame, first_year: int, last_year: int, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean and sample standard deviation of ``population`` over an inclusive year range."""
    return (
        records.filter(col("year").between(first_year, last_year))
        .groupBy(*within)
        .agg(
            avg("population").alias("mean_population"),
            stddev_samp("population").alias("stddev_population"),
        )
    )


def yearly_population(
    observations: DataFrame, records: DataFrame, series_id: str, period: str
) -> DataFrame:
    """Left join one series and period to the population records on ``volume`` and ``year``."""
    join_keys = ["volume", "year"]
    filtered_df = observations.filter(
        (col("series_id") == series_id) & (col("period") == period)
    )
    populations = records.select(*join_keys, col("population").cast("string"))
    joined_df = join_skewed_left(
        filtered_df.select(*join_keys, "value"), populations, join_keys, ["value"]
    )
    return joined_df.fillna({"population": feed.NOT_AVAILABLE})


@dataclass(frozen=True)
class DeliveryManifest:
    """The ``source_file`` and ``delivery`` of all file versions, and the number of deliveries."""

    versions: DataFrame
    deliveries: int


# Adds the refresh key (file, folder or volume) and filters clean rows to the keys being refreshed.
_ScopeFilter = Callable[[DataFrame], DataFrame]

_KEY_EXTRACTORS = {"source_file": col, "folder": folder_of, "volume": volume_of}


@dataclass(frozen=True)
class ReportLayer:
    """One published table for each of the :data:`REPORTS`."""

    spark: SparkSession
    folder: str
    settings: ReportSettings = ReportSettings()

    def path(self, report: str) -> str | None:
        """Return the path of a report's latest version, or None if it was never published."""
        return get_published_path(self.spark, f"{self.folder}/{report}")

    def read(self, report: str) -> DataFrame:
        """Read the latest version of a report."""
        return read_published(self.spark, f"{self.folder}/{report}")

    def build(
        self, clean: CleanLayer, manifest: DeliveryManifest | None = None
    ) -> None:
        """Rebuild all reports from the clean layer. A report that fails keeps its old version.

        With a ``manifest``, the refresh is incremental: only the volumes, folders or files
        affected by new deliveries are recomputed, unless the settings have changed.
        """
        refresh = partial(self._renew, manifest)

        def refresh_best_year_reports() -> None:
            refresh("best_year", "source_file", partial(self._best_year, clean))
            refresh("best_year_labelled", "folder", partial(self._labelled, clean))

        steps = [
            partial(
                refresh,
                "population_stats",
                "volume",
                partial(self._population_stats, clean),
            ),
            partial(
                refresh,
                "yearly_population",
                "volume",
                partial(self._yearly_population, clean),
            ),
            refresh_best_year_reports,
        ]
        run_concurrently(self.spark, steps)

    def _renew(
        self,
        manifest: DeliveryManifest | None,
        report: str,
        key: str,
        compute: Callable[[_ScopeFilter], DataFrame],
    ) -> None:
        """Publish a report version, with a marker file for its settings hash and delivery count."""

        def add_key(df: DataFrame) -> DataFrame:
            return df.withColumn(key, _KEY_EXTRACTORS[key]("source_file"))

        marker_prefix = (
            f"_covers-{hashlib.sha256(repr(self.settings).encode()).hexdigest()[:16]}-"
        )
        published_path = manifest and self.path(report)
        markers = (
            glob_paths(self.spark, f"{published_path}/{marker_prefix}*")
            if published_path
            else []
        )
        if not markers:
            report_df = compute(add_key)
        elif (
            processed_deliveries := int(markers[0].rpartition("-")[2])
        ) == manifest.deliveries:
            return
        else:
            new_versions = add_key(
                manifest.versions.filter(col("delivery") >= processed_deliveries)
            )
            changed_keys = materialize(new_versions.select(key).distinct(), "touched")
            report_df = compute(
                lambda clean_df: add_key(clean_df).join(changed_keys, key, "semi")
            )
            report_df = report_df.unionByName(
                self.read(report).join(changed_keys, key, "anti")
            )
        publish(report_df, report, self.folder)
        if manifest:
            touch(
                self.spark, f"{self.path(report)}/{marker_prefix}{manifest.deliveries}"
            )

    def _population_stats(
        self, clean: CleanLayer, apply_scope: _ScopeFilter
    ) -> DataFrame:
        year_range = (self.settings.first_year, self.settings.last_year)
        return population_stats(
            apply_scope(clean.population()), *year_range, within=["volume"]
        )

    def _yearly_population(
        self, clean: CleanLayer, apply_scope: _ScopeFilter
    ) -> DataFrame:
        series_and_period = (self.settings.series_id, self.settings.period)
        return yearly_population(
            apply_scope(clean.observations()),
            apply_scope(clean.population()),
            *series_and_period,
        )

    def _best_year(self, clean: CleanLayer, apply_scope: _ScopeFilter) -> DataFrame:
        group_keys = ["source_file"]
        return get_best_years(
            sum_by_year(apply_scope(clean.observations()), group_keys), group_keys
        )

    def _labelled(self, clean: CleanLayer, apply_scope: _ScopeFilter) -> DataFrame:
        """Join the best years to labels from the code lists in the same folder."""

        def read_code_list(name: str) -> DataFrame:
            file_name, code_col, label_col = feed.CODE_LIST_FILES[name]
            entries = apply_scope(clean.text_columns(file_name, [code_col, label_col]))
            return entries.select(
                "folder", col(code_col).alias("code"), col(label_col).alias("label")
            )

        join_keys = ["folder", "series_id"]
        series = apply_scope(
            clean.text_columns(feed.SERIES_FILE, ["series_id", *feed.SERIES_CODES])
        )
        codes = series.select(*join_keys, *feed.SERIES_CODES)
        joined_df = join_skewed_right(
            apply_scope(self.read("best_year")), codes, join_keys, feed.SERIES_CODES
        )
        labelled_df = with_labels(
            joined_df, self.settings.labels, read_code_list, within=["folder"]
        )
        label_cols = [lookup.label_column for lookup in self.settings.labels]
        return labelled_df.select(*join_keys, "best_year", "value", *label_cols)
