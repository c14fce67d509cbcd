"""Registry of the jobs that run on a data folder, keyed by name."""

from feedstrata.plans import (
    bronze,
    file_checks,
    forecasting,
    gold,
    landing,
    listings,
    maintenance,
    medallion,
    monitoring,
    population,
    profiling,
    releases,
    series_models,
    series_reports,
    shapes,
    silver,
    table_checks,
)
from feedstrata.streaming import downloads, observations, upserts

_JOBS = (
    landing.land_website_files,
    landing.land_api_documents,
    landing.land_all_sources,
    listings.listing_links,
    listings.listing_file_urls,
    listings.listing_crawl_depth,
    bronze.bronze_tsv_tables,
    bronze.bronze_population_documents,
    bronze.bronze_table_catalog,
    bronze.bronze_load_log,
    silver.silver_observations_current,
    silver.silver_observations_alldata,
    silver.silver_series_snapshot,
    silver.silver_population,
    silver.silver_reference_tables,
    gold.gold_population_stats,
    gold.gold_best_year_labelled,
    gold.gold_series_yearly_population,
    gold.gold_population_stats_in_sql,
    gold.gold_best_year_labelled_in_sql,
    gold.gold_series_yearly_population_in_sql,
    medallion.medallion_refresh,
    medallion.medallion_best_year_all_labels,
    medallion.medallion_population_stats,
    medallion.medallion_resume,
    medallion.medallion_rule_history,
    medallion.catalog_volume_overview,
    medallion.land_then_refresh,
    medallion.land_api_then_refresh,
    file_checks.landed_file_manifest,
    file_checks.schema_drift_report,
    file_checks.landed_value_validation,
    file_checks.ragged_line_rescue,
    file_checks.json_field_drift,
    table_checks.expectation_metrics,
    table_checks.observation_quarantine,
    table_checks.dimension_key_duplicates,
    table_checks.orphan_references,
    table_checks.observation_key_conflicts,
    table_checks.current_alldata_reconciliation,
    table_checks.series_coverage_gaps,
    table_checks.annual_average_check,
    monitoring.load_run_metrics,
    monitoring.source_fetch_health,
    profiling.raw_column_profile,
    profiling.approx_series_counts,
    profiling.approx_value_quantiles,
    profiling.approx_heavy_values,
    releases.latest_release_snapshot,
    releases.release_change_feed,
    releases.observations_as_of,
    releases.revision_size_by_year,
    releases.series_dimension_history,
    maintenance.merge_landed_observations,
    maintenance.alldata_current_merge,
    maintenance.backfill_year_range,
    maintenance.bronze_release_retention,
    population.population_stats_by_nation,
    population.population_gap_fill,
    population.population_projection,
    population.series_per_capita,
    population.series_population_correlation,
    series_reports.series_catalog_labelled,
    series_reports.best_year_corrected,
    series_reports.series_annual_summary,
    series_reports.top_series_by_sector,
    series_reports.sector_measure_dashboard,
    series_reports.series_quarter_changes,
    series_reports.series_rebased_index,
    series_models.series_outliers,
    series_models.series_seasonal_adjustment,
    series_models.series_exponential_smoothing,
    series_models.series_robust_trend,
    series_models.series_trend_season_fit,
    forecasting.series_forecast,
    shapes.similar_series_search,
    shapes.series_shape_clusters,
    upserts.observations_upsert,
    upserts.population_upsert,
    observations.stream_dedup_lines,
    observations.stream_best_year,
    observations.stream_labelled_observations,
    observations.stream_quality_alerts,
    downloads.stream_file_versions,
    downloads.stream_listing_fetch_match,
)

JOBS = {job.__name__: job for job in _JOBS}
