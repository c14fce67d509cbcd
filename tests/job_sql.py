"""Reference SQL that defines the expected result of each deterministic job."""

from feedstrata.plans import (
    bronze_sql,
    file_checks_sql,
    gold_sql,
    landing_sql,
    listings_sql,
    medallion_sql,
    monitoring_sql,
    population_sql,
    profiling_sql,
    releases_sql,
    series_models_sql,
    series_reports_sql,
    silver_sql,
    table_checks_sql,
)
from feedstrata.streaming import downloads_sql, observations_sql, upserts_sql

JOB_SQL = {
    "land_website_files": landing_sql.WEBSITE_ACTIONS,
    "land_api_documents": landing_sql.API_ACTIONS,
    "land_all_sources": landing_sql.SOURCE_OUTCOMES,
    "listing_links": listings_sql.PAGE_LINKS,
    "listing_file_urls": listings_sql.LISTED_FILE_SUMMARY,
    "listing_crawl_depth": listings_sql.CRAWL_DEPTHS,
    "bronze_tsv_tables": bronze_sql.RAW_RECORDS,
    "bronze_population_documents": bronze_sql.RAW_DOCUMENTS,
    "bronze_table_catalog": bronze_sql.COLUMN_USAGE,
    "bronze_load_log": bronze_sql.LOAD_OUTCOMES,
    "silver_observations_current": silver_sql.CLEAN_CURRENT,
    "silver_observations_alldata": silver_sql.CLEAN_HISTORY,
    "silver_series_snapshot": silver_sql.CLEAN_SERIES,
    "silver_population": silver_sql.CLEAN_POPULATION,
    "silver_reference_tables": silver_sql.PASS_THROUGH_RECORDS,
    "gold_population_stats": gold_sql.POPULATION_STATS,
    "gold_best_year_labelled": gold_sql.LABELLED_BEST_YEARS,
    "gold_series_yearly_population": gold_sql.YEARLY_POPULATION,
    "gold_population_stats_in_sql": gold_sql.POPULATION_STATS,
    "gold_best_year_labelled_in_sql": gold_sql.LABELLED_BEST_YEARS,
    "gold_series_yearly_population_in_sql": gold_sql.YEARLY_POPULATION,
    "medallion_refresh": medallion_sql.BEST_YEARS_BY_FOLDER,
    "medallion_best_year_all_labels": medallion_sql.FULLY_LABELLED_BEST_YEARS_BY_FOLDER,
    "medallion_population_stats": medallion_sql.POPULATION_STATS_BY_VOLUME,
    "medallion_resume": medallion_sql.YEARLY_POPULATION_BY_VOLUME,
    "medallion_rule_history": medallion_sql.RULE_HISTORY,
    "catalog_volume_overview": medallion_sql.VOLUME_OVERVIEW,
    "land_api_then_refresh": medallion_sql.POPULATION_STATS_AFTER_LANDING,
    "land_then_refresh": medallion_sql.BEST_YEARS_AFTER_LANDING,
    "landed_file_manifest": file_checks_sql.MANIFEST,
    "schema_drift_report": file_checks_sql.HEADER_DRIFT,
    "landed_value_validation": file_checks_sql.VALUE_VALIDATION,
    "ragged_line_rescue": file_checks_sql.RAGGED_LINES,
    "json_field_drift": file_checks_sql.FIELD_DRIFT,
    "expectation_metrics": table_checks_sql.RULE_METRICS,
    "observation_quarantine": table_checks_sql.QUARANTINED_LINES,
    "dimension_key_duplicates": table_checks_sql.DUPLICATE_DIMENSION_KEYS,
    "orphan_references": table_checks_sql.ORPHANS,
    "observation_key_conflicts": table_checks_sql.KEY_CONFLICTS,
    "current_alldata_reconciliation": table_checks_sql.RECONCILIATION,
    "series_coverage_gaps": table_checks_sql.COVERAGE_GAPS,
    "annual_average_check": table_checks_sql.ANNUAL_MEAN_MISMATCHES,
    "load_run_metrics": monitoring_sql.DAILY_LOADS,
    "source_fetch_health": monitoring_sql.SOURCE_HEALTH,
    "raw_column_profile": profiling_sql.COLUMN_PROFILE,
    "latest_release_snapshot": releases_sql.LATEST_RELEASES,
    "release_change_feed": releases_sql.RELEASE_CHANGES,
    "observations_as_of": releases_sql.AS_OF_COMPARISON,
    "revision_size_by_year": releases_sql.REVISION_SIZES,
    "series_dimension_history": releases_sql.SERIES_VERSIONS,
    "population_stats_by_nation": population_sql.STATS_BY_NATION,
    "population_gap_fill": population_sql.INTERPOLATED_YEARS,
    "population_projection": population_sql.PROJECTIONS,
    "series_per_capita": population_sql.PER_CAPITA,
    "series_population_correlation": population_sql.POPULATION_CORRELATIONS,
    "series_catalog_labelled": series_reports_sql.SERIES_CATALOG,
    "best_year_corrected": series_reports_sql.CORRECTED_BEST_YEARS,
    "series_annual_summary": series_reports_sql.ANNUAL_SUMMARY,
    "top_series_by_sector": series_reports_sql.TOP_SERIES_BY_SECTOR,
    "sector_measure_dashboard": series_reports_sql.DASHBOARD,
    "series_quarter_changes": series_reports_sql.QUARTERLY_CHANGES,
    "series_rebased_index": series_reports_sql.REBASED_INDEX,
    "series_outliers": series_models_sql.OUTLIERS,
    "series_seasonal_adjustment": series_models_sql.SEASONALLY_ADJUSTED,
    "series_exponential_smoothing": series_models_sql.SMOOTHED,
    "series_trend_season_fit": series_models_sql.TREND_AND_SEASONALITY,
    "observations_upsert": upserts_sql.LATEST_FIGURES,
    "population_upsert": upserts_sql.LATEST_POPULATIONS,
    "stream_dedup_lines": observations_sql.DISTINCT_LINES,
    "stream_best_year": observations_sql.BEST_YEARS,
    "stream_labelled_observations": observations_sql.LABELLED_OBSERVATIONS,
    "stream_quality_alerts": observations_sql.RULE_FAILURES_BY_DAY,
    "stream_file_versions": downloads_sql.FILE_VERSIONS,
    "stream_listing_fetch_match": downloads_sql.DOWNLOADS_AFTER_LISTING,
}
