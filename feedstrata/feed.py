"""Feed constants: file names, column types, data quality rules and report defaults."""

# The folder containing a volume's tab-separated files, and the input files for reports.
FEED_FOLDER = "pr"
CURRENT_FILE = "pr.data.0.Current"
HISTORY_FILE = "pr.data.1.AllData"
SERIES_FILE = "pr.series"
POPULATION_FILE = "population.json"

# Code lists and free-text files, passed through to the clean layer without a fixed schema.
PASS_THROUGH_FILES = (
    "pr.class",
    "pr.contacts",
    "pr.duration",
    "pr.footnote",
    "pr.measure",
    "pr.period",
    "pr.seasonal",
    "pr.sector",
    "pr.txt",
)

# Lookup tables for series labels, as (file name, code column, label column).
CODE_LIST_FILES = {
    "sector": ("pr.sector", "sector_code", "sector_name"),
    "measure": ("pr.measure", "measure_code", "measure_text"),
    "class": ("pr.class", "class_code", "class_text"),
    "duration": ("pr.duration", "duration_code", "duration_text"),
    "footnote": ("pr.footnote", "footnote_code", "footnote_text"),
    "seasonal": ("pr.seasonal", "Seasonal_code", "Seasonal_text"),
}

# Clean-layer column types for the two observation files.
OBSERVATION_TYPES = {
    "series_id": "string",
    "year": "int",
    "period": "string",
    "value": "double",
    "footnote_codes": "string",
}

# The columns that classify a series.
SERIES_CODES = (
    "sector_code",
    "class_code",
    "measure_code",
    "duration_code",
    "seasonal_code",
    "footnote_codes",
)

# Data quality rules that a row must pass to be loaded into the clean layer.
SERIES_RULES = {"series_id_not_null": "series_id IS NOT NULL"}
OBSERVATION_RULES = {
    "series_id_not_null": "series_id IS NOT NULL",
    "year_not_null": "year IS NOT NULL",
}
POPULATION_RULES = {
    "year_not_null": "year IS NOT NULL",
    "population_not_null": "population IS NOT NULL",
}

# Period, duration and seasonal adjustment codes defined by the feed.
QUARTERS = ("Q01", "Q02", "Q03", "Q04")
ANNUAL_MEAN = "Q05"
GROWTH_DURATIONS = ("1", "2")
INDEX_DURATION = "3"
ADJUSTED = "S"
UNADJUSTED = "U"

# Default filters for the standard reports.
DEFAULT_SERIES_ID = "PRS30006032"
DEFAULT_PERIOD = "Q01"
DEFAULT_NATION_ID = "N000000000"
FIRST_REPORT_YEAR = 2013
LAST_REPORT_YEAR = 2018

# Report placeholders for a missing label or population.
UNKNOWN = "Unknown"
NOT_AVAILABLE = "not available"
