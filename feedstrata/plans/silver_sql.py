"""DuckDB SQL for the contents of the clean tables."""

from feedstrata.model.shared_sql import (
    CURRENT_CTES,
    HISTORY_CTES,
    LANDED_LINES_CTES,
    LANDED_RECORDS_CTES,
    SERIES_CTES,
    field_sql,
)

CLEAN_CURRENT = f"""
WITH {CURRENT_CTES} SELECT series_id, year, period, value, footnote_codes FROM current_observations
"""

CLEAN_HISTORY = f"""
WITH {HISTORY_CTES} SELECT series_id, year, period, value, footnote_codes FROM history_observations
"""

CLEAN_SERIES = (
    f"WITH {SERIES_CTES} SELECT * EXCLUDE (line_id, release_no) FROM descriptions"
)

CLEAN_POPULATION = (
    f"WITH {LANDED_RECORDS_CTES} SELECT * EXCLUDE (path) FROM landed_records"
)

PASS_THROUGH_RECORDS = f"""
WITH {LANDED_LINES_CTES}
SELECT table_name, folder, coalesce(array_to_string(
           [x || '=' || trim({field_sql("x")}, ' ') FOR x IN list_sort(header)], chr(9)), '') AS record
FROM sound_lines
WHERE in_feed_folder AND table_name IN (
    'pr_class', 'pr_contacts', 'pr_duration', 'pr_footnote', 'pr_measure', 'pr_period',
    'pr_seasonal', 'pr_sector', 'pr_txt')
"""
