"""DuckDB reference queries for the checks on landed files and API responses."""

from feedstrata.model.shared_sql import (
    FETCHED_RECORDS_CTES,
    LANDED_LINES_CTES,
    to_double_sql,
    to_int_sql,
    field_sql,
)

MANIFEST = f"""
WITH {LANDED_LINES_CTES}
SELECT path, file_name, table_name, strlen(content) AS size_bytes, sha256(content) AS sha256,
       count(*) OVER (PARTITION BY content) AS copies,
       count(*) OVER (PARTITION BY folder, table_name) > 1 AS name_clash
FROM named_files
"""

HEADER_DRIFT = f"""
WITH {LANDED_LINES_CTES},
mentions AS (
    SELECT path, unnest(header) AS column_name, NULL AS required
    FROM file_headers SEMI JOIN column_specs USING (file_name)
    UNION ALL
    SELECT path, column_name, required FROM file_headers JOIN column_specs USING (file_name)
)
SELECT path, column_name,
       CASE count(*) - count(required)
            WHEN 0 THEN 'missing' WHEN 1 THEN if(count(required) = 0, 'unexpected', NULL)
            ELSE 'repeated' END AS issue,
       issue = 'repeated' OR (issue = 'missing' AND bool_or(required)) AS blocking
FROM mentions GROUP BY path, column_name HAVING issue IS NOT NULL
"""

VALUE_VALIDATION = f"""
WITH {LANDED_LINES_CTES},
cells AS (
    SELECT path, spec_id, column_name, data_type, required, line_no,
           nullif(trim({field_sql("column_name")}, ' '), '') AS value
    FROM file_headers JOIN column_specs USING (file_name)
    LEFT JOIN (FROM filled_lines WHERE NOT is_header) USING (path)
    WHERE is_sound
)
SELECT path, spec_id, column_name, count(line_no) AS line_count,
       count(line_no) - count(value) AS empty_count,
       count(value) FILTER (CASE data_type
           WHEN 'int' THEN {to_int_sql("value")} IS NULL
           WHEN 'double' THEN isfinite({to_double_sql("value")}) IS NOT TRUE END) AS bad_type_count,
       bad_type_count = 0 AND (empty_count = 0 OR NOT required) AS passed
FROM cells GROUP BY path, spec_id, column_name, required
"""

RAGGED_LINES = f"""
WITH {LANDED_LINES_CTES}
SELECT path, line_no, len(header)::INTEGER AS expected_fields, len(fields)::INTEGER AS found_fields,
       line,
       if(len(fields) > len(header), array_to_string(fields[len(header) + 1:], chr(9)), NULL)
           AS surplus
FROM file_lines WHERE in_feed_folder AND len(fields) <> len(header)
"""

FIELD_DRIFT = f"""
WITH {FETCHED_RECORDS_CTES}
SELECT name AS field_name,
       CASE json[1] WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
                    WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
                    ELSE if(regexp_matches(json, '[.eE]'), 'decimal', 'integer') END AS json_type,
       count(*) AS record_count, count(DISTINCT fetch_id) AS response_count,
       min(fetched_at) AS first_seen_at,
       (field_name, json_type) IN (('Nation ID', 'string'), ('Nation', 'string'),
           ('Year', 'integer'), ('Population', 'integer'), ('Population', 'decimal')) AS declared
FROM fetched_fields JOIN api_responses USING (fetch_id) GROUP BY field_name, json_type
"""
