"""DuckDB reference queries for the raw layer."""

from feedstrata.model.shared_sql import (
    LANDED_LINES_CTES,
    field_sql,
    strict_json_sql,
    strip_whitespace_sql,
)

RAW_RECORDS = f"""
WITH {LANDED_LINES_CTES}
SELECT table_name, path AS source_file, coalesce(array_to_string(
           [x || '=' || {field_sql("x")} FOR x IN list_sort(header)], chr(9)), '') AS record
FROM file_lines WHERE in_feed_folder AND is_strictly_sound
"""

COLUMN_USAGE = f"""
WITH {LANDED_LINES_CTES},
columns AS (
    SELECT path, table_name, unnest(header) AS name
    FROM file_headers WHERE in_feed_folder AND is_strictly_sound
),
comments AS (
    SELECT table_name, 'Lines of the landed files named ' || max(file_name)
                       || ', every value as text.' AS comment
    FROM named_files WHERE in_feed_folder GROUP BY ALL
)
SELECT c.table_name, lower(name) AS column_name, count(DISTINCT path) AS file_count,
       count({field_sql("name")}) AS filled_count, comment
FROM columns c JOIN comments USING (table_name) LEFT JOIN file_lines USING (path)
GROUP BY ALL
"""

LOAD_OUTCOMES = f"""
WITH {LANDED_LINES_CTES},
judged AS (
    SELECT *, in_feed_folder OR file_name IN (
               'pr.data.0.Current', 'pr.data.1.AllData', 'pr.series', 'pr.class', 'pr.contacts',
               'pr.duration', 'pr.footnote', 'pr.measure', 'pr.period', 'pr.seasonal', 'pr.sector',
               'pr.txt') AS is_delimited,
           CASE WHEN NOT is_delimited THEN NULL
                WHEN header = [] THEN 'no header'
                WHEN list_contains(header, '') THEN 'empty column name'
                WHEN NOT is_strictly_sound THEN 'repeated column name' END AS reason
    FROM file_headers
)
SELECT path AS source_file, table_name,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN is_delimited OR file_name = 'population.json' THEN 'loaded'
            ELSE 'ignored' END AS outcome,
       reason
FROM judged
"""

RAW_DOCUMENTS = f"""
WITH documents AS (
    SELECT path, if(json_type(valid) = 'OBJECT', valid, NULL) AS document
    FROM (SELECT path, {strict_json_sql("content")} AS valid FROM landed_files)
    WHERE '/' || path LIKE '%/population.json'
),
names AS (
    SELECT DISTINCT d.path, {strip_whitespace_sql("key")} AS name
    FROM documents d, json_each(document) WHERE type <> 'NULL'
)
SELECT path AS source_file, document IS NOT NULL AS is_valid,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), document[1:0])
        FROM names WHERE names.path = documents.path) AS field_names,
       nullif((document -> '$.data')::VARCHAR, 'null') AS data,
       if(json_type(data) = 'ARRAY', json_array_length(data), NULL)::INTEGER AS record_count
FROM documents
"""
