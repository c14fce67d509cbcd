"""Shared DuckDB common table expressions (CTEs) for the reference queries in ``*_sql`` modules.

They reimplement the model in another engine, mostly with different techniques, so that tests can
compare each job against an implementation that shares no code with it.
"""


def to_int_sql(expr: str) -> str:
    """Return SQL that parses a string as a 32-bit integer."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS INTEGER), NULL)"


def to_double_sql(expr: str) -> str:
    """Return SQL that parses a string as a double."""
    return f"if(regexp_full_match({expr}, '[0-9a-zA-Z.+-]+'), try_cast({expr} AS DOUBLE), NULL)"


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace, including Unicode spaces."""
    return rf"regexp_replace({expr}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def field_sql(name: str) -> str:
    """Return SQL that looks up a field of a ``file_lines`` row by header name."""
    return f"nullif(fields[list_position(header, {name})], '')"


def strict_json_sql(expr: str) -> str:
    """Return SQL that nulls invalid JSON, including NaN and trailing commas that DuckDB accepts."""
    outside_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"if(json_valid({expr}) AND NOT {is_nonstandard}, {expr}, NULL)"


def build_observation_ctes(prefix: str, source: str) -> str:
    """Build ``<prefix>_typed``, ``_observations``, ``_figures``, ``_newest`` and ``_points``."""
    return f"""
{prefix}_typed AS (
    SELECT * REPLACE (
        trim(series_id, ' ') AS series_id, {to_int_sql("trim(year, ' ')")} AS year,
        trim(period, ' ') AS period, {to_double_sql("trim(value, ' ')")} AS value,
        trim(footnote_codes, ' ') AS footnote_codes)
    FROM {source}
),
{prefix}_observations AS (FROM {prefix}_typed WHERE series_id IS NOT NULL AND year IS NOT NULL),
{prefix}_figures AS (
    SELECT * REPLACE (if(isfinite(value), value, NULL) AS value)
    FROM {prefix}_observations WHERE period IS NOT NULL
),
{prefix}_newest AS (
    SELECT DISTINCT ON (series_id, year, period) *
    FROM {prefix}_figures ORDER BY release_no DESC, line_id DESC
),
{prefix}_points AS (
    SELECT *, 4 * year::BIGINT + list_position(['Q01', 'Q02', 'Q03', 'Q04'], period) - 1 AS t
    FROM {prefix}_newest WHERE value IS NOT NULL AND period IN ('Q01', 'Q02', 'Q03', 'Q04')
)"""


def build_best_year_cte(source: str, group_cols: str = "series_id") -> str:
    """Build the ``best`` CTE: the years with the highest sum for each series in ``source``."""
    return f"""
best AS (
    SELECT * FROM (
        SELECT {group_cols}, year AS best_year, round(sum(value), 6) AS value, count(*) AS line_count
        FROM {source} GROUP BY ALL
    ) QUALIFY value IS NOT DISTINCT FROM max(value) OVER (PARTITION BY {group_cols})
)"""


def build_record_ctes(prefix: str, source: str, key_col: str, json_col: str) -> str:
    """Build the population CTEs ``<prefix>_typed_records`` and validated ``<prefix>_records``."""
    return f"""
{prefix}_elements AS (
    SELECT d.{key_col}, element.id AS element_no, if(type = 'OBJECT', value, NULL) AS object
    FROM (SELECT {key_col}, {strict_json_sql(json_col)} -> '$.data' AS data FROM {source}) d,
         json_each(CASE json_type(data) WHEN 'OBJECT' THEN json_array(data)
                                        WHEN 'ARRAY' THEN data END) element
),
{prefix}_fields AS (
    SELECT DISTINCT ON (e.{key_col}, element_no, member.key)
           e.{key_col}, element_no, member.key AS name, member.value::VARCHAR AS json
    FROM {prefix}_elements e, json_each(object) member
    ORDER BY member.id DESC
),
{prefix}_typed_records AS (
    SELECT {key_col}, id ->> '$' AS nation_id, {to_int_sql("y")} AS year, n ->> '$' AS nation,
           CASE WHEN regexp_full_match(p, '-?[0-9]+') THEN try_cast(p AS BIGINT)
                ELSE try_cast(trunc(try_cast(p AS DOUBLE)) AS BIGINT) END AS population
    FROM (
        SELECT {key_col}, element_no,
               max(json) FILTER (name = 'Nation ID') AS id, max(json) FILTER (name = 'Nation') AS n,
               max(json) FILTER (name = 'Year') AS y, max(json) FILTER (name = 'Population') AS p
        FROM {prefix}_elements LEFT JOIN {prefix}_fields USING ({key_col}, element_no) GROUP BY ALL
    )
),
{prefix}_records AS (FROM {prefix}_typed_records WHERE year IS NOT NULL AND population IS NOT NULL)
"""


def build_line_ctes(source: str) -> str:
    """Build ``named_files``, ``file_headers``, ``file_lines`` and ``sound_lines`` from files."""
    return rf"""
named_files AS (
    SELECT *, regexp_extract(path, '[^/]*$') AS file_name, regexp_extract(path, '^.*/') AS folder,
           split_part(path, '/', 1) AS volume, lower(replace(file_name, '.', '_')) AS table_name,
           regexp_matches(folder, '(^|/)pr/$') AS in_feed_folder
    FROM {source}
),
filled_lines AS (
    SELECT *, string_split(line, chr(9)) AS fields,
           line_no = min(line_no) OVER (PARTITION BY path) AS is_header
    FROM (
        SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
        FROM (SELECT path, regexp_split_to_array(content, '\r?\n') AS lines FROM named_files)
    )
    WHERE {strip_whitespace_sql("line")} <> ''
),
file_headers AS (
    SELECT f.* EXCLUDE (content), coalesce([{strip_whitespace_sql("x")} FOR x IN fields], []) AS header,
           list_unique(header) = len(header) AS is_sound,
           list_unique([lower(x) FOR x IN header IF x <> '']) = len(header) AS is_strictly_sound
    FROM named_files f LEFT JOIN (FROM filled_lines WHERE is_header) USING (path)
),
file_lines AS (FROM file_headers JOIN filled_lines USING (path) WHERE NOT is_header),
sound_lines AS (FROM file_lines WHERE is_sound)"""


CURRENT_CTES = build_observation_ctes("current", "obs_current")
HISTORY_CTES = build_observation_ctes("history", "obs_alldata")
LANDED_LINES_CTES = build_line_ctes("landed_files")

# Observations from current files. Must come after the CTEs from build_line_ctes.
FILE_OBSERVATIONS_CTES = f"""
current_file_lines AS (
    SELECT path, folder, volume, modified_at, 0 AS release_no, line_no AS line_id,
           {field_sql("'series_id'")} AS series_id, {field_sql("'year'")} AS year,
           {field_sql("'period'")} AS period, {field_sql("'value'")} AS value,
           {field_sql("'footnote_codes'")} AS footnote_codes
    FROM sound_lines WHERE file_name = 'pr.data.0.Current'
),
{build_observation_ctes("file", "current_file_lines")}"""

SERIES_CTES = """
descriptions AS (
    SELECT line_id, release_no, trim(COLUMNS('series_id|_code'), ' ')
    FROM series_raw WHERE series_id IS NOT NULL
),
series_codes AS (
    SELECT DISTINCT ON (series_id) * EXCLUDE (release_no, line_id)
    FROM descriptions ORDER BY release_no DESC, line_id DESC
)"""

LABELS_CTES = """
entries AS (SELECT line_id, trim(COLUMNS('list_name|code|label'), ' ') FROM code_labels),
labels AS (SELECT DISTINCT ON (list_name, code) * FROM entries ORDER BY line_id DESC)"""

LANDED_RECORDS_CTES = build_record_ctes(
    "landed",
    "landed_files WHERE '/' || path LIKE '%/population.json'",
    "path",
    "content",
)

FETCHED_RECORDS_CTES = f"""
{build_record_ctes("fetched", "api_responses WHERE status = 200", "fetch_id", "body")},
populations AS (
    SELECT DISTINCT ON (nation_id, year) *
    FROM fetched_records WHERE nation_id IS NOT NULL ORDER BY fetch_id DESC, population DESC
)"""

# The only HTML entities decoded are "&amp;" and decimal character references.
LINKS_CTES = r"""
anchors AS (
    SELECT fetch_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS tag_no
    FROM (
        SELECT fetch_id, regexp_extract_all(
            regexp_replace(html, '<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'gis'),
            '(?i)<a\s(?:"[^"]*"|''[^'']*''|[^>])*>') AS tags
        FROM listing_pages WHERE status = 200
    )
),
links AS (
    SELECT fetch_id,
           (row_number() OVER (PARTITION BY fetch_id ORDER BY tag_no))::INTEGER AS link_no,
           array_to_string([
               CASE WHEN x = '&amp;' THEN '&'
                    WHEN x LIKE '&#%;' THEN chr(x[3:-2]::INTEGER) ELSE x END
               FOR x IN regexp_extract_all(written, '(?s)&amp;|&#\d+;|.')], '') AS href
    FROM (
        SELECT *, trim(regexp_extract(
            tag, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"''') AS written
        FROM anchors
    )
    WHERE written <> ''
)"""

LISTED_FILES_CTES = f"""
{LINKS_CTES},
listed_files AS (
    SELECT DISTINCT fetch_id, href[length(prefix) + 1:] AS file_name, url || file_name AS file_url
    FROM (SELECT *, regexp_extract(url, '://[^/]*([^?#]*)', 1) AS prefix FROM listing_pages)
    JOIN links USING (fetch_id)
    WHERE starts_with(href, prefix) AND href NOT LIKE '%/'
)"""
