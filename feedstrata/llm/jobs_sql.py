"""Brute-force DuckDB reference queries for two corpus jobs, checking every rule and position."""

URL_VERDICTS_SQL = """
WITH rules(ruled_host, ruled_path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
located AS (
    SELECT page_id, row_number() OVER () AS row_no,
           translate(regexp_extract(ifnull(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(ifnull(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT DISTINCT ON (row_no)
       page_id, host, path, ruled_host || ruled_path AS rule, ifnull(verdict, 'allow') AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || ruled_host) AND starts_with(path, ruled_path)
ORDER BY length(rule) DESC
"""

# Reproduces the licence report columns that cover the four licence families.
LICENCE_FAMILY_MATCHES_SQL = r"""
WITH phrases(label, phrase) AS (VALUES
    ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
    ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
),
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, label,
           unnest([n FOR n IN range(len(words)) IF words[n + 1:n + len(phrase)] = phrase]) AS start
    FROM split JOIN phrases ON list_has_all(words, phrase)
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word,
       ifnull(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""
