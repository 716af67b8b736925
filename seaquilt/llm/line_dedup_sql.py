"""DuckDB reference query for the ``line_dedup`` job. Assumes unique document ids."""

from string import ascii_lowercase, ascii_uppercase

LINE_DEDUP = rf"""
WITH numbered AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        '{ascii_uppercase}', '{ascii_lowercase}') AS line_key
    FROM numbered),
judged AS (
    SELECT *, length(line_key) < 10 OR doc_id = min(doc_id) OVER (PARTITION BY line_key) AS stays
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (stays), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id"""
