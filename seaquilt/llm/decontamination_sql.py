"""DuckDB reference query for the ``benchmark_contamination`` job. Assumes unique document ids."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([array_to_string(words[i + 1 : i + n], ' ')
                               FOR i IN range(len(words) - n + 1)]) AS phrase
    FROM items WHERE n > 0),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
passages AS (
    SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + n], ' ')
                   FOR i IN range(len(words) - n + 1)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word_no
    FROM passages JOIN windows USING (n, phrase)),
totals AS (
    SELECT doc_id, count(DISTINCT word_no) AS words_hit, count(DISTINCT item) AS items_hit,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
       coalesce(items_hit, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)"""
