"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS total
    FROM texts),
windows AS (
    SELECT *, if(place + 35 <= total, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING), NULL) AS run
    FROM numbered),
judged AS (
    SELECT * EXCLUDE (run), count(run) OVER (PARTITION BY run) > 1 AS is_repeated FROM windows),
covered AS (
    SELECT *, bool_or(is_repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
