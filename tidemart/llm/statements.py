"""Reference DuckDB queries that define the expected output of the deterministic corpus jobs."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
wanted AS (
    SELECT item, least(len(words), 10) AS size, array_to_string(words[i : i + 9], ' ') AS phrase
    FROM items, generate_series(1, greatest(len(words) - 9, 1)) AS starts(i)
    WHERE len(words) > 0),
windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS i,
        unnest([array_to_string(words[j : j + size - 1], ' ')
                FOR j IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM wanted)),
hits AS (
    SELECT doc_id, item, unnest(range(i, i + size)) AS word
    FROM windows JOIN wanted USING (size, phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN md5(string_agg(word, ' ') OVER ahead) END AS w
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT *, w IS NOT NULL AND min(doc_id) OVER (PARTITION BY w) < doc_id AS repeats FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
