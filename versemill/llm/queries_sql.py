"""DuckDB SQL equivalents of the exact deduplication queries."""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '\A[\t-\r ]+|[\t-\r ]+\z', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
),
keepers AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (doc_id = coalesce(keeper, doc_id)), ''))
        AS kept_sha256
FROM keyed LEFT JOIN keepers USING (line_key) GROUP BY doc_id
"""

DEDUPLICATED_SUBSTRINGS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\t-\r ]+') AS words FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM texts),
windows AS (
    SELECT doc_id, word_no, md5(string_agg(word, ' ') OVER ahead) AS passage FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(word_no, word_no + 35)) AS word_no
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY word_no) AS kept_text
    FROM numbered ANTI JOIN removed USING (doc_id, word_no) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
