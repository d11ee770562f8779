"""DuckDB reference SQL for the text queries."""

from versemill.plans.shared_sql import (
    REQUEST_TEXTS_CTE,
    SONG_TEXTS_CTE,
    STEMS_CTE,
    TOKENS_CTE,
)

SONG_TOKENS_SQL = f"""
WITH {SONG_TEXTS_CTE}, {TOKENS_CTE}
SELECT id AS row_id, cleaned_lyrics, tokens FROM tokenized
"""

FILTERED_TOKENS_SQL = f"""
WITH {SONG_TEXTS_CTE}, {TOKENS_CTE}
SELECT id AS row_id, coalesce(list(word ORDER BY token_no) FILTER (word IS NOT NULL), []) AS kept_tokens,
    (max(len(tokens)) - count(word))::INT AS removed
FROM tokenized LEFT JOIN kept_tokens USING (id) GROUP BY id
"""

SONG_STEMS_SQL = f"""
WITH {SONG_TEXTS_CTE}, {STEMS_CTE}
SELECT row_id, label, coalesce(list(stem ORDER BY token_no) FILTER (stem IS NOT NULL), []) AS stems
FROM texts JOIN genre_labels ON class_genre = genre_labels.genre LEFT JOIN stems USING (id) GROUP BY row_id, label
"""

SONG_LABELS_SQL = """
SELECT row_id, coalesce(label, 8) AS label, coalesce(genre_labels.genre, 'unknown') AS class_genre
FROM base_songs LEFT JOIN genre_labels ON base_songs.genre = genre_labels.genre
"""

VOCABULARY_COUNTS_SQL = f"""
WITH {SONG_TEXTS_CTE}, {STEMS_CTE}
SELECT stem, count(*) AS occurrences, count(DISTINCT id) AS songs, count(DISTINCT word) AS word_forms,
    row_number() OVER commonest AS place, sum(count(*)) OVER commonest / sum(count(*)) OVER () AS running_share
FROM stems WHERE stem <> '' GROUP BY stem WINDOW commonest AS (ORDER BY count(*) DESC, stem)
"""

TOP_STEMS_SQL = f"""
WITH {SONG_TEXTS_CTE}, {STEMS_CTE},
counts AS (
    SELECT class_genre AS genre, stem, count(*) AS n FROM texts JOIN stems USING (id) WHERE stem <> '' GROUP BY ALL
)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY n DESC, stem))::INT AS place, stem, n AS occurrences,
    (n / sum(n) OVER (PARTITION BY genre)) / (sum(n) OVER (PARTITION BY stem) / sum(n) OVER ()) AS lift
FROM counts QUALIFY place <= 20
"""

VOCABULARY_COVERAGE_SQL = f"""
WITH {REQUEST_TEXTS_CTE}, {STEMS_CTE},
words AS (SELECT id, stem, stem IN (SELECT word FROM model_vectors) AS known FROM stems WHERE stem <> '')
SELECT received_at::DATE AS request_day, count(DISTINCT id) AS requests, count(stem) AS stems,
    count(*) FILTER (NOT known) AS unknown_stems, count(DISTINCT stem) FILTER (NOT known) AS distinct_unknown,
    count(DISTINCT id) - count(DISTINCT id) FILTER (known) AS blind_requests,
    1 - unknown_stems / nullif(count(stem), 0) AS coverage
FROM texts LEFT JOIN words USING (id) GROUP BY request_day
"""

# Requires a preceding ``texts`` CTE with a ``label`` column.
_TEXT_PIPELINE_CTE = f"""{STEMS_CTE},
lists AS (
    SELECT id, list(word ORDER BY token_no) AS kept, list(stem ORDER BY token_no) AS stemmed FROM stems GROUP BY id
)
SELECT id AS row_id, label, cleaned_lyrics AS cleaned_text, tokens, coalesce(kept, []) AS kept_tokens,
    coalesce(lists.stemmed, []) AS stems
FROM texts JOIN tokenized USING (id) LEFT JOIN lists USING (id)"""

PREPARED_LYRICS_AND_TITLES_SQL = f"""
SELECT 'lyrics' AS setup, * FROM (
    WITH texts AS (
        SELECT row_id AS id, coalesce(label, 8) AS label, lyrics
        FROM base_songs LEFT JOIN genre_labels USING (genre) WHERE lyrics IS NOT NULL
    ), {_TEXT_PIPELINE_CTE}
)
UNION ALL
SELECT 'title', * FROM (
    WITH stop_words AS (SELECT 'the' AS word), texts AS (
        SELECT row_id AS id, CASE genre WHEN 'rock' THEN 0 WHEN 'pop' THEN 1 ELSE 2 END AS label, track_name AS lyrics
        FROM base_songs WHERE track_name IS NOT NULL
    ), {_TEXT_PIPELINE_CTE}
)
"""
