"""DuckDB SQL equivalents of the corpus queries."""

from versemill.plans.collection_sql import NEW_SONGS_SQL
from versemill.plans.shared_sql import (
    body,
    build_cleaning_ctes,
    key,
    listed,
    to_plain_text,
    strip_header,
    year,
)

_SONG_KEY = f"{key('artist_name')} AS artist_key, {key('track_name')} AS title_key"

NORMALIZED_LYRICS_SQL = f"""
SELECT lyrics_id, {strip_header("lyrics")} AS body, {body("lyrics")} AS collapsed, {to_plain_text("collapsed")} AS cleaned
FROM lyrics_lookup
"""

RELEASE_YEARS_SQL = f"""
SELECT DISTINCT row_id, {year("release_date")} AS release_year, CASE
    WHEN release_date IS NULL THEN 'missing' WHEN release_year IS NULL THEN 'invalid'
    ELSE ['year', 'month', 'day'][len(string_split(release_date, '-'))] END AS date_form
FROM raw_songs
"""

CLEANED_SONGS_SQL = f"""
WITH {build_cleaning_ctes("raw_songs", "row_id")}
SELECT row_id, artist_name, track_name, release_date, genre, {to_plain_text("lyrics")} AS lyrics FROM unique_title
"""

MERGED_CORPUS_SQL = f"""
SELECT row_number() OVER (ORDER BY source, row_id, page_id, item_pos) - 1 AS row_no,
    source, artist_name, track_name, release_date, genre, lyrics
FROM (SELECT 'base' AS source, * FROM base_songs UNION ALL BY NAME SELECT 'new' AS source, * FROM ({NEW_SONGS_SQL}))
"""

BASE_AND_COLLECTED_SQL = f"""
SELECT row_number() OVER (ORDER BY source, row_id) - 1 AS row_no,
    source, artist_name, track_name, release_date, genre, lyrics
FROM (SELECT 'base' AS source, * FROM base_songs UNION ALL BY NAME SELECT 'new' AS source, * FROM ({CLEANED_SONGS_SQL}))
"""

UPSERTED_CORPUS_SQL = f"""
WITH starting AS (
    SELECT {_SONG_KEY}, row_id, release_date, genre, lyrics FROM base_songs WHERE artist_name || track_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_key, title_key ORDER BY row_id) = 1
),
changes AS (
    SELECT {_SONG_KEY}, row_id, {year("release_date")} AS released, genre, {to_plain_text(body("lyrics"))} AS cleaned
    FROM raw_songs WHERE artist_name || track_name || lyrics IS NOT NULL AND released IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_key, title_key ORDER BY collected_at DESC, row_id DESC) = 1
)
SELECT artist_key, title_key, action, row_id, release_date, genre, lyrics FROM (
    SELECT *, 'kept' AS action FROM starting ANTI JOIN changes USING (artist_key, title_key)
    UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN starting USING (artist_key, title_key)
    UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN starting USING (artist_key, title_key)
)
"""

FIRST_SONG_PER_TEXT_SQL = """
SELECT row_id, artist_name, track_name, genre, lyrics, count(*) OVER (PARTITION BY lyrics) AS copies
FROM base_songs QUALIFY row_id = min(row_id) OVER (PARTITION BY lyrics)
"""

DEDUP_OUTCOMES_SQL = """
WITH by_text AS (SELECT row_id, track_name, min(row_id) OVER (PARTITION BY lyrics) AS winner_id FROM base_songs),
by_title AS (SELECT row_id, min(row_id) OVER (PARTITION BY track_name) AS first FROM by_text WHERE row_id = winner_id)
SELECT row_id, 'same_text' AS outcome, winner_id FROM by_text WHERE row_id <> winner_id
UNION ALL
SELECT row_id, if(row_id = first, 'kept', 'same_title'), first FROM by_title
"""

CLEANING_FUNNEL_SQL = f"""
WITH delivered AS (SELECT * REPLACE ({listed("genre")} AS genre) FROM raw_songs),
songs AS (SELECT DISTINCT * FROM delivered), {build_cleaning_ctes("songs", "row_id")}
SELECT genre, count(*) AS delivered,
    (SELECT count(*) FROM songs WHERE genre = d.genre) AS songs,
    (SELECT count(*) FROM dated WHERE genre = d.genre) AS dated,
    (SELECT count(*) FROM with_text WHERE genre = d.genre) AS with_text,
    (SELECT count(*) FROM unique_text WHERE genre = d.genre) AS unique_text,
    (SELECT count(*) FROM unique_title WHERE genre = d.genre) AS unique_title
FROM delivered d GROUP BY genre
"""

TITLE_COLLISIONS_SQL = f"""
WITH songs AS (
    SELECT *, {key("artist_name")} AS artist_key, arg_min(artist_name, row_id) OVER (PARTITION BY track_name) AS kept
    FROM (SELECT DISTINCT * FROM raw_songs WHERE artist_name || track_name IS NOT NULL)
)
SELECT track_name, count(*) AS songs, count(DISTINCT artist_key) AS artists, min(row_id) AS kept_row_id,
    kept AS kept_artist, count(*) FILTER (artist_key <> {key("kept")}) AS lost_songs
FROM songs GROUP BY track_name, kept HAVING artists > 1
"""

SOURCE_OVERLAP_SQL = f"""
WITH songs AS (
    SELECT 'base' AS side, {_SONG_KEY}, row_id, genre FROM base_songs
    UNION SELECT 'new', {_SONG_KEY}, row_id, genre FROM raw_songs
)
SELECT artist_key, title_key, count(*) FILTER (side = 'base') AS base_rows, count(*) FILTER (side = 'new') AS new_rows,
    arg_min(coalesce(label, 8), row_id) FILTER (side = 'base') AS base_label,
    arg_min(coalesce(label, 8), row_id) FILTER (side = 'new') AS new_label,
    base_label <> new_label AS labels_differ
FROM songs LEFT JOIN genre_labels USING (genre) WHERE artist_key || title_key IS NOT NULL
GROUP BY artist_key, title_key HAVING base_rows > 0 AND new_rows > 0
"""

CORPUS_PROFILE_SQL = f"""
WITH songs AS (
    SELECT *, {listed("genre")} AS class, coalesce((floor(release_date / 10) * 10)::BIGINT::VARCHAR, 'none') AS period
    FROM base_songs
)
SELECT coalesce(class, 'all') AS genre, coalesce(period, 'all') AS decade, count(*) AS songs,
    count(DISTINCT artist_name) AS artists, count(DISTINCT lyrics) AS texts, count(*) - count(lyrics) AS without_lyrics,
    avg(length(lyrics)) AS mean_chars, count(*) / (SELECT count(*) FROM base_songs) AS share
FROM songs GROUP BY ROLLUP (class, period)
"""

TAGGED_BATCH_SQL = """
SELECT row_id, artist_name, track_name, release_date, 'hyperpop' AS genre, lyrics FROM raw_songs
"""
