"""DuckDB SQL for the expected output of the streaming jobs after all available input is processed."""

from versemill.plans.deliveries_sql import RECORDS_CTE
from versemill.plans.shared_sql import (
    PREDICTIONS_CTE,
    LYRICS_LOOKUP_CTE,
    REQUEST_TEXTS_CTE,
    body,
    listed,
)

HOURLY_REQUESTS_SQL = f"""
WITH {REQUEST_TEXTS_CTE}
SELECT received_at::DATE AS request_day, hour(received_at)::INT AS request_hour, status, count(*) AS requests
FROM requests GROUP BY ALL
"""

GENRE_TRENDS_SQL = f"""
WITH {REQUEST_TEXTS_CTE}, {PREDICTIONS_CTE}
SELECT received_at::DATE AS request_day, predicted_genre, count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY request_day) AS share, avg(top_probability) AS mean_probability
FROM texts JOIN answers USING (id) GROUP BY request_day, predicted_genre
"""

RUNNING_ACCURACY_SQL = """
SELECT *, sum(correct) OVER so_far / sum(scored) OVER so_far AS running_accuracy FROM (
    SELECT grid_index, scored_at::DATE AS score_day, count(*) AS scored, count(*) FILTER (prediction = label) AS correct
    FROM fold_scores GROUP BY ALL
) WINDOW so_far AS (PARTITION BY grid_index ORDER BY score_day)
"""

LISTED_SONGS_SQL = f"""
WITH {LYRICS_LOOKUP_CTE}
SELECT lyrics_id, artist_name, track_name, release_date, genre, {body("lyrics")} AS lyrics,
    count(*) OVER (PARTITION BY lyrics_id) AS listings
FROM looked_up WHERE looked_up.lyrics IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lyrics_id ORDER BY fetched_at, page_id, item_pos) = 1
"""

DAILY_DELIVERIES_SQL = f"""
WITH {RECORDS_CTE}
SELECT delivery_day, genre, count(DISTINCT file_id) AS files, count(*) AS songs, count(song['lyrics']) AS with_lyrics
FROM (SELECT *, delivered_at::DATE AS delivery_day, {listed("song['genre']")} AS genre FROM accepted) GROUP BY ALL
"""

UNIQUE_SONGS_SQL = f"""
SELECT row_id, artist_name, track_name, genre, lyrics, count(*) OVER (PARTITION BY lyrics) AS copies
FROM (SELECT DISTINCT * REPLACE ({body("lyrics")} AS lyrics) FROM raw_songs)
WHERE lyrics IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY lyrics)
"""
