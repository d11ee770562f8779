"""DuckDB SQL equivalents of the scoring queries that use the saved model."""

from versemill.plans.shared_sql import (
    PREDICTIONS_CTE,
    REQUEST_TEXTS_CTE,
    SONG_TEXTS_CTE,
    key,
    status,
)

REQUEST_VALIDATION_SQL = f"""
SELECT request_id, status, if(status = 'ok', NULL, 'No lyrics provided') AS error, count(*) AS deliveries
FROM (SELECT request_id, {status("lyrics")} AS status FROM genre_requests) GROUP BY request_id, status
"""

REQUEST_PREDICTIONS_SQL = f"""
WITH {REQUEST_TEXTS_CTE}, {PREDICTIONS_CTE}
SELECT request_id, status, predicted_genre, top_probability, probabilities FROM requests LEFT JOIN answers USING (id)
"""

MODEL_ACCURACY_SQL = f"""
WITH {SONG_TEXTS_CTE}, {PREDICTIONS_CTE}
SELECT count(*) AS songs, (SELECT count(*) FROM base_songs WHERE lyrics IS NULL) AS skipped,
    count(*) FILTER (predicted_genre = class_genre) AS correct, correct / nullif(songs, 0) AS accuracy
FROM texts JOIN answers USING (id)
"""

SUGGESTED_GENRES_SQL = f"""
WITH {SONG_TEXTS_CTE}, {PREDICTIONS_CTE}
SELECT row_id, texts.genre AS given_genre,
    first(chances.genre ORDER BY chances.probability DESC, label) FILTER (label <> 8) AS suggested_genre,
    max(chances.probability) FILTER (label <> 8) AS probability,
    max(chances.probability) FILTER (label = 8) AS unknown_probability
FROM texts JOIN chances USING (id) WHERE class_genre = 'unknown' GROUP BY row_id, given_genre
"""

TOP_MISCLASSIFICATIONS_SQL = f"""
WITH {SONG_TEXTS_CTE}, {PREDICTIONS_CTE}
SELECT class_genre AS genre,
    (row_number() OVER (PARTITION BY class_genre ORDER BY round(top_probability, 6) DESC, row_id))::INT AS place,
    row_id, predicted_genre, top_probability
FROM texts JOIN answers USING (id) WHERE predicted_genre <> class_genre QUALIFY place <= 20
"""

ARTIST_GENRES_SQL = f"""
WITH {SONG_TEXTS_CTE}, {PREDICTIONS_CTE},
means AS (
    SELECT {key("artist_name")} AS artist_key, chances.genre, label, count(*) AS songs, avg(probability) AS mean
    FROM texts JOIN chances USING (id) WHERE artist_name IS NOT NULL GROUP BY ALL
)
SELECT artist_key, songs, genre AS main_genre, mean AS main_probability,
    lead(genre) OVER likeliest AS second_genre, lead(mean) OVER likeliest AS second_probability
FROM means WINDOW likeliest AS (PARTITION BY artist_key ORDER BY mean DESC, label)
QUALIFY row_number() OVER likeliest = 1
"""

STEM_CONTRIBUTIONS_SQL = f"""
WITH {REQUEST_TEXTS_CTE}, {PREDICTIONS_CTE},
leaders AS (SELECT id, list(genre ORDER BY probability DESC, label) AS ranked FROM chances GROUP BY id),
pushes AS (
    SELECT word AS stem, genre, list_dot_product(vector::DOUBLE[], coefficients) AS push
    FROM model_vectors, model_weights
)
SELECT id AS request_id, bags.stem, ranked[1] AS predicted_genre, ranked[2] AS second_genre, repeats AS occurrences,
    (towards.push - away.push) * repeats / lengths.stems AS contribution
FROM bags JOIN leaders USING (id) JOIN lengths USING (id)
JOIN pushes towards ON towards.stem = bags.stem AND towards.genre = ranked[1]
JOIN pushes away ON away.stem = bags.stem AND away.genre = ranked[2]
"""
