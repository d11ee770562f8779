"""DuckDB SQL equivalents of the queries over song feature vectors."""

from versemill.plans.shared_sql import FEATURES_CTE, SONG_TEXTS_CTE

SONG_VECTORS_SQL = f"""
WITH {SONG_TEXTS_CTE}, {FEATURES_CTE},
known AS (SELECT id, count(*)::INT AS found FROM stems WHERE stem IN (SELECT word FROM model_vectors) GROUP BY id)
SELECT id AS row_id, coalesce(found, 0) AS known_stems, list(feature ORDER BY dimension) AS features
FROM features LEFT JOIN known USING (id) GROUP BY id, found
"""

GENRE_SIMILARITY_SQL = f"""
WITH {SONG_TEXTS_CTE}, {FEATURES_CTE},
centres AS (
    SELECT class_genre AS genre, dimension, count(*) AS songs, avg(feature) AS x
    FROM texts JOIN features USING (id) GROUP BY class_genre, dimension
)
SELECT a.genre AS genre_a, b.genre AS genre_b, a.songs AS songs_a, b.songs AS songs_b,
    sum(a.x * b.x) / nullif(sqrt(sum(a.x * a.x) * sum(b.x * b.x)), 0) AS similarity
FROM centres a JOIN centres b ON a.dimension = b.dimension AND a.genre < b.genre GROUP BY ALL
"""
