"""DuckDB SQL equivalents of the collection queries."""

from versemill.plans.shared_sql import (
    LISTINGS_CTE,
    LYRICS_LOOKUP_CTE,
    build_cleaning_ctes,
    to_plain_text,
    url,
)

LISTED_TRACKS_SQL = f"""
WITH {LISTINGS_CTE}
SELECT page_id, item_pos, artist_name, track_name, release_date, genre, page_offset + item_pos AS search_rank
FROM listings
"""

REJECTED_TRACKS_SQL = f"""
WITH {LISTINGS_CTE}
SELECT page_id, -1 AS item_pos, genre, 'bad_page' AS reason
FROM item_lists WHERE json_type(items) IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT page_id, item_pos, genre,
    CASE WHEN track_name IS NULL THEN 'no_title' WHEN artist_name IS NULL THEN 'no_artist' ELSE 'no_date' END
FROM entries ANTI JOIN listings USING (page_id, item_pos)
"""

FIRST_HITS_SQL = f"""
WITH {LISTINGS_CTE}
SELECT page_id, item_pos, artist_name, track_name, release_date, genre,
    (row_number() OVER (PARTITION BY genre ORDER BY page_id, item_pos))::INT AS place
FROM entries QUALIFY place <= 200
"""

LISTINGS_WITH_LYRICS_SQL = f"""
WITH {LYRICS_LOOKUP_CTE}
SELECT page_id, item_pos, artist_name, track_name, lyrics_id, lyrics FROM looked_up WHERE lyrics IS NOT NULL
"""

LOOKUP_COVERAGE_SQL = f"""
WITH {LYRICS_LOOKUP_CTE}
SELECT artist_key, count(*) AS listings, count(DISTINCT title_key) AS tracks,
    count(DISTINCT lyrics_id) FILTER (lyrics IS NOT NULL) AS found,
    count(DISTINCT lyrics_id) FILTER (lyrics IS NULL) AS without_text,
    count(DISTINCT title_key) FILTER (lyrics_id IS NULL) AS unmatched,
    found / tracks AS coverage
FROM looked_up GROUP BY artist_key
"""

MISSING_URLS_SQL = f"""
WITH {LYRICS_LOOKUP_CTE},
wanted AS (SELECT {url("artist_name", "track_name")} AS url, page_id FROM looked_up WHERE lyrics IS NULL)
SELECT url, count(*) AS listings, min(page_id) AS first_page_id
FROM wanted WHERE url NOT IN (SELECT url FROM song_pages WHERE html IS NOT NULL) GROUP BY url
"""

NEW_SONGS_SQL = f"""
WITH {LYRICS_LOOKUP_CTE}, {build_cleaning_ctes("looked_up", "page_id, item_pos")}
SELECT page_id, item_pos, artist_name, track_name, release_date, genre, {to_plain_text("lyrics")} AS lyrics FROM unique_title
"""

SONGS_PER_SEARCH_SQL = f"""
WITH {LYRICS_LOOKUP_CTE}, {build_cleaning_ctes("looked_up", "page_id, item_pos", within="genre")},
places AS (
    SELECT page_id, item_pos, row_number() OVER (PARTITION BY genre ORDER BY page_id, item_pos) AS place FROM entries
)
SELECT page_id, item_pos, artist_name, track_name, release_date, genre, {to_plain_text("lyrics")} AS lyrics, place
FROM unique_title JOIN places USING (page_id, item_pos)
"""
