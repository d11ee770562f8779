"""DuckDB SQL equivalents of the queries over delivered CSV files."""

# The body of a ``WITH`` clause. A line feed or comma is a delimiter only after an even number of quotes.
RECORDS_CTE = r"""
pieces AS (
    SELECT file_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no FROM (
        SELECT file_id, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10), '[^,\n]*[,\n]') AS parts
        FROM corpus_files
    )
),
closed AS (
    SELECT *, sum(len(string_split(piece, '"')) - 1) OVER (PARTITION BY file_id ORDER BY piece_no) % 2 = 0 AS closes
    FROM pieces
),
placed AS (
    SELECT *, count(*) FILTER (closes) OVER earlier AS field_no,
        count(*) FILTER (closes AND right(piece, 1) <> ',') OVER earlier AS line_no
    FROM closed
    WINDOW earlier AS (PARTITION BY file_id ORDER BY piece_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
raw_fields AS (
    SELECT file_id, line_no, field_no, regexp_replace(string_agg(piece, '' ORDER BY piece_no), '(,|\r?\n)\z', '') AS raw
    FROM placed GROUP BY file_id, line_no, field_no
),
csv_lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
        list(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) ORDER BY field_no) AS fields
    FROM raw_fields GROUP BY file_id, line_no HAVING list(raw) <> ['']
),
files AS (
    SELECT corpus_files.*, coalesce(fields, []) AS header, [
        name FOR name IN ['artist_name', 'track_name', 'release_date', 'genre', 'lyrics']
        IF NOT list_contains(coalesce(fields, []), name)
    ] AS lacking
    FROM corpus_files LEFT JOIN (SELECT * FROM csv_lines WHERE record_no = 0) USING (file_id)
),
records AS (
    SELECT *, len(fields) <> len(header) AS ragged FROM files JOIN csv_lines USING (file_id) WHERE record_no > 0
),
accepted AS (
    SELECT file_id, delivered_at, record_no, map(header, [nullif(field, '') FOR field IN fields]) AS song
    FROM records WHERE lacking = [] AND NOT ragged
)"""

DELIVERED_SONGS_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_id, record_no, song['artist_name'] AS artist_name, song['track_name'] AS track_name,
    try_cast(regexp_extract(song['release_date'], '^[0-9]{{1,18}}$') AS BIGINT) AS release_date,
    song['genre'] AS genre, song['lyrics'] AS lyrics
FROM accepted
"""

FILE_VALIDATION_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_id, CASE WHEN header = [] THEN 'empty' WHEN lacking = [] THEN 'ok' ELSE 'missing_columns' END AS status,
    coalesce(array_to_string(lacking, ','), '') AS missing_columns,
    (len(header) + len(lacking) - 5)::INT AS extra_columns,
    (SELECT count(*) FROM records WHERE file_id = files.file_id) AS records,
    (SELECT count(*) FROM records WHERE file_id = files.file_id AND ragged) AS ragged_records
FROM files
"""

INFERRED_SCHEMA_SQL = rf"""
WITH {RECORDS_CTE},
cells AS (
    SELECT file_id, unnest(header) AS column_name, unnest(fields) AS cell FROM records WHERE NOT ragged
    UNION ALL SELECT file_id, unnest(header), NULL FROM files
)
SELECT column_name, CASE
        WHEN bool_and(regexp_full_match(nullif(cell, ''), '[+-]?\d{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(nullif(cell, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(DISTINCT file_id) AS files, count(*) FILTER (cell <> '') AS filled, count(*) FILTER (cell = '') AS missing
FROM cells GROUP BY column_name
"""
