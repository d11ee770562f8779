"""DuckDB reference SQL for the train/test split and fold assignment."""

SONG_SPLIT_SQL = """
SELECT row_id, if(('0x' || left(md5('42:' || row_id), 8))::BIGINT < 0.8 * 2 ** 32, 'train', 'test') AS subset,
    if(subset = 'train', ('0x' || left(md5('fold:42:' || row_id), 8))::BIGINT % 5, NULL)::INT AS fold
FROM base_songs
"""
