"""Input table schemas, with batch and streaming readers."""

from pyspark.sql import DataFrame, Row, SparkSession

from versemill.functions.genres import Genres
from versemill.runtime import repartition_small_scan

SCHEMAS = {
    "base_songs": (
        "row_id bigint, artist_name string, track_name string, release_date bigint, genre string, lyrics string,"
        " tempo double, duration_s int"
    ),
    "raw_songs": (
        "row_id bigint, artist_name string, track_name string, release_date string, genre string, lyrics string,"
        " collected_at timestamp_ntz"
    ),
    "search_pages": "page_id bigint, genre string, page_offset bigint, fetched_at timestamp_ntz, body string",
    "lyrics_lookup": "lyrics_id bigint, artist_name string, track_name string, lyrics string",
    "song_pages": "page_id bigint, url string, html string",
    "corpus_files": "file_id bigint, delivered_at timestamp_ntz, content string",
    "genre_requests": "request_id bigint, received_at timestamp_ntz, lyrics string",
    "fold_scores": (
        "score_id bigint, text_id bigint, grid_index int, fold int, label int, prediction double,"
        " probability array<double>, scored_at timestamp_ntz"
    ),
    "genre_labels": "genre string, label int",
    "stop_words": "word string",
    "model_vectors": "word string, vector array<float>",
    "model_weights": "genre string, label int, intercept double, coefficients array<double>",
}

DICTIONARY_LIMIT_SETTING = "spark.versemill.maxDictionaryRows"
MAX_DICTIONARY_ROWS = 10_000

# A job input: either an existing DataFrame or a path to read from.
Source = DataFrame | str


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``. The table may be a single file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def open_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read Parquet files with the declared schema of table ``name``. A DataFrame is returned unchanged."""
    return (
        spark.read.schema(SCHEMAS[name]).parquet(source)
        if isinstance(source, str)
        else source
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return open_table(spark, table_path(folder, name), name)


def open_texts(spark: SparkSession, source: Source, name: str, *keys: str) -> DataFrame:
    """Read like ``open_table``, repartitioning small file scans so that parsing or stemming uses all cores."""
    return (
        repartition_small_scan(open_table(spark, source, name), *keys)
        if isinstance(source, str)
        else source
    )


def read_texts(spark: SparkSession, folder: str, name: str, *keys: str) -> DataFrame:
    """Read table ``name`` from ``folder`` using ``open_texts``."""
    return open_texts(spark, table_path(folder, name), name, *keys)


def open_stream(
    spark: SparkSession, location: str, name: str, max_batch_bytes: int = 1 << 40
) -> DataFrame:
    """Stream Parquet files with the declared schema of table ``name``, splitting any backlog into micro-batches."""
    # Raise maxFileAge: by default Spark skips files modified more than a week before the newest one.
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[name]).parquet(location)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream table ``name`` from ``folder``."""
    # The file source rejects a direct path to a single file, but accepts a glob pattern that matches it.
    return open_stream(spark, table_path(folder, f"{{{name}}}"), name)


def read_lookup_table(spark: SparkSession, folder: str, name: str) -> list[Row]:
    """Collect a lookup table, such as labels or stop words, to the driver. Raise if it exceeds the row limit."""
    limit = int(spark.conf.get(DICTIONARY_LIMIT_SETTING, str(MAX_DICTIONARY_ROWS)))
    rows = read_table(spark, folder, name).take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"{table_path(folder, name)} has more than {limit} rows; see {DICTIONARY_LIMIT_SETTING}"
        )
    return rows


def read_stop_words(spark: SparkSession, folder: str) -> frozenset[str]:
    """Read the ``stop_words`` table as a set of words."""
    return frozenset(row.word for row in read_lookup_table(spark, folder, "stop_words"))


def read_genres(spark: SparkSession, folder: str) -> Genres:
    """Read the genre-to-label mapping from the ``genre_labels`` table."""
    return Genres.from_rows(read_lookup_table(spark, folder, "genre_labels"))
