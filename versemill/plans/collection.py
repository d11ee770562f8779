"""Queries over search responses, the lyrics provider's lookup table and stored web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versemill.functions.web_pages import page_lyrics
from versemill.jobs import corpus as corpus_jobs
from versemill.operators import lyrics, tracks
from versemill.runtime import materialize, new_work_folder
from versemill.sources.tables import read_table, read_texts, table_path

_TRACK_COLUMNS = (
    *tracks.LISTING_ORDER,
    "artist_name",
    "track_name",
    "release_date",
    "genre",
)


def flatten_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid search result, with the searched genre and its search rank."""
    search_rank = (F.col("page_offset") + F.col("item_pos")).alias("search_rank")
    return _read_listings(spark, data_dir).select(*_TRACK_COLUMNS, search_rank)


def track_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected tracks separately, and return each rejected page or entry with its reason."""
    pages_path = table_path(data_dir, "search_pages")
    result = corpus_jobs.import_listings(
        spark, pages_path, new_work_folder(spark, "listings")
    )
    return result.rejected.select(*tracks.LISTING_ORDER, "genre", "reason")


def select_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 search results per genre, the limit for one collection run."""
    entries = tracks.check_entries(read_texts(spark, data_dir, "search_pages"))
    return tracks.select_tracks(entries.select(*_TRACK_COLUMNS))


def attach_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listings to the provider's lyrics, dropping listings that have none."""
    listings = materialize(
        _read_listings(spark, data_dir).select(*tracks.LISTING_ORDER, *lyrics.NAMES)
    )
    return lyrics.attach_lyrics(listings, read_table(spark, data_dir, "lyrics_lookup"))


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each artist's listed tracks that have provider lyrics."""
    return lyrics.lookup_coverage(
        _read_listings(spark, data_dir), read_table(spark, data_dir, "lyrics_lookup")
    )


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lyrics and detected page layout from each stored web page."""
    parsed = read_texts(spark, data_dir, "song_pages").select(
        "page_id", page_lyrics("html").alias("found")
    )
    return parsed.select("page_id", "found.*")


def attach_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collected song's page URL and, if the page is stored, its lyrics."""
    songs = (
        read_table(spark, data_dir, "raw_songs")
        .select("row_id", *lyrics.NAMES)
        .distinct()
    )
    joined = lyrics.attach_page_text(songs, read_table(spark, data_dir, "song_pages"))
    return joined.select("row_id", "url", "page_id", "page_text")


def fill_lyrics_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed track with the provider's lyrics, falling back to the lyrics on its web page."""
    lookup = read_table(spark, data_dir, "lyrics_lookup")
    pages = read_table(spark, data_dir, "song_pages")
    return lyrics.fill_lyrics(_read_listings(spark, data_dir), lookup, pages)


def missing_lyrics_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page URLs that still need fetching, with the listing count for each."""
    lookup = read_table(spark, data_dir, "lyrics_lookup")
    pages = read_table(spark, data_dir, "song_pages")
    return lyrics.missing_lyrics_urls(_read_listings(spark, data_dir), lookup, pages)


def collect_new_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the songs from all search responses, write them as CSV and return them."""
    pages_path = table_path(data_dir, "search_pages")
    lookup_path = table_path(data_dir, "lyrics_lookup")
    return corpus_jobs.collect_new_songs(
        spark, pages_path, lookup_path, new_work_folder(spark, "collection")
    )


def collect_first_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one collection per genre; write each song's first search result and rank as CSV and return them."""
    pages_path = table_path(data_dir, "search_pages")
    lookup_path = table_path(data_dir, "lyrics_lookup")
    return corpus_jobs.collect_first_hits(
        spark, pages_path, lookup_path, new_work_folder(spark, "first-hits")
    )


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.flatten_tracks(read_texts(spark, data_dir, "search_pages"))
