"""Queries that clean, merge and profile the corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versemill.functions import cleaning
from versemill.jobs import corpus as corpus_jobs
from versemill.jobs.stored_corpus import UpsertedCorpus
from versemill.operators import corpus, profiles
from versemill.runtime import new_work_folder
from versemill.sources.tables import read_genres, read_table, read_texts, table_path

COLLECTED_GENRE = "hyperpop"


def normalize_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider lyrics after each step: stripping the header, collapsing whitespace, reducing to plain ASCII."""
    return (
        read_texts(spark, data_dir, "lyrics_lookup")
        .select("lyrics_id", cleaning.strip_header("lyrics").alias("body"))
        .withColumn("collapsed", cleaning.collapse_whitespace("body"))
        .withColumn("cleaned", cleaning.plain_lyrics("collapsed"))
    )


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release year and source date format of each collected song."""
    date = F.col("release_date")
    songs = read_table(spark, data_dir, "raw_songs").select("row_id", date).distinct()
    return songs.select(
        "row_id",
        cleaning.release_year(date).alias("release_year"),
        cleaning.date_form(date).alias("date_form"),
    )


def tag_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag all collected songs as one batch with ``COLLECTED_GENRE``, leaving other values unchanged."""
    batch = corpus.tag_genre(read_table(spark, data_dir, "raw_songs"), COLLECTED_GENRE)
    return batch.select("row_id", *corpus.SONG_COLUMNS)


def clean_raw_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the collected songs, write them as CSV and return them."""
    raw_songs_path = table_path(data_dir, "raw_songs")
    return corpus_jobs.clean_collected_songs(
        spark, raw_songs_path, new_work_folder(spark, "cleaned")
    )


def build_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly collected songs to the base corpus, write the result as training files and return it."""
    source_paths = (
        table_path(data_dir, name)
        for name in ("search_pages", "lyrics_lookup", "base_songs")
    )
    return corpus_jobs.build_corpus(
        spark, *source_paths, new_work_folder(spark, "corpus")
    )


def merge_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned songs from earlier collection runs to the base corpus, numbering rows from 0."""
    new_songs = corpus.clean_songs(read_table(spark, data_dir, "raw_songs"))
    return corpus.merge_corpora(read_table(spark, data_dir, "base_songs"), new_songs)


def upsert_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the collected songs into a stored corpus seeded with the base songs, and return one row per song."""
    stored_corpus = UpsertedCorpus(spark, new_work_folder(spark, "upserted"))
    stored_corpus.start(read_table(spark, data_dir, "base_songs"))
    stored_corpus.merge(read_texts(spark, data_dir, "raw_songs"), "collected")
    return stored_corpus.songs()


def dedup_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate base songs by exact lyrics, keeping the first row and an occurrence count."""
    songs = read_table(spark, data_dir, "base_songs")
    return corpus.dedup_text(
        songs.select("row_id", "artist_name", "track_name", "genre", "lyrics")
    )


def dedup_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base song's outcome after deduplication by lyrics and title, and the row that supersedes it."""
    return corpus.dedup_outcomes(read_table(spark, data_dir, "base_songs"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collected songs remaining after each cleaning step, per genre."""
    return corpus.cleaning_funnel(
        read_texts(spark, data_dir, "raw_songs"), read_genres(spark, data_dir)
    )


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collected titles shared by multiple artists."""
    return profiles.title_collisions(read_table(spark, data_dir, "raw_songs"))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs present in both the base corpus and the collected songs, flagging label mismatches."""
    base_songs = read_table(spark, data_dir, "base_songs")
    raw_songs = read_table(spark, data_dir, "raw_songs")
    return profiles.source_overlap(base_songs, raw_songs, read_genres(spark, data_dir))


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile class balance and lyrics length in the base corpus by genre and decade."""
    return profiles.corpus_profile(
        read_table(spark, data_dir, "base_songs"), read_genres(spark, data_dir)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lyrics length quantiles per genre, to identify texts too short or too long to train on."""
    return profiles.length_quantiles(
        read_texts(spark, data_dir, "base_songs"), read_genres(spark, data_dir)
    )
