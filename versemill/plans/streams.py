"""Queries that run a streaming job over all of a table's available files and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from versemill.runtime import new_work_folder
from versemill.sources.tables import read_genres, read_table, stream_table
from versemill.streaming.corpus import DeliveredSongsJob, ListedSongsJob, UniqueSongsJob
from versemill.streaming.requests import Answers, GenreTrends, RequestCounts
from versemill.streaming.tuning import RunningAccuracyJob


def predict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's prediction for each request."""
    job = Answers(spark, new_work_folder(spark, "answers"), model=data_dir)
    return job.catch_up(stream_table(spark, data_dir, "genre_requests"))


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected requests per hour."""
    job = RequestCounts(spark, new_work_folder(spark, "request-counts"))
    return job.catch_up(stream_table(spark, data_dir, "genre_requests"))


def stream_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution and mean confidence of the saved model's predicted genres."""
    job = GenreTrends(spark, new_work_folder(spark, "genre-trends"), model=data_dir)
    return job.catch_up(stream_table(spark, data_dir, "genre_requests"))


def stream_running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative accuracy by day for each hyperparameter combination."""
    job = RunningAccuracyJob(spark, new_work_folder(spark, "running-accuracy"))
    return job.catch_up(stream_table(spark, data_dir, "fold_scores"))


def stream_collect_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join search results to the provider's lyrics and return one song per ``lyrics_id``."""
    job = ListedSongsJob(
        spark,
        new_work_folder(spark, "listed-songs"),
        read_table(spark, data_dir, "lyrics_lookup"),
    )
    return job.catch_up(stream_table(spark, data_dir, "search_pages"))


def stream_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered CSV files into the stored corpus and summarize the added songs by day and genre."""
    job = DeliveredSongsJob(spark, new_work_folder(spark, "delivered-songs"))
    job.start(stream_table(spark, data_dir, "corpus_files")).awaitTermination()
    return job.daily_summary(read_genres(spark, data_dir))


def stream_dedup_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate collected songs by lyrics, keeping the first song and a count of songs with those lyrics."""
    job = UniqueSongsJob(spark, new_work_folder(spark, "unique-songs"))
    return job.catch_up(stream_table(spark, data_dir, "raw_songs"))
