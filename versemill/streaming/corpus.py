"""Streaming jobs that update song tables from search responses, CSV deliveries and collected songs."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versemill.functions.cleaning import extract_lyrics_body
from versemill.functions.genres import Genres
from versemill.operators.corpus import SONG_COLUMNS
from versemill.operators.deliveries import validate_records
from versemill.operators.lyrics import SONG_KEY, provider_texts, with_song_key
from versemill.operators.ordering import keep_first
from versemill.operators.rejects import drop_nulls, split_rejects
from versemill.operators.tracks import LISTING_ORDER, check_entries
from versemill.runtime import cached, new_work_folder
from versemill.sources.buckets import BucketedTable
from versemill.sources.stored import StoredTable
from versemill.streaming.base import StreamingJob, deduplicate_stream

_FETCH_ORDER = ("fetched_at", *LISTING_ORDER)


class QuarantiningJob(StreamingJob):
    """Base class for jobs that write malformed rows to a ``quarantine`` table with a rejection ``reason``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    @abstractmethod
    def accept(self, valid_df: DataFrame) -> DataFrame:
        """Transform the valid rows of a micro-batch into output rows."""

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            valid_df, rejected_df = split_rejects(batch_df)
            self.quarantine.add(rejected_df, batch_id)
            self.table.add(self.accept(valid_df), batch_id)


class ListedSongsJob(QuarantiningJob):
    """Upserts one song per ``lyrics_id`` from search pages, with its earliest listing and listing count.

    Provider lyrics are bucketed once at startup, so each micro-batch reads only the buckets for its tracks.
    """

    def __init__(self, spark: SparkSession, folder: str, lookup: DataFrame):
        super().__init__(spark, folder)
        self._texts = BucketedTable(
            spark, new_work_folder(spark, "provider-texts"), SONG_KEY
        )
        self._texts.add(drop_nulls(provider_texts(lookup), "lyrics"), "lookup")

    def select(self, stream_df: DataFrame) -> DataFrame:
        return check_entries(stream_df)

    def accept(self, valid_df: DataFrame) -> DataFrame:
        tracks_df = keep_first(
            with_song_key(valid_df),
            SONG_KEY,
            _FETCH_ORDER,
            F.count("*").alias("listings"),
        )
        lyrics_df = self._texts.read_for(with_song_key(valid_df))
        songs_df = tracks_df.join(lyrics_df, SONG_KEY).withColumn(
            "lyrics", extract_lyrics_body("lyrics")
        )
        return songs_df.select("lyrics_id", *SONG_COLUMNS, "listings", *_FETCH_ORDER)

    def combine(self, songs_df: DataFrame) -> DataFrame:
        return keep_first(
            songs_df, ["lyrics_id"], _FETCH_ORDER, F.sum("listings").alias("listings")
        )

    def result(self) -> DataFrame:
        return self.table.read().drop(*_FETCH_ORDER)


class DeliveredSongsJob(QuarantiningJob):
    """Appends valid records from CSV deliveries to the stored corpus."""

    def select(self, stream_df: DataFrame) -> DataFrame:
        return validate_records(stream_df)

    def accept(self, valid_df: DataFrame) -> DataFrame:
        return valid_df.drop("raw_record")

    def daily_summary(self, genres: Genres) -> DataFrame:
        """Count files, songs and songs with lyrics in the stored corpus by UTC delivery date and genre."""
        keys = F.to_date("delivered_at").alias("delivery_day"), genres.listed(
            F.col("genre")
        ).alias("genre")
        count_exprs = F.count_distinct("file_id").alias("files"), F.count("*").alias(
            "songs"
        )
        return (
            self.result()
            .groupBy(*keys)
            .agg(*count_exprs, F.count("lyrics").alias("with_lyrics"))
        )


class UniqueSongsJob(StreamingJob):
    """Deduplicates collected songs by lyrics, keeping the lowest ``row_id`` regardless of arrival order."""

    def select(self, stream_df: DataFrame) -> DataFrame:
        songs_df = drop_nulls(stream_df, "lyrics").select(
            "row_id", "artist_name", "track_name", "genre", "lyrics"
        )
        return deduplicate_stream(songs_df, "row_id")

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.add(
            batch_df.withColumns(
                {"lyrics": extract_lyrics_body("lyrics"), "copies": F.lit(1)}
            ),
            batch_id,
        )

    def combine(self, songs_df: DataFrame) -> DataFrame:
        return keep_first(
            songs_df, ["lyrics"], ["row_id"], F.sum("copies").alias("copies")
        )
