"""Persisted corpora that are updated incrementally from batches of collected songs.

Batch writes are atomic and idempotent by batch name, so an interrupted run can be recovered by
replaying its batches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versemill.functions.cleaning import extract_lyrics_body, plain_lyrics, release_year
from versemill.operators.corpus import (
    SONG_COLUMNS,
    dedup_title,
    project_columns,
    text_digest,
    normalize_and_filter_songs,
)
from versemill.operators.lyrics import SONG_KEY, with_song_key
from versemill.operators.ordering import keep_first, keep_last
from versemill.operators.rejects import first_null_reason, split_rejects
from versemill.runtime import cached
from versemill.sources.buckets import BucketedTable
from versemill.sources.stored import StoredTable

_BASE_BATCH = "base"
_REQUIRED_COLUMN_REASONS = {"artist_name": "no_artist", "track_name": "no_title"}


class IncrementalCorpus:
    """An append-only corpus of base songs and cleaned batches, always equivalent to a full rebuild.

    Batches must arrive in ascending ``row_id`` order, as collection runs do; rows from earlier batches may be resent.
    The table also stores the digest of every text retained by lyrics deduplication, because later copies of that
    text are still duplicates even if the original song was then dropped by title deduplication.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder)

    def start(self, base_df: DataFrame) -> None:
        """Store the base songs unchanged. New songs are not deduplicated against them."""
        songs_df = project_columns(base_df, ["row_id", *SONG_COLUMNS])
        null_digest = F.lit(None).cast("binary").alias("taken_text")
        self._table.add(
            songs_df.select(F.lit("base").alias("source"), "*", null_digest),
            _BASE_BATCH,
        )

    def append(self, collected_df: DataFrame, batch: str) -> None:
        """Clean, deduplicate and append a batch. Only digests and titles are read from earlier batches."""
        if self._table.has(batch):
            return
        stored_df = self._table.read()
        seen_digests_df = stored_df.select("taken_text").dropna()
        seen_titles_df = stored_df.filter(F.col("source") == "new").select(
            F.col("track_name").alias("taken_title")
        )
        songs_df = normalize_and_filter_songs(
            collected_df.select("row_id", *SONG_COLUMNS)
        ).withColumn("taken_text", text_digest("lyrics"))
        unseen_df = keep_first(songs_df, ["taken_text"], ["row_id"]).join(
            seen_digests_df, "taken_text", "left_anti"
        )
        with cached(unseen_df) as unique_texts_df:
            same_title = F.col("track_name").eqNullSafe(F.col("taken_title"))
            new_df = dedup_title(unique_texts_df.drop("taken_text")).join(
                seen_titles_df, same_title, "left_anti"
            )
            new_df = new_df.withColumns(
                {"source": F.lit("new"), "lyrics": plain_lyrics("lyrics")}
            )
            self._table.add(
                new_df.unionByName(
                    unique_texts_df.select("taken_text"), allowMissingColumns=True
                ),
                batch,
            )

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return self._table.batches()

    def songs(self) -> DataFrame:
        """Return the stored songs with their ``source`` and ``row_id``."""
        return (
            self._table.read()
            .filter(F.isnotnull("source"))
            .select("source", "row_id", *SONG_COLUMNS)
        )


class UpsertedCorpus:
    """A corpus keyed by artist and title that keeps the latest collected version, or else the first base song.

    Merges are idempotent and order-independent. Songs are bucketed by key, so a merge rewrites only the affected
    buckets and reads need no shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._songs = BucketedTable(
            spark, f"{folder}/songs", SONG_KEY, _get_latest_versions, buckets
        )
        self._rejects = StoredTable(spark, f"{folder}/rejects")

    def start(self, base_df: DataFrame) -> None:
        """Store the base songs without cleaning, rejecting those with no artist or title."""
        undated_df = base_df.withColumn(
            "collected_at", F.lit(None).cast("timestamp_ntz")
        )
        self._store(
            self._quarantine(
                undated_df, first_null_reason(_REQUIRED_COLUMN_REASONS), _BASE_BATCH
            ),
            _BASE_BATCH,
        )

    def merge(self, collected_df: DataFrame, batch: str) -> None:
        """Clean and upsert collected songs, rejecting those missing an artist, title, lyrics or valid date."""
        reason = first_null_reason(
            {**_REQUIRED_COLUMN_REASONS, "lyrics": "no_lyrics", "year": "bad_date"}
        )
        valid_df = self._quarantine(
            collected_df.withColumn("year", release_year(F.col("release_date"))),
            reason,
            batch,
        )
        cleaned_columns = {
            "release_date": F.col("year"),
            "lyrics": plain_lyrics(extract_lyrics_body("lyrics")),
        }
        self._store(valid_df.withColumns(cleaned_columns), batch)

    def songs(self) -> DataFrame:
        """Return the stored songs with their ``action`` relative to the base: ``kept``, ``updated`` or ``inserted``."""
        action = (
            F.when(F.isnull("collected_at"), "kept")
            .when(F.col("in_base"), "updated")
            .otherwise("inserted")
        )
        return self._songs.read().select(
            *SONG_KEY,
            action.alias("action"),
            "row_id",
            "release_date",
            "genre",
            "lyrics",
        )

    def rejects(self) -> DataFrame:
        """Return the rejected rows with their ``batch`` and ``reason``."""
        return self._rejects.read()

    def _quarantine(self, songs_df: DataFrame, reason: Column, batch: str) -> DataFrame:
        """Write the raw values of rows with a rejection reason to the rejects table and return the valid rows."""
        valid_df, rejected_df = split_rejects(songs_df.withColumn("reason", reason))
        string_columns = (F.col(name).cast("string") for name in SONG_COLUMNS)
        self._rejects.add(
            rejected_df.select(
                F.lit(batch).alias("batch"), "row_id", *string_columns, "reason"
            ),
            batch,
        )
        return valid_df

    def _store(self, songs_df: DataFrame, batch: str) -> None:
        versions_df = songs_df.select(
            "row_id",
            *SONG_COLUMNS,
            "collected_at",
            F.isnull("collected_at").alias("in_base"),
        )
        self._songs.add(with_song_key(versions_df), batch)


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    # Base songs have no timestamp, so any collected version supersedes them; among base songs, keep the lowest id.
    tiebreaker = F.when(F.isnull("collected_at"), F.bitwise_not("row_id")).otherwise(
        F.col("row_id")
    )
    return keep_last(
        versions_df,
        SONG_KEY,
        ["collected_at", tiebreaker],
        F.bool_or("in_base").alias("in_base"),
    )
