"""Data profiling reports for a corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.functions.cleaning import name_key
from versemill.functions.genres import Genres
from versemill.functions.tokens import word_count
from versemill.operators.corpus import text_digest
from versemill.operators.lyrics import NAMES, SONG_KEY, with_song_key
from versemill.operators.rejects import drop_nulls

ALL = "all"
LENGTH_PERCENTILES = (1, 25, 50, 75, 90, 99)


def corpus_profile(songs: DataFrame, genres: Genres) -> DataFrame:
    """Summarize class balance and text length by genre and decade, with per-genre and overall totals."""
    year = F.col("release_date")
    projected = songs.select(
        genres.listed(F.col("genre")).alias("genre"),
        F.coalesce(
            (year - F.pmod(year, F.lit(10))).cast("string"), F.lit("none")
        ).alias("decade"),
        "artist_name",
        text_digest("lyrics").alias("text"),
        F.length("lyrics").alias("chars"),
    )
    stats = projected.rollup("genre", "decade").agg(
        F.count("*").alias("songs"),
        F.count_distinct("artist_name").alias("artists"),
        F.count_distinct("text").alias("texts"),
        F.count_if(F.isnull("chars")).alias("without_lyrics"),
        F.avg("chars").alias("mean_chars"),
    )
    share = F.col("songs") / songs.agg(F.count("*")).scalar()
    return stats.fillna(ALL, ["genre", "decade"]).withColumn("share", share)


def length_quantiles(
    songs: DataFrame, genres: Genres, percentiles: Sequence[int] = LENGTH_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of words per song, by genre and overall, with a rank error of at most 0.01%."""
    lengths = drop_nulls(songs, "lyrics").select(
        genres.listed(F.col("genre")).alias("genre"),
        word_count("lyrics").alias("words"),
    )
    quantiles = F.percentile_approx(
        "words", [pct / 100 for pct in percentiles], accuracy=10_000
    )
    stats = lengths.rollup("genre").agg(
        F.count("*").alias("songs"), quantiles.alias("words")
    )
    percentile_rows = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "words")
    )
    return (
        stats.fillna(ALL, ["genre"])
        .select("genre", "songs", percentile_rows)
        .select("genre", "pct", "songs", "words")
    )


def title_collisions(collected: DataFrame) -> DataFrame:
    """Find titles shared by multiple artists and count the other artists' songs that deduplication would drop."""
    songs = drop_nulls(collected, *NAMES).select("row_id", *NAMES).distinct()
    per_artist = songs.groupBy("track_name", name_key("artist_name")).agg(
        F.count("*").alias("songs"),
        F.min(F.struct("row_id", "artist_name")).alias("first"),
    )
    per_title = per_artist.groupBy("track_name").agg(
        F.sum("songs").alias("songs"),
        F.count("*").alias("artists"),
        F.min("first")["row_id"].alias("kept_row_id"),
        F.min("first")["artist_name"].alias("kept_artist"),
        (F.sum("songs") - F.min_by("songs", "first.row_id")).alias("lost_songs"),
    )
    return per_title.filter(F.col("artists") > 1)


def source_overlap(base: DataFrame, collected: DataFrame, genres: Genres) -> DataFrame:
    """Return songs present in both sources, with each source's row count and first label, and a label mismatch flag."""

    def select_keys_and_label(songs: DataFrame) -> DataFrame:
        keyed = with_song_key(drop_nulls(songs, *NAMES))
        return keyed.select(
            *SONG_KEY, "row_id", genres.encode(F.col("genre")).alias("label")
        )

    def aggregate_by_song(df: DataFrame, prefix: str) -> DataFrame:
        first_label = F.min_by("label", "row_id").alias(f"{prefix}_label")
        return df.groupBy(*SONG_KEY).agg(
            F.count("*").alias(f"{prefix}_rows"), first_label
        )

    overlap = aggregate_by_song(select_keys_and_label(base), "base").join(
        aggregate_by_song(select_keys_and_label(collected).distinct(), "new"), SONG_KEY
    )
    labels_differ = (F.col("base_label") != F.col("new_label")).alias("labels_differ")
    return overlap.select(
        *SONG_KEY, "base_rows", "new_rows", "base_label", "new_label", labels_differ
    )
