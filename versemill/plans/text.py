"""Queries that preprocess text for the model and report on its vocabulary."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versemill.functions import tokens
from versemill.functions.genres import UNKNOWN, Genres
from versemill.operators import vocabulary
from versemill.operators.rejects import drop_nulls
from versemill.runtime import new_work_folder
from versemill.sources.models import read_preprocessing_config
from versemill.sources.tables import (
    read_genres,
    read_stop_words,
    read_table,
    read_texts,
)
from versemill.stages import text_pipeline


def cleanse_and_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from each song's lyrics and split them into lowercase tokens."""
    songs = drop_nulls(_songs(spark, data_dir), "lyrics")
    cleansed = songs.select(
        "row_id", tokens.cleanse_text("lyrics").alias("cleaned_lyrics")
    )
    return cleansed.withColumn("tokens", tokens.tokenize("cleaned_lyrics"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each song's tokens and count how many were removed."""
    filtered_tokens = tokens.remove_stop_words(
        "tokens", read_stop_words(spark, data_dir)
    )
    songs = cleanse_and_tokenize(spark, data_dir).withColumn(
        "kept_tokens", filtered_tokens
    )
    return songs.select(
        "row_id",
        "kept_tokens",
        (F.size("tokens") - F.size("kept_tokens")).alias("removed"),
    )


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table containing each song's label and stems."""
    return (
        read_preprocessing_config(spark, data_dir)
        .examples(_songs(spark, data_dir))
        .select("row_id", "label", "stems")
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's encoded class label and the corresponding genre."""
    genres = read_genres(spark, data_dir)
    genre = F.col("genre")
    songs = read_table(spark, data_dir, "base_songs")
    return songs.select(
        "row_id",
        genres.encode(genre).alias("label"),
        genres.listed(genre).alias("class_genre"),
    )


def reload_text_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save separate text pipelines for lyrics and titles, then reload them and transform the songs with each."""
    songs = _songs(spark, data_dir)
    work_dir = new_work_folder(spark, "stages")

    def run_pipeline(
        name: str, input_col: str, stop_words: frozenset[str], genres: Genres
    ) -> DataFrame:
        text_pipeline(input_col, stop_words, genres).save(f"{work_dir}/{name}")
        transformed = PipelineModel.load(f"{work_dir}/{name}").transform(
            drop_nulls(songs, input_col)
        )
        output_cols = "label", "cleaned_text", "tokens", "kept_tokens", "stems"
        return transformed.select(F.lit(name).alias("setup"), "row_id", *output_cols)

    lyrics = run_pipeline(
        "lyrics",
        "lyrics",
        read_stop_words(spark, data_dir),
        read_genres(spark, data_dir),
    )
    return lyrics.unionByName(
        run_pipeline(
            "title", "track_name", frozenset({"the"}), Genres(("rock", "pop", UNKNOWN))
        )
    )


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training vocabulary counts, to help size the model and choose a minimum count."""
    return vocabulary.vocabulary_counts(
        _songs(spark, data_dir), read_stop_words(spark, data_dir)
    )


def top_stems_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent stems per genre and how characteristic each is of that genre."""
    return vocabulary.top_stems_by_genre(
        _songs(spark, data_dir), read_preprocessing_config(spark, data_dir)
    )


def approx_frequent_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stems with a frequency of at least 0.2% within a genre, without counting the full vocabulary."""
    return vocabulary.frequent_stems(
        _songs(spark, data_dir), read_preprocessing_config(spark, data_dir)
    )


def approx_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of artists, titles, lyrics and stems per genre."""
    return vocabulary.distinct_estimates(
        _songs(spark, data_dir), read_preprocessing_config(spark, data_dir)
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's daily vocabulary coverage of request text; a drop signals the need to retrain."""
    requests = read_texts(spark, data_dir, "genre_requests", "request_id")
    word_vectors = read_table(spark, data_dir, "model_vectors")
    return vocabulary.vocabulary_coverage(
        requests, read_stop_words(spark, data_dir), word_vectors
    )


def _songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "base_songs")
