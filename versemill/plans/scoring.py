"""Scoring queries that use the saved model in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versemill.jobs import answers
from versemill.jobs.training import evaluate_model
from versemill.operators import scoring
from versemill.operators.explanations import explain
from versemill.runtime import new_work_folder
from versemill.sources.models import load_model
from versemill.sources.tables import read_table, read_texts, table_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid requests separately, and return each request's status and delivery count."""
    requests_path = table_path(data_dir, "genre_requests")
    accepted, rejected = answers.screen_requests(
        spark, requests_path, new_work_folder(spark, "requests")
    )
    all_requests = accepted.unionByName(rejected, allowMissingColumns=True)
    return all_requests.select(
        "request_id", "status", F.col("reason").alias("error"), "deliveries"
    )


def predict_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the predicted genre and per-genre probabilities for each request."""
    requests_path = table_path(data_dir, "genre_requests")
    return answers.answer_requests(
        spark,
        requests_path,
        load_model(spark, data_dir),
        new_work_folder(spark, "answers"),
    )


def prediction_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each request's JSON response, and return the body with the fields a client would parse from it."""
    path = table_path(data_dir, "genre_requests")
    responses = answers.write_responses(
        spark, path, load_model(spark, data_dir), new_work_folder(spark, "responses")
    )
    parsed = responses.withColumn(
        "response", F.from_json("body", scoring.RESPONSE_SCHEMA)
    )
    top_probability = F.try_element_at(
        "response.probabilities", "response.predicted_genre"
    ).alias("top_probability")
    return parsed.select(
        "request_id",
        "body",
        "response.error",
        "response.predicted_genre",
        top_probability,
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each in-vocabulary stem's contribution to the margin between a scored request's top two genres."""
    requests = (
        read_texts(spark, data_dir, "genre_requests", "request_id")
        .select("request_id", "lyrics")
        .distinct()
    )
    return explain(requests, load_model(spark, data_dir))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's accuracy on the full base corpus."""
    return evaluate_model(spark, table_path(data_dir, "base_songs"), model=data_dir)


def label_unknown_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a genre for each base song whose genre is missing or unrecognized."""
    return scoring.label_unknown_songs(
        read_table(spark, data_dir, "base_songs"), load_model(spark, data_dir)
    )


def worst_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-confidence misclassifications per genre in the base corpus."""
    return scoring.top_misclassifications(
        read_texts(spark, data_dir, "base_songs"), load_model(spark, data_dir)
    )


def artist_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top two genres by mean predicted probability across their songs."""
    return scoring.artist_genre_profile(
        read_texts(spark, data_dir, "base_songs"), load_model(spark, data_dir)
    )
