"""Predict genres for submitted texts and analyze model predictions on a labelled corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.functions.cleaning import name_key, text_status
from versemill.functions.genres import (
    UNKNOWN,
    Genres,
    confidence,
    percent,
    format_percentage,
)
from versemill.operators.model import GenreModel
from versemill.operators.ordering import top_per_group
from versemill.operators.rejects import drop_nulls

# User-facing error message for a request with no text.
NO_LYRICS_ERROR = "No lyrics provided"
RESPONSE_SCHEMA = (
    "error string, predicted_genre string, probabilities map<string, double>"
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add a ``deliveries`` count, a ``status`` and, unless it is ``ok``, a ``reason``."""
    deduplicated = requests.groupBy(*requests.columns).agg(
        F.count("*").alias("deliveries")
    )
    return deduplicated.withColumn("status", text_status(F.col("lyrics"))).withColumn(
        "reason", _error_message()
    )


def predict(texts: DataFrame, model: GenreModel) -> DataFrame:
    """Replace ``lyrics`` with ``status``, ``predicted_genre``, ``top_probability`` and ``probabilities``.

    Rows with empty or blank text are kept, with null predictions. No confidence threshold is applied.
    """
    scored = model.score(texts.withColumn("status", text_status(F.col("lyrics"))))
    prediction_cols = {
        "predicted_genre": model.genres.decode(F.col("prediction")),
        "top_probability": _top_probability(),
        "probabilities": model.genres.probability_map(F.col("probability")),
    }
    masked_cols = {
        name: F.when(F.col("status") == "ok", value)
        for name, value in prediction_cols.items()
    }
    return scored.withColumns(masked_cols).drop("prediction", "probability")


def response_body() -> Column:
    """Serialize a row of ``predict`` output as a single-line JSON response with either the prediction or an error."""
    response = F.struct(
        _error_message().alias("error"), "predicted_genre", "probabilities"
    )
    return F.to_json(response, {"ignoreNullFields": "true"})


def decode_predictions(scored: DataFrame, genres: Genres) -> DataFrame:
    """Add the genre name, per-genre probabilities and confidence decoded from numeric classifier output."""
    return (
        scored.withColumn("predicted_genre", genres.decode(F.col("prediction")))
        .withColumn("probabilities", genres.probability_map(F.col("probability")))
        .withColumn(
            "confidence", confidence(F.col("probabilities"), F.col("predicted_genre"))
        )
        .withColumn("confidence_text", format_percentage(F.col("confidence")))
    )


def probability_distribution(scored: DataFrame, genres: Genres) -> DataFrame:
    """Explode ``probability`` into one row per class for charting, with ``class_index``, ``genre`` and ``percent``."""
    entries = F.posexplode(F.slice("probability", 1, len(genres.names))).alias(
        "class_index", "_entry"
    )
    display_cols = {
        "genre": genres.decode(F.col("class_index")),
        "percent": percent(F.col("_entry")),
    }
    return (
        scored.select("*", entries)
        .withColumns(display_cols)
        .drop("probability", "_entry")
    )


def evaluate(songs: DataFrame, model: GenreModel) -> DataFrame:
    """Return one row of metrics: ``songs`` scored, ``skipped`` for null lyrics, ``correct`` and ``accuracy``."""
    label = model.genres.encode(F.col("genre")).alias("label")
    scored = model.score(
        songs.select(label, F.isnotnull("lyrics").alias("has_lyrics"), "lyrics")
    )
    counts = scored.agg(
        F.count_if("has_lyrics").alias("songs"),
        F.count_if(~F.col("has_lyrics")).alias("skipped"),
        F.count_if(F.col("has_lyrics") & (F.col("prediction") == F.col("label"))).alias(
            "correct"
        ),
    )
    return counts.withColumn("accuracy", F.try_divide("correct", "songs"))


def label_unknown_songs(songs: DataFrame, model: GenreModel) -> DataFrame:
    """Suggest the most probable known genre for each song whose genre is missing or unlisted."""
    genres = model.genres
    unlabelled = songs.filter(
        F.isnotnull("lyrics") & (genres.listed(F.col("genre")) == UNKNOWN)
    )
    scored = model.score(
        unlabelled.select("row_id", F.col("genre").alias("given_genre"), "lyrics")
    )
    known_classes = F.filter(
        _ranked_classes(F.col("probability")),
        lambda entry: entry["label"] != genres.unknown_label,
    )
    return scored.withColumn("best", known_classes[0]).select(
        "row_id",
        "given_genre",
        genres.decode(F.col("best.label")).alias("suggested_genre"),
        F.col("best.probability").alias("probability"),
        F.get("probability", genres.unknown_label).alias("unknown_probability"),
    )


def top_misclassifications(
    songs: DataFrame, model: GenreModel, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` highest-confidence misclassifications for each genre."""
    genre = model.genres.listed(F.col("genre")).alias("genre")
    scored = model.score(
        drop_nulls(songs, "lyrics").select(genre, "row_id", "lyrics")
    ).select(
        "genre",
        "row_id",
        model.genres.decode(F.col("prediction")).alias("predicted_genre"),
        _top_probability().alias("top_probability"),
    )
    misclassified = scored.filter(F.col("predicted_genre") != F.col("genre"))
    top_errors = top_per_group(
        misclassified,
        ["genre"],
        [F.round("top_probability", 6).desc(), "row_id"],
        top_n,
    )
    return top_errors.select(
        "genre", "place", "row_id", "predicted_genre", "top_probability"
    )


def artist_genre_profile(songs: DataFrame, model: GenreModel) -> DataFrame:
    """Return each artist's top two genres by mean probability across the artist's songs."""
    valid_songs = drop_nulls(songs, "artist_name", "lyrics")
    scored = model.score(
        valid_songs.select(name_key("artist_name").alias("artist_key"), "lyrics")
    )
    means = F.array(
        *(
            F.avg(F.get("probability", label))
            for label in range(len(model.genres.names))
        )
    )
    artists = scored.groupBy("artist_key").agg(
        F.count("*").alias("songs"), _ranked_classes(means).alias("ranked")
    )
    main = F.get("ranked", 0)
    second = F.get("ranked", 1)
    return artists.select(
        "artist_key",
        "songs",
        model.genres.decode(main["label"]).alias("main_genre"),
        main["probability"].alias("main_probability"),
        model.genres.decode(second["label"]).alias("second_genre"),
        second["probability"].alias("second_probability"),
    )


def _error_message() -> Column:
    return F.when(F.col("status") != "ok", NO_LYRICS_ERROR)


def _top_probability() -> Column:
    return F.get("probability", F.col("prediction"))


def _ranked_classes(probabilities: Column) -> Column:
    """Return ``(probability, label)`` structs sorted by descending probability, breaking ties by lower label."""

    def to_sort_key(probability: Column, label: Column) -> Column:
        return F.struct(
            probability.alias("probability"),
            (-label).alias("precedence"),
            label.alias("label"),
        )

    return F.sort_array(F.transform(probabilities, to_sort_key), asc=False)
