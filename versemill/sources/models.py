"""Save and load genre models.

A model is a folder with the tables ``model_vectors``, ``stop_words`` and ``model_weights`` (or an MLlib
``classifier`` in place of the weights), and a ``model.json`` with its labels, hyperparameters and fold scores.
Each save commits a new version folder, so an interrupted save leaves existing versions intact.
"""

import json
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versemill.functions.genres import Genres
from versemill.operators.classifiers import LinearClassifier, MLlibClassifier
from versemill.operators.embedding import WordVectors
from versemill.operators.model import (
    FoldScore,
    GenreModel,
    PreprocessingConfig,
    TuningResult,
)
from versemill.runtime import run_concurrently
from versemill.sources import files
from versemill.sources.stored import CommitLog
from versemill.sources.tables import (
    SCHEMAS,
    read_lookup_table,
    read_genres,
    read_stop_words,
    read_table,
    table_path,
)

_METADATA_FILE = "model.json"


def save_model(model: GenreModel, location: str, name: str = "model") -> str:
    """Save the model as a new version at ``location`` and return that version's folder."""
    spark = model.vectors.rows.sparkSession
    with CommitLog(spark, location).writing(name) as folder:
        write_steps = [
            partial(save_vectors, model.vectors.rows, folder),
            partial(
                _write_lookup_table,
                spark,
                folder,
                "stop_words",
                word=sorted(model.preparation.stop_words),
            ),
            partial(_write_classifier, spark, model, folder),
        ]
        run_concurrently(spark, write_steps)
        files.create(
            spark,
            f"{folder}/{_METADATA_FILE}",
            json.dumps(_build_metadata(model), indent=2).encode(),
        )
    return folder


def has_model(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` has a complete model; False for a missing, empty or partially written folder."""
    return _find_complete_model_folder(spark, location) is not None


def load_model(spark: SparkSession, location: GenreModel | str) -> GenreModel:
    """Load the latest model version at ``location``. An already loaded model is returned unchanged.

    ``location`` may also be a specific version's folder, or contain just the three tables of a model trained elsewhere.
    """
    if isinstance(location, GenreModel):
        return location
    folder = _find_complete_model_folder(spark, location)
    if folder is None:
        raise FileNotFoundError(f"{location} holds no complete model")
    metadata = _read_metadata(spark, folder)
    if "classifier_labels" in metadata:
        labels = tuple(metadata["classifier_labels"])
        classifier = MLlibClassifier(PipelineModel.load(f"{folder}/classifier"), labels)
        vectors = load_vectors(spark, folder)
        genres = metadata["genres"]
    else:
        weights = sorted(
            read_lookup_table(spark, folder, "model_weights"), key=lambda row: row.label
        )
        coefficients = np.array([row.coefficients for row in weights])
        classifier = LinearClassifier(
            np.array([row.intercept for row in weights]), coefficients
        )
        vectors = WordVectors(
            read_table(spark, folder, "model_vectors"), coefficients.shape[1]
        )
        genres = metadata.get("genres") or Genres.from_rows(weights).names
    preprocessing_config = PreprocessingConfig(
        read_stop_words(spark, folder), Genres(tuple(genres))
    )
    return GenreModel(preprocessing_config, vectors, classifier, _read_tuning(metadata))


def read_preprocessing_config(spark: SparkSession, folder: str) -> PreprocessingConfig:
    """Build the preprocessing config from the ``stop_words`` and ``genre_labels`` tables in ``folder``."""
    return PreprocessingConfig(
        read_stop_words(spark, folder), read_genres(spark, folder)
    )


def save_vectors(vectors: DataFrame, folder: str) -> DataFrame:
    """Write (``word``, ``vector``) rows to the table used by ``load_vectors`` and read them back."""
    location = table_path(folder, "model_vectors")
    vectors.write.option("parquet.enable.dictionary", False).parquet(location)
    return vectors.sparkSession.read.schema(vectors.schema).parquet(location)


def load_vectors(spark: SparkSession, folder: str) -> WordVectors:
    """Load word vectors from the ``model_vectors`` table in ``folder``."""
    vectors_df = read_table(spark, folder, "model_vectors")
    size_row = vectors_df.select(F.size("vector")).first()
    if size_row is None:
        raise ValueError(f"{table_path(folder, 'model_vectors')} holds no vectors")
    return WordVectors(vectors_df, size_row[0])


def _find_complete_model_folder(spark: SparkSession, location: str) -> str | None:
    """Return the latest committed version's folder, falling back to ``location`` if it contains a complete model."""
    if latest_commit := CommitLog(spark, location).latest():
        return latest_commit.folder

    def has_table(name: str) -> bool:
        path = table_path(location, name)
        is_incomplete = not files.exists(spark, path) or files.exists(
            spark, f"{path}/_temporary"
        )
        return not is_incomplete and bool(
            read_table(spark, location, name).inputFiles()
        )

    has_mllib_classifier = all(
        files.exists(spark, f"{location}/{name}")
        for name in ("classifier", _METADATA_FILE)
    )
    has_classifier = has_mllib_classifier or has_table("model_weights")
    return (
        location
        if has_classifier and has_table("model_vectors") and has_table("stop_words")
        else None
    )


def _write_classifier(spark: SparkSession, model: GenreModel, folder: str) -> None:
    if isinstance(model.classifier, MLlibClassifier):
        model.classifier.model.save(f"{folder}/classifier")
        return
    num_classes = len(model.classifier.intercepts)
    _write_lookup_table(
        spark,
        folder,
        "model_weights",
        genre=list(model.genres.names[:num_classes]),
        label=list(range(num_classes)),
        intercept=model.classifier.intercepts.tolist(),
        coefficients=model.classifier.coefficients.tolist(),
    )


def _write_lookup_table(
    spark: SparkSession, folder: str, name: str, **columns: list
) -> None:
    spark.createDataFrame(pa.table(columns), SCHEMAS[name]).coalesce(1).write.parquet(
        table_path(folder, name)
    )


def _build_metadata(model: GenreModel) -> dict:
    metadata = {"genres": model.genres.names}
    if isinstance(model.classifier, MLlibClassifier):
        metadata["classifier_labels"] = model.classifier.labels
    if model.tuning:
        metadata["grid"] = model.tuning.grid
        metadata["fold_scores"] = [score._asdict() for score in model.tuning.scores]
        metadata["chosen"] = model.tuning.chosen
    return metadata


def _read_metadata(spark: SparkSession, folder: str) -> dict:
    location = f"{folder}/{_METADATA_FILE}"
    return (
        json.loads(files.read_bytes(spark, location))
        if files.exists(spark, location)
        else {}
    )


def _read_tuning(metadata: dict) -> TuningResult | None:
    if "grid" not in metadata:
        return None
    scores = tuple(FoldScore(**score) for score in metadata["fold_scores"])
    return TuningResult(tuple(metadata["grid"]), scores, metadata["chosen"])
