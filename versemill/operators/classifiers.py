"""Fit any MLlib classifier on song vectors and use it to score tokenized songs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versemill.functions import arrays
from versemill.functions.genres import argmax_label
from versemill.operators.embedding import WordVectors
from versemill.operators.logistic import fit_logistic, iteration_tasks
from versemill.runtime import ScopedWorkspace, apply_arrow_udf

# Takes songs, a word array column and passthrough columns; adds ``prediction`` and a per-label ``probability``.
Scorer = Callable[[DataFrame, Column, Sequence[str]], DataFrame]

MLLIB_CACHE_SETTING = "spark.versemill.maxMllibCacheBytes"
_DEFAULT_MLLIB_CACHE = 1 << 30
# A logistic regression that sets any other param is always fitted by MLlib.
_RIDGE_SETTINGS = {"regParam", "maxIter", "tol"}
# MLlib applies its tolerance to the improvement over 20 iterations, so scale it down for a per-iteration check.
_TOLERANCE_FACTOR = 0.01
_MISSING_LABEL_MARGIN = 50.0


@dataclass(frozen=True, eq=False)
class LinearClassifier:
    """Multinomial logistic regression with one intercept and one row of coefficients per zero-based label."""

    intercepts: np.ndarray
    coefficients: np.ndarray

    def scorer(self, vectors: WordVectors) -> Scorer:
        """Return a scorer that avoids computing song vectors.

        Averaging and weighting are both linear, so the coefficients are applied once per word vector. Each song then
        averages one value per class instead of one per dimension, which shrinks the lookup table accordingly.
        """
        class_scores = vectors.project(self.coefficients)
        intercepts = self.intercepts

        def softmax(mean_scores: np.ndarray) -> np.ndarray:
            logits = mean_scores + intercepts
            exp_logits = np.exp(logits - logits.max(1, keepdims=True))
            return exp_logits / exp_logits.sum(1, keepdims=True)

        def score(
            songs: DataFrame, words: Column, keep_cols: Sequence[str]
        ) -> DataFrame:
            scored = class_scores.embed(
                songs, words, keep_cols, softmax
            ).withColumnRenamed("features", "probability")
            return scored.select(
                *keep_cols,
                argmax_label(F.col("probability")).alias("prediction"),
                "probability"
            )

        return score


@dataclass(frozen=True)
class MLlibClassifier:
    """Wrapper for any other fitted MLlib classifier, where class index ``i`` maps to ``labels[i]``."""

    model: PipelineModel
    labels: tuple[int, ...]

    def scorer(self, vectors: WordVectors) -> Scorer:
        """Return a scorer that applies the model to song vectors. ``probability`` is null if the model outputs none."""

        def score(
            songs: DataFrame, words: Column, keep_cols: Sequence[str]
        ) -> DataFrame:
            scored = self.model.transform(
                with_ml_vectors(vectors.embed(songs, words, keep_cols))
            )
            prediction = F.lit(list(self.labels))[F.col("prediction").cast("int")]
            has_probability = "probability" in scored.columns
            probability = (
                self._by_label(F.col("probability"))
                if has_probability
                else F.lit(None).cast("array<double>")
            )
            return scored.select(
                *keep_cols,
                prediction.alias("prediction"),
                probability.alias("probability")
            )

        return score

    def _by_label(self, class_probs: Column) -> Column:
        label_probs = {
            label: vector_to_array(class_probs)[index]
            for index, label in enumerate(self.labels)
        }
        return F.array(
            *(
                label_probs.get(label, F.lit(0.0))
                for label in range(max(self.labels) + 1)
            )
        )


Classifier = LinearClassifier | MLlibClassifier


def with_ml_vectors(embeddings: DataFrame) -> DataFrame:
    """Convert ``features`` from an array to an MLlib vector."""
    return embeddings.withColumn("features", array_to_vector(F.col("features")))


def repartition_for_training(embeddings: DataFrame, num_rows: int) -> DataFrame:
    """Repartition ``num_rows`` rows evenly, because every training iteration waits for the largest partition."""
    return embeddings.repartition(iteration_tasks(embeddings, num_rows))


def prepare_estimator_inputs(
    examples: DataFrame,
    num_rows: int,
    num_features: int,
    estimators: Sequence[Estimator],
    workspace: ScopedWorkspace,
) -> list[DataFrame]:
    """Return a suitably partitioned DataFrame of packed examples per estimator, persisting copies in ``workspace``.

    Song vectors are much larger than the source songs, so all iterative MLlib estimators share one evenly partitioned
    copy. That copy is written only by its shuffle, which starts after the upstream shuffles have been cleaned up.
    """
    # Naive Bayes scans its input once and ``fit_logistic`` caches it in place, so repartitioning would only copy it.
    skip_shuffle = [
        isinstance(estimator, NaiveBayes)
        or _exceeds_mllib_cache(
            examples.sparkSession, estimator, num_rows * num_features
        )
        for estimator in estimators
    ]
    if any(skip_shuffle) and len(estimators) > 1:
        examples = workspace.materialize(examples)
    if all(skip_shuffle):
        return [examples] * len(estimators)
    with ScopedWorkspace() as staging:
        repartitioned = workspace.cache(
            repartition_for_training(
                examples if any(skip_shuffle) else staging.cache(examples), num_rows
            )
        )
    return [examples if skip else repartitioned for skip in skip_shuffle]


def fit_classifier(
    examples: DataFrame,
    label_counts: Mapping[int, int],
    num_features: int,
    estimator: Estimator,
) -> Classifier:
    """Fit an MLlib estimator with default column names on ``label`` and packed ``features`` of length ``num_features``.

    If the features as doubles exceed ``spark.versemill.maxMllibCacheBytes``, ridge logistic regression is solved by
    ``fit_logistic``, which converges to the same optimum with half the cache and far fewer passes.
    """

    def unpack(packed: pa.Array) -> pa.Array:
        return arrays.from_matrix(arrays.unpack_vectors(packed, num_features))

    labels = sorted(label_counts)
    num_rows = sum(label_counts.values())
    # Map labels to contiguous indices, because some estimators, such as naive Bayes, predict a class index.
    indexed = examples.withColumn(
        "label", F.array_position(F.lit(labels), F.col("label")) - 1
    )
    if _exceeds_mllib_cache(examples.sparkSession, estimator, num_rows * num_features):
        solver_params = (
            estimator.getRegParam(),
            estimator.getMaxIter(),
            estimator.getTol() * _TOLERANCE_FACTOR,
        )
        return _build_linear_classifier(
            *fit_logistic(indexed, num_rows, len(labels), *solver_params), labels
        )

    train_df = with_ml_vectors(
        indexed.withColumn(
            "features", apply_arrow_udf(unpack, "array<float>", "features")
        )
    )
    if not isinstance(estimator, LogisticRegression):
        return MLlibClassifier(PipelineModel([estimator.fit(train_df)]), tuple(labels))
    model = estimator.fit(train_df, {estimator.family: "multinomial"})
    # MLlib returns an infinite intercept when the corpus has only one class.
    intercepts = np.nan_to_num(model.interceptVector.toArray(), posinf=0)
    return _build_linear_classifier(
        intercepts, model.coefficientMatrix.toArray(), labels
    )


def _exceeds_mllib_cache(
    spark: SparkSession, estimator: Estimator, num_values: int
) -> bool:
    """Return whether this is a ridge logistic regression whose features, as doubles, exceed the MLlib cache limit."""
    is_logistic = isinstance(estimator, LogisticRegression)
    is_ridge = (
        is_logistic
        and {param.name for param in estimator.params if estimator.isSet(param)}
        <= _RIDGE_SETTINGS
    )
    return is_ridge and num_values * 8 > int(
        spark.conf.get(MLLIB_CACHE_SETTING, str(_DEFAULT_MLLIB_CACHE))
    )


def _build_linear_classifier(
    intercepts: np.ndarray, coefficients: np.ndarray, labels: list[int]
) -> LinearClassifier:
    """Build a classifier indexed by label. Unseen labels score far below the mean, so they are never predicted."""
    weights_by_class = np.column_stack([intercepts, coefficients])
    weights_by_label = np.tile(weights_by_class.mean(0), (max(labels) + 1, 1))
    weights_by_label[:, 0] -= _MISSING_LABEL_MARGIN
    weights_by_label[labels] = weights_by_class
    return LinearClassifier(
        weights_by_label[:, 0].copy(), weights_by_label[:, 1:].copy()
    )
