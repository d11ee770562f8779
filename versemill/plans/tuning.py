"""Queries over the cross-validation predictions of a hyperparameter tuning run."""

from pyspark.sql import DataFrame, SparkSession

from versemill.operators import metrics, scoring
from versemill.sources.tables import read_genres, read_table


def fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per grid point and fold."""
    return metrics.accuracy(_log(spark, data_dir), ["grid_index", "fold"])


def best_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid point with the highest mean fold accuracy."""
    return metrics.rank_settings(fold_accuracy(spark, data_dir)).limit(1)


def compare_grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of grid points on the texts that both scored."""
    return metrics.compare_settings(_log(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre confusion matrix for each grid point."""
    return metrics.confusion_matrix(_log(spark, data_dir), read_genres(spark, data_dir))


def genre_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per genre, since overall accuracy hides performance on rare genres."""
    return metrics.precision_recall(_log(spark, data_dir), read_genres(spark, data_dir))


def genre_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC for each genre."""
    return metrics.roc_auc(_log(spark, data_dir), read_genres(spark, data_dir))


def confidence_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and accuracy at each confidence threshold."""
    return metrics.confidence_thresholds(_log(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing the confidence shown to users with observed accuracy."""
    return metrics.calibration(_log(spark, data_dir))


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each prediction into a genre name, per-genre probabilities and a confidence for display."""
    decoded_df = scoring.decode_predictions(
        _log(spark, data_dir), read_genres(spark, data_dir)
    )
    return decoded_df.select(
        "score_id", "predicted_genre", "probabilities", "confidence", "confidence_text"
    )


def probability_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's per-genre probabilities as percentages for charting."""
    probabilities_df = _log(spark, data_dir).select("score_id", "probability")
    return scoring.probability_distribution(
        probabilities_df, read_genres(spark, data_dir)
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_scores")
