"""The genre model, which combines text preprocessing, word vectors and a classifier."""

from dataclasses import asdict, dataclass, field
from functools import cached_property
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.functions.genres import Genres
from versemill.functions.tokens import text_stems
from versemill.operators.classifiers import Classifier, Scorer
from versemill.operators.embedding import WordVectors
from versemill.operators.rejects import drop_nulls
from versemill.operators.skipgram import SkipGram

TRAINING_COLUMNS = ("row_id", "genre", "lyrics")


def english_stop_words() -> frozenset[str]:
    """Return Spark's default English stop words."""
    return frozenset(StopWordsRemover.loadDefaultStopWords("english"))


@dataclass(frozen=True)
class PreprocessingConfig:
    """Configuration for stemming lyrics and encoding genre labels. Saved with every model."""

    stop_words: frozenset[str] = field(default_factory=english_stop_words)
    genres: Genres = Genres()

    def stems(self, text_col: Column | str = "lyrics") -> Column:
        """Tokenize and stem a text column, removing stop words."""
        return text_stems(text_col, self.stop_words)

    def examples(self, songs: DataFrame) -> DataFrame:
        """Drop songs with null lyrics and replace ``genre`` and ``lyrics`` with ``label`` and ``stems``."""
        example_cols = {
            "label": self.genres.encode(F.col("genre")),
            "stems": self.stems(),
        }
        return (
            drop_nulls(songs, "lyrics")
            .withColumns(example_cols)
            .drop("genre", "lyrics")
        )


@dataclass(frozen=True)
class Hyperparameters:
    """One point in a tuning grid. An MLlib ``estimator`` overrides logistic regression and its two parameters."""

    vectors: SkipGram = SkipGram()
    reg_param: float = 0.01
    max_iter: int = 100
    estimator: Estimator | None = None

    def classifier(self) -> Estimator:
        """Return the estimator to fit. Defaults to L2-regularized logistic regression on standardized features."""
        return self.estimator or LogisticRegression(
            regParam=self.reg_param, maxIter=self.max_iter
        )

    def summary(self) -> dict:
        """Return the hyperparameters as a serializable dict to save with a model."""
        estimator = self.classifier()
        params = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        return {
            "vectors": asdict(self.vectors),
            "classifier": type(estimator).__name__,
            "params": {
                name: value
                for name, value in params.items()
                if isinstance(value, int | float)
            },
        }


class FoldScore(NamedTuple):
    """Metrics for one grid point on one held-out fold."""

    grid_index: int
    fold: int
    scored: int
    correct: int
    accuracy: float


@dataclass(frozen=True)
class TuningResult:
    """The ``Hyperparameters.summary`` of every grid point tried, their fold scores, and the selected index."""

    grid: tuple[dict, ...]
    scores: tuple[FoldScore, ...] = ()
    chosen: int = 0

    @property
    def cv_accuracy(self) -> float | None:
        """The mean fold accuracy of the selected grid point, or ``None`` if it was not cross-validated."""
        fold_accuracies = [
            score.accuracy for score in self.scores if score.grid_index == self.chosen
        ]
        return fmean(fold_accuracies) if fold_accuracies else None


class ModelStatistics(NamedTuple):
    """Summary of a model. A field is ``None`` if it does not apply to the classifier or was not recorded."""

    vector_size: int
    reg_param: float | None = None
    max_iter: int | None = None
    cv_accuracy: float | None = None


@dataclass(frozen=True)
class GenreModel:
    """A fitted model. Its word table is sized and, if small enough, broadcast on first use, then reused."""

    preparation: PreprocessingConfig
    vectors: WordVectors
    classifier: Classifier
    tuning: TuningResult | None = None

    @property
    def genres(self) -> Genres:
        """The model's mapping between genres and labels."""
        return self.preparation.genres

    @property
    def statistics(self) -> ModelStatistics:
        """The vector size, regularization parameter, iteration limit and mean fold accuracy."""
        if self.tuning is None:
            return ModelStatistics(self.vectors.size)
        params = self.tuning.grid[self.tuning.chosen]["params"]
        cv_accuracy = self.tuning.cv_accuracy
        return ModelStatistics(
            self.vectors.size,
            params.get("regParam"),
            params.get("maxIter"),
            cv_accuracy,
        )

    def score(self, texts: DataFrame, text_col: str = "lyrics") -> DataFrame:
        """Replace the raw text in ``text_col`` with ``prediction`` and ``probability``. No genre column is required."""
        return self._scorer(
            texts, self.preparation.stems(text_col), texts.drop(text_col).columns
        )

    def score_examples(self, examples: DataFrame) -> DataFrame:
        """Like ``score``, but for preprocessed songs that already have a ``stems`` column."""
        return self._scorer(examples, F.col("stems"), examples.drop("stems").columns)

    @cached_property
    def _scorer(self) -> Scorer:
        return self.classifier.scorer(self.vectors)
