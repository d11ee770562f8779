"""MLlib transformers for label encoding and text preprocessing, each saved and loaded with its own params.

They can be used individually, chained by ``text_pipeline``, or added to a ``Pipeline`` before any embedding and
classifier stages. All rows and columns are preserved: null text yields null, and a null genre is encoded as
``unknown``.
"""

from abc import abstractmethod
from collections.abc import Collection

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.functions import tokens
from versemill.functions.genres import DEFAULT_GENRES, Genres
from versemill.operators.model import english_stop_words


class HasGenres(Params):
    """Mixin for param ``genres``: class names in label order."""

    genres = Param(
        Params._dummy(),
        "genres",
        "class names by label, with 'unknown'",
        TypeConverters.toListString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(genres=list(DEFAULT_GENRES))

    def getGenres(self) -> Genres:
        return Genres(tuple(self.getOrDefault(self.genres)))


class HasStopWords(Params):
    """Mixin for param ``stopWords``: tokens to remove. Defaults to Spark's English stop words."""

    stopWords = Param(
        Params._dummy(),
        "stopWords",
        "tokens to drop, in any case",
        TypeConverters.toListString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(stopWords=sorted(english_stop_words()))

    def getStopWords(self) -> frozenset[str]:
        return frozenset(word.lower() for word in self.getOrDefault(self.stopWords))


class ColumnStage(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base transformer that computes ``outputCol`` from ``inputCol``. Params are passed as keyword arguments."""

    default_columns: tuple[str, str]

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            inputCol=self.default_columns[0], outputCol=self.default_columns[1]
        )
        self._set(**params)

    @abstractmethod
    def compute(self, column: Column) -> Column:
        """Build the output expression from the input column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), self.compute(F.col(self.getInputCol()))
        )


class EncodeGenre(ColumnStage, HasGenres):
    """Encode genres as labels by exact match. Unlabelled datasets without the input column pass through unchanged."""

    default_columns = "genre", "label"

    def compute(self, column: Column) -> Column:
        return self.getGenres().encode(column)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            super()._transform(dataset)
            if self.getInputCol() in dataset.columns
            else dataset
        )


class CleanseText(ColumnStage):
    """Remove punctuation and collapse repeated whitespace."""

    default_columns = "lyrics", "cleaned_text"

    def compute(self, column: Column) -> Column:
        return tokens.cleanse_text(column)


class Tokenize(ColumnStage):
    """Split text into lowercase tokens."""

    default_columns = "cleaned_text", "tokens"

    def compute(self, column: Column) -> Column:
        return tokens.tokenize(column)


class DropStopWords(ColumnStage, HasStopWords):
    """Remove stop words, preserving token order and duplicates."""

    default_columns = "tokens", "kept_tokens"

    def compute(self, column: Column) -> Column:
        return tokens.remove_stop_words(column, self.getStopWords())


class StemTokens(ColumnStage):
    """Apply Porter2 stemming to each token."""

    default_columns = "kept_tokens", "stems"

    def compute(self, column: Column) -> Column:
        return tokens.stem_tokens(column)


def text_pipeline(
    text_column: str, stop_words: Collection[str], genres: Genres = Genres()
) -> PipelineModel:
    """Chain all five stages to add ``label``, ``cleaned_text``, ``tokens``, ``kept_tokens`` and ``stems``."""
    return PipelineModel(
        [
            EncodeGenre(genres=list(genres.names)),
            CleanseText(inputCol=text_column),
            Tokenize(),
            DropStopWords(stopWords=sorted(stop_words)),
            StemTokens(),
        ]
    )
