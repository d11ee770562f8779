"""MLlib stages for the genre model, which can be used in and saved with a ``Pipeline`` or ``CrossValidator``.

To customize the columns, word vectors or classifier, chain the individual stages in ``versemill.stages`` instead.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasRegParam, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.jobs.training import labelled_songs
from versemill.operators.model import GenreModel, PreprocessingConfig, Hyperparameters
from versemill.operators.skipgram import SkipGram
from versemill.operators.training import fit_model
from versemill.runtime import materialize
from versemill.sources.models import load_model, save_model
from versemill.stages import HasGenres, HasStopWords


class GenreClassifier(
    Estimator,
    HasGenres,
    HasStopWords,
    HasMaxIter,
    HasRegParam,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Estimator that fits text preprocessing, word vectors and logistic regression on raw ``lyrics`` and ``genre``."""

    vectorSize = Param(
        Params._dummy(),
        "vectorSize",
        "dimensions of the word vectors",
        TypeConverters.toInt,
    )
    minCount = Param(
        Params._dummy(),
        "minCount",
        "occurrences that a stem needs to be kept",
        TypeConverters.toInt,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            vectorSize=SkipGram.size, minCount=SkipGram.min_count, seed=SkipGram.seed
        )
        self._setDefault(
            regParam=Hyperparameters.reg_param, maxIter=Hyperparameters.max_iter
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "GenreClassifierModel":
        vector_size = self.getOrDefault(self.vectorSize)
        min_count = self.getOrDefault(self.minCount)
        skip_gram = SkipGram(vector_size, min_count=min_count, seed=self.getSeed())
        hyperparameters = Hyperparameters(
            skip_gram, self.getRegParam(), self.getMaxIter()
        )
        preprocessing = PreprocessingConfig(self.getStopWords(), self.getGenres())
        examples = materialize(
            preprocessing.examples(labelled_songs(dataset.sparkSession, dataset))
        )
        return GenreClassifierModel(fit_model(examples, preprocessing, hyperparameters))


class GenreClassifierModel(Model, MLReadable, MLWritable):
    """Model that scores raw ``lyrics``, adding ``prediction``, ``probability`` and, if ``genre`` exists, ``label``."""

    def __init__(self, model: GenreModel):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if "genre" in dataset.columns:
            dataset = dataset.withColumn(
                "label", self.model.genres.encode(F.col("genre"))
            )
        scored = self.model.score(dataset.withColumn("_text", F.col("lyrics")), "_text")
        return scored.withColumns(
            {
                "prediction": F.col("prediction").cast("double"),
                "probability": array_to_vector(F.col("probability")),
            }
        )

    def write(self) -> DefaultParamsWriter:
        return _GenreModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _GenreModelReader()


class _GenreModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.instance.model, f"{path}/model")


class _GenreModelReader(MLReader):
    def load(self, path: str) -> GenreClassifierModel:
        uid = DefaultParamsReader.loadMetadata(path, self.sparkSession)["uid"]
        return GenreClassifierModel(
            load_model(self.sparkSession, f"{path}/model")
        )._resetUid(uid)
