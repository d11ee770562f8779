"""Tests for the genre model's integration with MLlib pipelines, tuning and persistence."""

import json
import subprocess
import sys
from pathlib import Path

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Word2Vec
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel

import versemill
from tests.toy_corpus import make_toy_songs, verse
from versemill import stages
from versemill.functions.genres import Genres
from versemill.ml import GenreClassifier

TRANSFORM_TITLE_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
song = spark.sql("SELECT 'The Running, and Falling!' AS title, 'rock' AS genre")
print(PipelineModel.load(sys.argv[2]).transform(song).selectExpr("to_json(struct(label, stems))").first()[0])
"""


def test_cross_validated_pipeline_round_trips_and_scores_unlabelled_text(
    spark, tmp_path
):
    classifier = GenreClassifier(maxIter=8)
    validator = CrossValidator(
        estimator=Pipeline(stages=[classifier]),
        estimatorParamMaps=[{classifier.vectorSize: 12}],
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=2,
        seed=1,
    )
    validator.fit(make_toy_songs(spark).drop("row_id")).save(str(tmp_path / "model"))

    loaded = CrossValidatorModel.load(str(tmp_path / "model"))
    scored_row = loaded.transform(
        spark.createDataFrame([(verse("rain"),)], "lyrics string")
    ).first()
    assert loaded.avgMetrics[0] > 0.9 and loaded.bestModel.stages[0].model.statistics[
        :3
    ] == (12, 0.01, 8)
    assert (
        scored_row.lyrics,
        scored_row.prediction,
        scored_row.probability.argmax(),
    ) == (verse("rain"), 2.0, 2)


def test_each_stage_preserves_params_across_save_and_load(spark, tmp_path):
    song = spark.sql(
        "SELECT 'Pop, pops!' AS text, 'rock' AS style, array('the', 'pops', 'la', 'pops') AS words"
    )
    cases = [
        (
            stages.EncodeGenre(
                inputCol="style", outputCol="out", genres=["unknown", "rock"]
            ),
            1,
        ),
        (stages.CleanseText(inputCol="text", outputCol="out"), "Pop pops"),
        (stages.Tokenize(inputCol="text", outputCol="out"), ["pop,", "pops!"]),
        (
            stages.DropStopWords(inputCol="words", outputCol="out", stopWords=["LA"]),
            ["the", "pops", "pops"],
        ),
        (
            stages.DropStopWords(inputCol="words", outputCol="out"),
            ["pops", "la", "pops"],
        ),
        (
            stages.StemTokens(inputCol="words", outputCol="out"),
            ["the", "pop", "la", "pop"],
        ),
    ]
    for stage, expected in cases:
        stage.save(str(tmp_path / stage.uid))
        assert (
            type(stage).load(str(tmp_path / stage.uid)).transform(song).first().out
            == expected
        )


def test_saved_stages_load_in_new_process_without_reconfiguration(spark, tmp_path):
    stages.text_pipeline("title", ["and"], Genres(("unknown", "rock"))).save(
        str(tmp_path / "stages")
    )
    command = [
        sys.executable,
        "-c",
        TRANSFORM_TITLE_SCRIPT,
        Path(versemill.__file__).parent.parent,
        tmp_path / "stages",
    ]
    output = subprocess.run(
        command, cwd=tmp_path, capture_output=True, check=True, timeout=300
    ).stdout
    assert json.loads(output) == {"label": 1, "stems": ["the", "run", "fall"]}


def test_text_stages_compose_with_mllib_word2vec_and_classifier(spark, tmp_path):
    word2vec = Word2Vec(
        inputCol="stems", outputCol="features", vectorSize=8, maxIter=3, seed=1
    )
    pipeline = Pipeline(
        stages=[
            stages.text_pipeline("lyrics", ["the"]),
            word2vec,
            DecisionTreeClassifier(maxDepth=3),
        ]
    )
    pipeline.fit(make_toy_songs(spark).dropna()).save(str(tmp_path / "model"))
    lyrics_df = spark.createDataFrame([(verse("rain"),)], "lyrics string")
    assert (
        PipelineModel.load(str(tmp_path / "model"))
        .transform(lyrics_df)
        .first()
        .prediction
        == 2
    )


def test_classifier_accepts_custom_genres_and_stop_words(spark):
    fitted = GenreClassifier(
        vectorSize=4, maxIter=1, genres=["polka", "unknown"], stopWords=["la1"]
    ).fit(make_toy_songs(spark))
    assert fitted.model.genres.names == ("polka", "unknown")
    assert fitted.model.vectors.rows.filter("word = 'la1'").isEmpty()
