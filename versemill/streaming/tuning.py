"""Streaming job that monitors accuracy during a long hyperparameter tuning run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versemill.operators.metrics import accuracy
from versemill.streaming.base import StreamingJob, sum_by

_KEYS = ("grid_index", "score_day")


class RunningAccuracyJob(StreamingJob):
    """Tracks scored and correct row counts and cumulative accuracy per parameter combination and UTC day."""

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "grid_index",
            F.to_date("scored_at").alias("score_day"),
            "label",
            "prediction",
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.add(accuracy(batch_df, _KEYS).drop("accuracy"), batch_id)

    def combine(self, counts_df: DataFrame) -> DataFrame:
        return sum_by(counts_df, *_KEYS)

    def result(self) -> DataFrame:
        cumulative_window = Window.partitionBy("grid_index").orderBy("score_day")
        running_accuracy = F.sum("correct").over(cumulative_window) / F.sum(
            "scored"
        ).over(cumulative_window)
        return self.table.read().withColumn("running_accuracy", running_accuracy)
