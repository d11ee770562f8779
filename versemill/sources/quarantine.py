"""Write accepted and rejected records to separate partitions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.sources.files import safe_overwrite_writer


class ValidationResult(NamedTuple):
    """The stored accepted and rejected records of a validated table. Only ``rejected`` has a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def write_outcomes(validated_df: DataFrame, folder: str) -> ValidationResult:
    """Overwrite ``folder`` with the partitions ``outcome=accepted`` and ``outcome=rejected``.

    A row is rejected if its ``reason`` is not null. Both partitions are written in a single pass, so the input is
    parsed once and the two outputs stay in sync.
    """
    tagged_df = validated_df.withColumn(
        "outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    )
    safe_overwrite_writer(tagged_df, folder).parquet(folder, partitionBy="outcome")
    stored_df = validated_df.sparkSession.read.schema(tagged_df.schema).parquet(folder)
    return ValidationResult(
        accepted=stored_df.filter(F.col("outcome") == "accepted").drop(
            "outcome", "reason"
        ),
        rejected=stored_df.filter(F.col("outcome") == "rejected").drop("outcome"),
    )
