"""Queries over delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from versemill.jobs.corpus import import_deliveries
from versemill.operators import deliveries
from versemill.operators.corpus import SONG_COLUMNS
from versemill.runtime import new_work_folder
from versemill.sources.tables import read_texts, table_path


def read_corpus_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid records from all CSV files into one typed table and return it, quarantining invalid records."""
    result = import_deliveries(
        spark,
        table_path(data_dir, "corpus_files"),
        new_work_folder(spark, "deliveries"),
    )
    return result.accepted.select("file_id", "record_no", *SONG_COLUMNS)


def validate_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV file can be merged, along with any validation errors."""
    return deliveries.validate_files(read_texts(spark, data_dir, "corpus_files"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and fill rate of each column found in any CSV file."""
    return deliveries.infer_schema(read_texts(spark, data_dir, "corpus_files"))
