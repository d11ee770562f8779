"""Corpus pipeline: filter toxicity, remove boilerplate lines and near-duplicates, decontaminate, then tokenize.

Each stage has the signature ``stage(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All stages treat null text
as empty, never truncate text, pass other columns through regardless of name, and return no rows for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versemill.llm import bpe, decontamination, line_dedup, simhash, toxicity
from versemill.llm.queries import load_default_vocabulary, read, token_digests
from versemill.runtime import materialize_as_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier chain on the labelled documents and drop the rows it classifies as toxic.

    Nothing is dropped if there are no labels. Duplicate rows and rows with a null ID are classified by text as usual.
    """
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_chain(docs, read(spark, sf_dir, "labels"))
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate frequent lines, keeping each only in the document with the largest ID, and update ``n_chars``.

    No rows are dropped, and rows with no lines removed are unchanged. Rows that share an ID count as one document.
    """
    deduped_df = line_dedup.dedup_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    has_dropped_lines = F.col("n_dropped") > 0

    def build_output_column(name: str) -> Column:
        if name == "text":
            return F.when(has_dropped_lines, F.col("kept_text")).otherwise(
                F.col("text")
            )
        original = F.col("rest")[name]
        return (
            F.when(has_dropped_lines, F.length("kept_text")).otherwise(original)
            if name == "n_chars"
            else original
        )

    return deduped_df.select(
        *(build_output_column(name).alias(name) for name in docs.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash group. Duplicate rows form a group, as do empty texts."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop each row whose text contains a benchmark item, whether its ID is null, duplicated or unique."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return only ``doc_id``, the token count, digests of the token IDs and decoded text, and ``token_ids`` per row."""
    return bpe.round_trip(docs, load_default_vocabulary()).select(
        "doc_id", *token_digests(), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir), name)
    return docs
