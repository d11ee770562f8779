"""Predefined ``query(spark, data_dir)`` functions that run each operator over a full table with default settings.

The input tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``). Text outputs are reported as
digests, which is enough to audit a run or compare two runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versemill.llm import (
    bpe,
    decontamination,
    line_dedup,
    pii,
    quality,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)
from versemill.llm.pii_candidates import KINDS
from versemill.llm.pii_examples import generate_synthetic_annotations
from versemill.llm.warc_files import read_records
from versemill.runtime import new_work_folder, repartition_small_scan
from versemill.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token byte-level vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a digest of the remaining text."""
    cleaned = line_dedup.dedup_lines(_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicate substrings and a digest of the remaining text."""
    cleaned = substring_dedup.dedup_substrings(_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier chain on labelled documents and return each document's overall and per-category toxicity."""
    docs = _texts(spark, data_dir)
    chain = toxicity.fit_toxicity_chain(docs, read(spark, data_dir, "labels"))
    category_scores = [
        F.col("category_scores")[name].alias(f"{name}_score")
        for name in chain.categories[:-1]
    ]
    return toxicity.score_toxicity(repartition_small_scan(docs), chain).select(
        "doc_id", "is_toxic", "toxicity", *category_scores
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matched items with their positions."""
    marked = decontamination.mark_leaks(
        _texts(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "is_contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        "leaks",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        repartition_small_scan(_texts(spark, data_dir))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenized = bpe.round_trip(
        repartition_small_scan(_texts(spark, data_dir)), load_default_vocabulary()
    )
    return tokenized.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Build the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for tokenizer round-trip output."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts by kind and a digest of the ``certain`` spans, plus all spans serialized."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return F.array_join(formatted, ",")

    detections = pii.detect_pii(
        _texts(spark, data_dir),
        pii.fit_span_model(generate_synthetic_annotations(spark)),
    )
    certain_spans = F.filter("pii_spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, KINDS),
        digest,
        serialize_spans(F.col("pii_spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the documents are marked ``held_out`` and excluded from training.

    Rows with a null id cannot be labelled. They are still scored, with ``held_out`` set to null.
    """
    docs = _texts(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit_quality_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    return quality.score_quality(repartition_small_scan(docs), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        F.col("is_good").cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, then read back each page's payload size and digest and which page stores the payload."""
    archive_dir = new_work_folder(spark, "archives")
    warc.archive_pages(read(spark, data_dir, "pages"), archive_dir)
    captures = warc.assemble_captures(read_records(spark, archive_dir)).select(
        "capture_id",
        warc.get_metadata_field(F.col("metadata"), "page-id")
        .cast("long")
        .alias("page_id"),
        *(
            f"response.{name}"
            for name in ("record_type", "refers_to", "payload_bytes", "payload_digest")
        ),
    )
    return warc.with_originals(
        captures, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")
