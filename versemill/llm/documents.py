"""Document keys, and helpers that join annotations back to documents while shuffling text at most once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.runtime import materialize_as_table

# Annotations are keyed by id and text hash, so rows that share an id never receive each other's annotations.
KEY_COLUMNS = ("doc_id", "version")
_NULL_ID_SENTINEL = -(2**63)
# Annotations up to this size, measured as JSON, are broadcast.
MAX_BROADCAST_BYTES = 1 << 23


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def document_key(qualifier: str = "") -> list[Column]:
    """Return non-null expressions for the two ``KEY_COLUMNS``. Null ids map to a sentinel that sorts first."""
    doc_id = F.coalesce(
        F.col(f"{qualifier}doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)
    )
    return [
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty(f"{qualifier}text")).alias("version"),
    ]


def has_unique_ids(df: DataFrame, column: str = "doc_id") -> bool:
    """Return whether all ids are non-null and unique. Reads only the id column."""
    return df.agg(F.count("*") == F.count_distinct(column)).first()[0]


def find_minimal_key(docs_df: DataFrame) -> tuple[str, ...]:
    """Return the shortest prefix of ``KEY_COLUMNS`` needed to identify these documents.

    Using the id alone reduces shuffle size and avoids shuffling text when the table is bucketed by id.
    """
    return KEY_COLUMNS[:1] if has_unique_ids(docs_df) else KEY_COLUMNS


def get_key_columns(columns: Sequence[str]) -> list[str]:
    """Return the ``KEY_COLUMNS`` present in ``columns``."""
    return [name for name in KEY_COLUMNS if name in columns]


def join_annotations(
    docs_df: DataFrame,
    annotations_df: DataFrame,
    how: str = "left",
    strategy: str = "shuffle_hash",
) -> DataFrame:
    """Join annotations to the documents. They must be unique on ``KEY_COLUMNS`` or the key from ``find_minimal_key``.

    The default shuffle hash join uses the annotations as the build side, so documents are streamed without sorting.
    """
    annotation_columns = [
        name for name in annotations_df.columns if name not in KEY_COLUMNS
    ]
    join_keys = (
        document_key("document.")
        if "version" in annotations_df.columns
        else [F.col("document.doc_id").cast("long")]
    )
    join_condition = [
        key == F.col(f"found.{name}") for key, name in zip(join_keys, KEY_COLUMNS)
    ]
    joined_df = (
        docs_df.drop(*annotation_columns)
        .alias("document")
        .join(annotations_df.hint(strategy).alias("found"), join_condition, how)
    )
    return joined_df.select(
        "document.*", *(f"found.{name}" for name in annotation_columns)
    )


def join_sparse_annotations(
    docs_df: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join sparse annotations with ``join_annotations``, broadcasting them if small enough to avoid shuffling text."""
    annotations_df = materialize_as_table(annotations_df, "findings")
    size_bytes = (
        annotations_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return join_annotations(
        docs_df,
        annotations_df,
        how,
        "broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash",
    )


def with_struct_fields(
    df: DataFrame, struct_column: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate ``struct_column`` once per row and add the given fields as columns, without a temporary column name."""
    return df.withColumn(field_names[0], struct_column).withColumns(
        {name: F.col(field_names[0])[name] for name in field_names}
    )


def sample_labelled_documents(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_columns: Sequence[str],
    max_rows: int,
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id``, ``text`` and the binary ``label_columns``, selected by id hash.

    Labels with a null id, a null value or no matching document are ignored. Duplicate ids resolve to the maximum of
    each label and the first text in sort order.
    """
    valid_labels = labels_df.select("doc_id", *label_columns).dropna().groupBy("doc_id")
    valid_labels = valid_labels.agg(
        *(
            (F.max(F.col(name).cast("int")) > 0).cast("int").alias(name)
            for name in label_columns
        )
    )
    ordered_labels_df = valid_labels.join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(F.xxhash64("doc_id"), "doc_id")
    sample_df = docs_df.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(ordered_labels_df.limit(max_rows)), "doc_id"
    )
    return sample_df.groupBy("doc_id", *label_columns).agg(F.min("text").alias("text"))
