"""Remove boilerplate by deduplicating long lines shared by many documents. Uses no Python on executors.

Lines are shuffled as 128-bit digests, range-partitioned and sorted by digest, document and position, so the first row
for each digest identifies the document that keeps the line. The result is a compressed keep bitmap per document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versemill.llm.documents import (
    document_key,
    join_annotations,
    get_key_columns,
    find_minimal_key,
    text_or_empty,
    with_struct_fields,
)
from versemill.llm.expressions import ascii_lower, filter_by_bitmap, let, strip
from versemill.runtime import materialize_as_table

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_PROBES_PER_RANGE = 20


def dedup_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Deduplicate lines across documents, adding ``keep_bitmap``, ``n_lines``, ``n_dropped`` and ``kept_text``.

    Texts are split on line feeds; a null or empty text counts as one empty line. Line comparison ignores ASCII case
    and surrounding ASCII whitespace. A line with at least ``min_length`` code points that appears in at least
    ``min_documents`` documents is dropped from all but the document with the largest id, which keeps every
    occurrence. If all of a text's lines are dropped, its ``kept_text`` is empty.

    Rows with the same id, including duplicate rows, count as one document and are all returned. The same applies to
    null ids, which rank below all other ids. Existing columns with the output names are overwritten, and empty input
    returns no rows.
    """
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_length, min_documents))


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the document key and ``keep_bitmap`` for each document with at least one dropped line.

    Bitmaps are run-length encoded as the zero-based line numbers where dropped runs start and end.
    """
    lines = _with_first_document(_compute_line_digests(docs, min_length))
    duplicates = lines.filter(
        (F.col("holders") >= min_documents) & (F.col("doc_id") != F.col("first_holder"))
    )
    key_cols = get_key_columns(lines.columns)
    positions = duplicates.groupBy(*key_cols).agg(
        F.collect_set("position").alias("dropped")
    )
    positions = positions.withColumn(
        "following", F.transform("dropped", lambda position: position + 1)
    )
    run_boundaries = F.concat(
        F.array_except("dropped", "following"), F.array_except("following", "dropped")
    )
    return positions.select(
        *key_cols, F.sort_array(run_boundaries).alias("keep_bitmap")
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its keep bitmap. Documents without a bitmap keep all lines."""

    def filter_lines(lines: Column) -> Column:
        return let(
            filter_by_bitmap(lines, F.col("keep_bitmap")),
            lambda kept_lines: F.struct(
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(kept_lines)).cast("long").alias("n_dropped"),
                F.concat_ws("\n", kept_lines).alias("kept_text"),
            ),
        )

    return with_struct_fields(
        join_annotations(docs, bitmaps),
        let(_lines(), filter_lines),
        ["n_lines", "n_dropped", "kept_text"],
    )


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _compute_line_digests(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one digest row per trimmed line of at least ``min_length`` code points.

    The result is materialized because sampling and range partitioning each scan it more than once.
    """
    key_cols = find_minimal_key(docs)
    lines = docs.select(*document_key(), _lines().alias("lines"))
    lines = lines.select(
        *key_cols, F.posexplode(F.transform("lines", strip)).alias("position", "line")
    )
    long_lines = lines.filter(F.length("line") >= min_length).withColumn(
        "line", ascii_lower(F.col("line"))
    )
    digest_cols = [
        F.xxhash64(F.lit(seed), "line").alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]
    return materialize_as_table(
        long_lines.select(*digest_cols, *key_cols, "position"), "line-digests"
    )


def _find_hot_lines(digests: DataFrame) -> DataFrame:
    """Return the largest document id and the document count for lines frequent enough to skew a partition.

    Sampling ``_PROBES_PER_RANGE`` rows per range partition almost certainly finds any line that could fill a partition
    by itself, and also bounds the result size. The sample only determines where a line is aggregated; its aggregates
    cover all documents either way.
    """
    sample_size = _PROBES_PER_RANGE * int(
        digests.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sampled = (
        digests.select(*_DIGEST_COLUMNS)
        .sample(min(sample_size / max(digests.count(), 1), 1.0), seed=0)
        .limit(2 * sample_size)
    )
    hot_lines = digests.join(
        F.broadcast(materialize_as_table(sampled, "line-probes")),
        _DIGEST_COLUMNS,
        "left_semi",
    ).groupBy(*_DIGEST_COLUMNS)
    agg_exprs = F.max("doc_id").alias("first_of_all"), F.count_distinct("doc_id").alias(
        "all_holders"
    )
    return materialize_as_table(hot_lines.agg(*agg_exprs), "common-lines")


def _with_first_document(digests: DataFrame) -> DataFrame:
    """Add each digest's largest document id (``first_holder``) and distinct document count (``holders``).

    The window reuses the range partitioning and sort order, so digests are shuffled and sorted only once. To avoid
    skew, hot lines are spread across partitions by document id and take their aggregates from ``_find_hot_lines``.
    """
    lines = digests.join(F.broadcast(_find_hot_lines(digests)), _DIGEST_COLUMNS, "left")
    lines = lines.withColumn(
        "part", F.when(F.col("all_holders").isNotNull(), F.col("doc_id"))
    )
    partition_cols = [*_DIGEST_COLUMNS, "part"]
    order_cols = [F.desc("doc_id"), "position"]
    sorted_lines = lines.repartitionByRange(*partition_cols).sortWithinPartitions(
        *partition_cols, *order_cols
    )

    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_document = ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(window))
    return sorted_lines.withColumn("opens_document", is_new_document).withColumns(
        {
            "first_holder": F.coalesce(
                "first_of_all", F.first("doc_id").over(unbounded_window)
            ),
            "holders": F.coalesce(
                "all_holders", F.count_if("opens_document").over(unbounded_window)
            ),
        }
    )
