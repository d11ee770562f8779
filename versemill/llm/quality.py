"""Language-agnostic text quality classifier using gradient-boosted trees over per-document statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.functions.arrays import from_matrix, offsets_to_row_indices, to_matrix
from versemill.llm.batches import (
    Spans,
    WindowHashes,
    find_raw_words,
    concat_utf8,
    apply_text_udf,
    window_starts,
)
from versemill.llm.boosting import Forest, fit_forest
from versemill.llm.documents import sample_labelled_documents, text_or_empty
from versemill.llm.expressions import WHITE_SPACE
from versemill.llm.logistic import sigmoid

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7

_SENTENCE_ENDS = b".!?"
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITE_SPACE.encode(),
    "stop": b".,;:",
    "exclamation": b"!?",
    "symbol": bytes(range(256)),
}
_KIND_OF_BYTE = bytes(
    next(i for i, kind in enumerate(_BYTE_KINDS.values()) if byte in kind)
    for byte in range(256)
)
_SHORT_WORD, _LONG_WORD, _PHRASE_WORDS = 3, 15, 3
_HASH_BITS = np.uint64(40)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Forest:
    """Train the model on at most ``max_training_rows`` labelled documents, using only text statistics as features.

    Labels with a null id or value are ignored, and duplicate labels resolve to the maximum. If there are no labels,
    the model scores every text 0.5.
    """
    sample = sample_labelled_documents(docs, labels, [label_column], max_training_rows)
    statistics = apply_text_udf(
        lambda texts: from_matrix(_build_feature_matrix(texts)),
        "array<double>",
        F.col("text"),
    )
    rows = sample.select(
        "doc_id", F.col(label_column).alias("label"), statistics.alias("statistics")
    )
    rows = rows.toArrow().sort_by("doc_id")
    num_features = len(compute_text_statistics(pa.array([""])))
    return fit_forest(
        to_matrix(rows["statistics"], num_features), rows["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``quality_score`` (the probability of label 1) and ``is_good`` without a shuffle.

    ``threshold`` is inclusive. Null and empty texts are scored on all-zero features. Rows are scored independently,
    so null ids and duplicate rows need no special handling. Existing columns with the same names as the outputs are
    overwritten. Empty input produces an empty result.
    """
    score = apply_text_udf(
        lambda texts: pa.array(sigmoid(model.margins(_build_feature_matrix(texts)))),
        "double",
        text_or_empty(),
    )
    return docs.withColumn("quality_score", score).withColumn(
        "is_good", F.col("quality_score") >= threshold
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, character class and repetition features over each full text."""
    data, offsets = concat_utf8(texts)
    byte_values = np.frombuffer(data, np.uint8)
    words = find_raw_words(texts)
    lines = Spans.of_runs(data, offsets, byte_values != ord("\n"))
    word_rows = offsets_to_row_indices(words.offsets)
    line_rows = offsets_to_row_indices(lines.offsets)
    word_hashes = words.hashes()
    word_bytes = words.ends - words.starts
    phrase_starts = window_starts(words.offsets, _PHRASE_WORDS)
    bigram_starts = window_starts(words.offsets, 2)
    phrase_hashes = WindowHashes(word_hashes).at(phrase_starts, _PHRASE_WORDS)
    byte_kinds = np.frombuffer(data.translate(_KIND_OF_BYTE), np.uint8).copy()
    byte_kinds[offsets[1:] - 1] = len(_BYTE_KINDS)
    text_bytes = np.diff(offsets) - 1

    def mean_by_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)) / np.maximum(
            np.bincount(rows, minlength=len(texts)), 1
        )

    def compute_duplicate_ratio(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(
            rows.view(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
        )
        return mean_by_row(rows, np.diff(sorted_keys, prepend=~sorted_keys[:1]) == 0)

    return {
        "bytes": text_bytes,
        "words": np.diff(words.offsets),
        "lines": np.diff(lines.offsets),
        **{
            f"{name}_share": np.add.reduceat(
                byte_kinds == i, offsets[:-1], dtype=np.int32
            )
            / np.maximum(text_bytes, 1)
            for i, name in enumerate(_BYTE_KINDS)
        },
        "mean_word_bytes": mean_by_row(word_rows, word_bytes),
        "short_word_share": mean_by_row(word_rows, word_bytes <= _SHORT_WORD),
        "long_word_share": mean_by_row(word_rows, word_bytes >= _LONG_WORD),
        "stutter_share": mean_by_row(
            word_rows[bigram_starts],
            word_hashes[bigram_starts] == word_hashes[bigram_starts + 1],
        ),
        "repeated_word_share": compute_duplicate_ratio(word_rows, word_hashes),
        "repeated_phrase_share": compute_duplicate_ratio(
            word_rows[phrase_starts], phrase_hashes
        ),
        "repeated_line_share": compute_duplicate_ratio(line_rows, lines.hashes()),
        "mean_line_bytes": mean_by_row(line_rows, lines.ends - lines.starts),
        "finished_line_share": mean_by_row(
            line_rows, np.isin(byte_values[lines.ends - 1], [*_SENTENCE_ENDS])
        ),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float64
    )
