"""Explain a linear genre model's predictions with per-stem contributions."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.functions import arrays
from versemill.functions.cleaning import text_status
from versemill.operators.classifiers import LinearClassifier
from versemill.operators.model import GenreModel

_EXPLANATION_SCHEMA = "first int, second int, stems array<struct<stem: string, occurrences: bigint, contribution: double>>"


def explain(texts: DataFrame, model: GenreModel) -> DataFrame:
    """Explode ``lyrics`` into one row per distinct in-vocabulary ``stem``. Empty and blank texts produce no rows.

    Each row has the text's ``predicted_genre`` and ``second_genre``, and the stem's ``occurrences`` and ``contribution``
    to the log probability ratio of those two genres. A text's contributions plus the difference between the two
    intercepts sum exactly to that log ratio. Texts are scored and explained in a single pass.
    """
    if (
        not isinstance(model.classifier, LinearClassifier)
        or len(model.classifier.intercepts) < 2
    ):
        raise ValueError(
            "only a logistic regression over at least two genres can be explained"
        )
    class_scores = model.vectors.project(model.classifier.coefficients)
    intercepts = model.classifier.intercepts
    keep_cols = texts.drop("lyrics").columns
    valid_texts = texts.filter(text_status(F.col("lyrics")) == "ok")
    explained = class_scores.consult(
        valid_texts,
        model.preparation.stems(),
        keep_cols,
        lambda stems, table: _explain(stems, table, intercepts),
        _EXPLANATION_SCHEMA,
    )
    return explained.select(*keep_cols, "first", "second", F.inline("stems")).select(
        *keep_cols,
        "stem",
        model.genres.decode(F.col("first")).alias("predicted_genre"),
        model.genres.decode(F.col("second")).alias("second_genre"),
        "occurrences",
        "contribution",
    )


def _explain(
    stem_lists: pa.Array, table: pa.Table, intercepts: np.ndarray
) -> pa.StructArray:
    """Compute each text's top two classes and stem contributions from the per-word class scores in ``table``."""
    stems, offsets = arrays.flatten(stem_lists)
    lengths = np.maximum(np.diff(offsets), 1)
    indices = pc.index_in(stems, table["word"])
    known_offsets = arrays.counts_to_offsets(
        indices.is_valid().to_numpy(zero_copy_only=False)
    )[offsets]
    known_indices = indices.drop_null().to_numpy()
    word_scores = arrays.to_matrix(table["vector"], len(intercepts))
    scores = (
        arrays.sum_segments(word_scores, known_offsets, known_indices)
        / lengths[:, None]
        + intercepts
    )
    first, second = np.argsort(-scores, axis=1, kind="stable")[:, :2].T.astype(
        np.int32, order="C"
    )

    pair_keys, occurrences = np.unique(
        arrays.offsets_to_row_indices(known_offsets) << 32 | known_indices,
        return_counts=True,
    )
    text_ids, word_ids = np.divmod(pair_keys, 1 << 32)
    contributions = (
        (
            word_scores[word_ids, first[text_ids]]
            - word_scores[word_ids, second[text_ids]]
        )
        * occurrences
        / lengths[text_ids]
    )
    columns = [
        table["word"].combine_chunks().take(word_ids),
        occurrences,
        contributions,
    ]
    entries = pa.StructArray.from_arrays(
        columns, ["stem", "occurrences", "contribution"]
    )
    entries_by_text = arrays.to_lists(
        entries, np.searchsorted(text_ids, np.arange(len(stem_lists) + 1))
    )
    return pa.StructArray.from_arrays(
        [first, second, entries_by_text], ["first", "second", "stems"]
    )
