"""Detect and redact email addresses, IP addresses, card numbers and phone numbers. Uses no Python on executors.

High-recall generators produce overlapping candidate spans (``pii_candidates``). Boosted trees score each candidate on
its format and context, and a calibrated threshold per kind selects the spans to redact. Spans that match a strict
format and pass validation are marked ``certain`` and always selected; the model adds obfuscated, national and
undelimited formats. Detection runs per row and requires no shuffle.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.llm.boosting import Forest, fit_forest
from versemill.llm.documents import text_or_empty
from versemill.llm.expressions import let, inclusive_scan, slice_array
from versemill.llm.logistic import LinearModel, SparseMatrix, fit_logistic
from versemill.llm.pii_candidates import KINDS, generate_candidates

MAX_TRAINING_SPANS = 50_000
TARGET_PRECISION = 0.99

# Hold out one in this many annotated texts from tree training for calibration.
_CALIBRATION_SHARE = 3
_CALIBRATION_PENALTY = 1.0


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees, Platt scaling of their log-odds, and a probability threshold per kind."""

    forest: Forest
    calibration: LinearModel
    thresholds: tuple[float, ...]

    def probability(self, features: Column) -> Column:
        """Build an expression for the calibrated probability, embedding the trees as a single literal."""
        forest = self.forest
        trees = [
            {
                "features": split_features.tolist(),
                "thresholds": thresholds.tolist(),
                "leaves": leaves.tolist(),
            }
            for split_features, thresholds, leaves in zip(
                forest.features, forest.thresholds, forest.leaves
            )
        ]
        schema = "array<struct<features: array<int>, thresholds: array<double>, leaves: array<double>>>"

        def predict_tree(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (
                        features[tree["features"][node]] > tree["thresholds"][node]
                    ).cast("int")
                )

            leaf_node = F.aggregate(
                F.sequence(F.lit(1), F.lit(forest.depth)), F.lit(0), descend
            )
            return tree["leaves"][leaf_node - forest.features.shape[1]]

        trees_col = F.from_json(F.lit(json.dumps(trees)), schema)
        margin = F.aggregate(
            trees_col, F.lit(forest.prior), lambda acc, tree: acc + predict_tree(tree)
        )
        return 1 / (
            1
            + F.exp(
                -(
                    margin * float(self.calibration.weights[0])
                    + self.calibration.intercept
                )
            )
        )


def fit_span_model(
    labeled_docs: DataFrame,
    target_precision: float = TARGET_PRECISION,
    max_training_spans: int = MAX_TRAINING_SPANS,
) -> SpanModel:
    """Fit a model on up to ``max_training_spans`` candidates from rows with ``text`` and ground-truth ``spans``.

    A span is a struct of ``kind``, ``start`` and ``end``; null ``spans`` means no spans. A candidate is labeled
    positive only if it matches a span exactly. Each kind's threshold is the lowest value of at least 0.5 at which
    held-out candidates reach ``target_precision``. If there is none, only ``certain`` spans of that kind are selected.
    Raises ``ValueError`` if there are no candidates to train on.
    """
    texts = labeled_docs.select(text_or_empty().alias("text"), "spans")
    candidates = texts.select(
        "spans",
        F.xxhash64("text").alias("lot"),
        F.inline_outer(generate_candidates(F.col("text"))),
    )

    def matches_candidate(span: Column) -> Column:
        has_same_offsets = (span["start"] == F.col("start")) & (
            span["end"] == F.col("end")
        )
        return has_same_offsets & (span["kind"] == _kind_name(F.col("kind")))

    label = F.coalesce(F.exists("spans", matches_candidate), F.lit(False)).alias(
        "is_right"
    )
    sample = candidates.filter(~F.col("certain")).select(
        "lot", "start", "features", "kind", label
    )
    rows = sample.orderBy(*sample.columns).limit(max_training_spans).collect()
    if not rows:
        raise ValueError(
            "the annotated texts hold nothing that looks like personal data"
        )
    text_hashes, _, features, kinds, labels = map(np.array, zip(*rows))

    held_out = text_hashes % _CALIBRATION_SHARE == 0
    forest = fit_forest(features[~held_out], labels[~held_out].astype(int))
    kinds, labels = kinds[held_out], labels[held_out].astype(int)
    margins = SparseMatrix.of_ones([], [], len(labels), 0).with_column(
        forest.margins(features[held_out])
    )
    calibration = fit_logistic(
        margins, labels, np.ones(len(labels)), _CALIBRATION_PENALTY
    )
    scores = calibration.probabilities(margins)
    thresholds = (
        _select_threshold(scores[kinds == i], labels[kinds == i], target_precision)
        for i in range(len(KINDS))
    )
    return SpanModel(forest, calibration, tuple(thresholds))


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text`` to every row.

    Each span has ``kind``, ``start``, ``end`` (zero-based code point offsets, end exclusive), ``certain`` and
    ``probability``. Spans are sorted by start, then by kind in ``KINDS`` order. All ``certain`` spans are included,
    even if they overlap. Any other span is dropped if a selected span contains it; for identical offsets, the span
    with the higher probability is kept. In ``redacted_text``, each group of overlapping spans is replaced by a
    placeholder for the first span's kind, such as ``<EMAIL>``.

    A null or empty text has no spans and an empty ``redacted_text``. Rows are processed independently, so null ids and
    duplicate rows need no special handling. Existing columns with the output names are overwritten, and empty input
    returns no rows.
    """

    def score_span(span: Column) -> Column:
        probability = F.when(span["certain"], 1.0).otherwise(
            model.probability(span["features"])
        )
        fields = {
            "start": span["start"],
            "minus_end": -span["end"],
            "uncertain": ~span["certain"],
        }
        fields |= {"doubt": 1 - probability, "kind": span["kind"]}
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    thresholds = F.lit(list(model.thresholds))
    selected = F.filter(
        F.transform(generate_candidates(text_or_empty()), score_span),
        lambda span: ~span["uncertain"]
        | (1 - span["doubt"] >= thresholds[span["kind"]]),
    )
    spans = _sort_spans_by_position(let(F.sort_array(selected), _drop_contained_spans))
    return docs.withColumn("pii_spans", spans).withColumn(
        "redacted_text", redact(text_or_empty(), F.col("pii_spans"))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with a placeholder for the first span's kind.

    ``spans`` must be sorted by start.
    """

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            gap = F.concat_ws("", slice_array(chars, max_ends[i], span["start"]))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(gap, F.lit("<"), F.upper(span["kind"]), F.lit(">")),
            )

        suffix = slice_array(chars, F.element_at(max_ends, -1), F.size(chars))
        return F.concat_ws("", F.transform(spans, render_segment), suffix)

    max_ends = F.array_prepend(inclusive_scan(spans["end"], F.greatest), 0)
    redacted = let(
        F.split(text, ""),
        lambda chars: let(max_ends, lambda ends: replace_spans(chars, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _kind_name(kind_index: Column) -> Column:
    return F.lit(list(KINDS))[kind_index]


def _drop_contained_spans(spans: Column) -> Column:
    """Drop uncertain spans contained in another span. Each span must be sorted after all spans that contain it."""
    return let(
        F.array_prepend(inclusive_scan(spans["minus_end"], F.least), 0),
        lambda running_min: F.filter(
            spans,
            lambda span, i: ~span["uncertain"] | (span["minus_end"] < running_min[i]),
        ),
    )


def _sort_spans_by_position(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        output_span = F.struct(
            _kind_name(span["kind"]).alias("kind"),
            span["start"].alias("start"),
            (-span["minus_end"]).alias("end"),
            (~span["uncertain"]).alias("certain"),
            (1 - span["doubt"]).alias("probability"),
        )
        return F.struct(
            span["start"].alias("start"),
            span["kind"].alias("kind"),
            output_span.alias("listed"),
        )

    return F.sort_array(F.transform(spans, add_sort_key))["listed"]


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        if (scores >= threshold).any() and labels[
            scores >= threshold
        ].mean() >= target_precision:
            return float(threshold)
    return float("inf")
