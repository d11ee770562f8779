"""Score toxicity with a classifier chain (Read et al., 2011).

Each category has a linear model whose features are the counts of discriminative words and prefixes, the text length,
and the predicted probabilities of all preceding categories. Training uses out-of-fold probabilities, so later models
learn how reliable earlier ones are on unseen data. Terms can only increase a score, so adding benign words cannot
cancel out an insult.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versemill.functions.arrays import (
    flatten,
    from_matrix,
    offsets_to_row_indices,
    counts_to_offsets,
    to_lists,
)
from versemill.llm.batches import find_normalized_words, apply_text_udf
from versemill.llm.documents import sample_labelled_documents, text_or_empty
from versemill.llm.logistic import LinearModel, SparseMatrix, fit_logistic
from versemill.runtime import repartition_small_scan, materialize_as_table

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 8_192
THRESHOLD = 0.5
# English keywords for each toxicity category. Used only to categorize training texts already labelled toxic.
CATEGORY_CUES = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "vile",
        "worthless",
    ),
    "threat": ("beat", "destroy", "die", "hurt", "kill", "murder", "shoot", "stab"),
}

_TERM_FEATURES_SCHEMA = "terms array<int>, counts array<int>, length_class int"
_SHORT_TEXT_TERMS = 512
_FOLDS = 4
_L1_PENALTY = 0.3
# Word prefixes of these byte lengths serve as a language-agnostic approximation of stemming.
_STEM_BYTES = (4, 5, 6, 7)
# Minimum in-category document frequency, z-score and odds ratio for a term to count as discriminative.
_MIN_SUPPORT = 3
_MIN_DEVIATIONS = 3.5
_MIN_ODDS_RATIO = 4.0
_TERMS_PER_TEXT = 24


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: the hashes of the selected terms and one model per category, in evaluation order."""

    terms: np.ndarray
    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per category."""
        features = _build_feature_matrix(
            _extract_term_features(texts, self.terms), len(self.terms)
        )
        predictions = []
        for model in self.models:
            predictions.append(model.probabilities(features))
            features = features.with_column(predictions[-1])
        return np.column_stack(predictions)


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str] = ("toxic",),
    category_cues: Mapping[str, Sequence[str]] = CATEGORY_CUES,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ClassifierChain:
    """Fit a classifier chain on at most ``max_training_rows`` labelled documents and ``max_terms`` terms.

    ``labels`` contains ``doc_id`` and the 0/1 ``label_columns`` in chain order; the last is the overall label. For
    data without fine-grained labels, ``category_cues`` prepends weakly labelled categories to the chain: a text is
    positive for a category if its overall label is 1 and it contains one of the category's keywords. Pass an empty
    mapping if the labels already include categories.

    Labels with a null id or value are ignored, and duplicate labels resolve to the maximum. A category with no
    examples, such as when ``labels`` is empty, gets a constant probability near zero.
    """
    sample = sample_labelled_documents(docs, labels, label_columns, max_training_rows)
    is_toxic = F.col(label_columns[-1]) == 1
    weak_labels = [
        (is_toxic & _contains_any_cue(F.col("text"), cues)).cast("int")
        for cues in category_cues.values()
    ]
    sample = sample.select(
        "doc_id", "text", F.array(*weak_labels, *label_columns).alias("labels")
    )
    sample = repartition_small_scan(materialize_as_table(sample, "toxicity-sample"))
    categories = (*category_cues, *label_columns)
    terms = _select_discriminative_terms(sample, len(categories), max_terms)

    # Duplicate texts share a fold. Rows with the same features, fold and labels are collected once, with a count.
    term_features = apply_text_udf(
        lambda texts: _extract_term_features(texts, terms),
        _TERM_FEATURES_SCHEMA,
        F.col("text"),
    )
    rows = sample.select(
        term_features.alias("evidence"),
        F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).alias("fold"),
        "labels",
    )
    rows = (
        rows.groupBy(*rows.columns)
        .count()
        .withColumn("order", F.xxhash64(*rows.columns))
        .toArrow()
        .sort_by("order")
    )
    features = _build_feature_matrix(rows["evidence"].combine_chunks(), len(terms))
    folds = rows["fold"].to_numpy()
    counts = rows["count"].to_numpy()

    models = []
    for targets in flatten(rows["labels"])[0].to_numpy().reshape(-1, len(categories)).T:
        models.append(fit_logistic(features, targets, counts, _L1_PENALTY))
        if len(models) < len(categories):
            features = features.with_column(
                out_of_fold_probabilities(features, targets, counts, folds)
            )
    return ClassifierChain(terms, categories, tuple(models))


def out_of_fold_probabilities(
    features: SparseMatrix, labels: np.ndarray, counts: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability using a model trained on the other folds."""
    probabilities = np.zeros(features.height)
    for fold in np.unique(folds):
        model = fit_logistic(features, labels, counts * (folds != fold), _L1_PENALTY)
        probabilities[folds == fold] = model.probabilities(features)[folds == fold]
    return probabilities


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``category_scores``, ``toxicity`` (the last category's probability) and ``is_toxic`` without a shuffle.

    ``threshold`` is inclusive. Null and empty texts are scored like any text with no selected terms. Rows are scored
    independently, so null ids and duplicate rows need no special handling. Existing columns with the same names as
    the outputs are overwritten. Empty input produces an empty result.
    """
    scores = apply_text_udf(
        lambda texts: from_matrix(chain.probabilities(texts)),
        "array<double>",
        text_or_empty(),
    )
    return (
        docs.withColumn(
            "category_scores", F.map_from_arrays(F.lit(list(chain.categories)), scores)
        )
        .withColumn("toxicity", F.col("category_scores")[chain.categories[-1]])
        .withColumn("is_toxic", F.col("toxicity") >= threshold)
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` would flag as toxic, leaving all columns unchanged."""
    toxicity = apply_text_udf(
        lambda texts: pa.array(chain.probabilities(texts)[:, -1]),
        "double",
        text_or_empty(),
    )
    return docs.filter(toxicity < threshold)


def _contains_any_cue(text: Column, cues: Sequence[str]) -> Column:
    return F.arrays_overlap(
        F.split(F.lower(text), r"[^\p{L}\p{N}]+"), F.lit([cue.lower() for cue in cues])
    )


def _hash_terms(texts: pa.Array) -> pa.ListArray:
    """Hash the words and word prefixes of each text, keeping duplicates."""
    spans = find_normalized_words(texts)
    stem_bytes = np.array(_STEM_BYTES, np.uint64)
    stems = spans.eight_bytes(spans.starts)[:, None] << (64 - 8 * stem_bytes)
    is_valid = (spans.ends - spans.starts)[:, None] >= [1, *_STEM_BYTES]
    terms = np.column_stack([spans.hashes(), stems])[is_valid]
    return to_lists(
        pa.array(terms.view(np.int64)),
        counts_to_offsets(is_valid.sum(axis=1))[spans.offsets],
    )


def _extract_term_features(texts: pa.Array, terms: np.ndarray) -> pa.StructArray:
    """Return each text's sorted indices into ``terms``, their counts, and the bit length of its total term count."""
    hashes, offsets = flatten(_hash_terms(texts))
    term_indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    hits = np.flatnonzero(term_indices >= 0)
    rows = np.searchsorted(offsets, hits, side="right") - 1
    entries, counts = np.unique(rows << 32 | term_indices[hits], return_counts=True)
    entry_offsets = np.searchsorted(entries >> 32, np.arange(len(texts) + 1))
    lists = [
        to_lists(pa.array(values.astype(np.int32)), entry_offsets)
        for values in (entries, counts)
    ]
    return pa.StructArray.from_arrays(
        [*lists, np.frexp(np.diff(offsets))[1]], ["terms", "counts", "length_class"]
    )


def _build_feature_matrix(
    term_features: pa.StructArray, num_terms: int
) -> SparseMatrix:
    """Build a sparse matrix of log-scaled term frequencies plus a length feature.

    The length feature is negative because longer texts match more terms by chance.
    """
    (columns, offsets), (counts, _) = flatten(term_features.field("terms")), flatten(
        term_features.field("counts")
    )
    values = np.log2(1 + counts.to_numpy())
    matrix = SparseMatrix(
        offsets_to_row_indices(offsets),
        columns.to_numpy(),
        values,
        len(term_features),
        num_terms,
    )
    return matrix.with_column(
        -np.log1p(
            2.0 ** term_features.field("length_class").to_numpy() / _SHORT_TEXT_TERMS
        )
    )


def _select_discriminative_terms(
    sample: DataFrame, num_categories: int, max_terms: int
) -> np.ndarray:
    """Compute per-category document frequencies and collect the terms with the highest z-score in any category.

    Each positive document contributes only its top few terms, so a heavily duplicated text cannot dominate the
    vocabulary.
    """
    count_exprs = [
        F.count("*").alias("texts"),
        *(F.sum(F.col("labels")[i]).alias(f"in_{i}") for i in range(num_categories)),
    ]
    num_docs, *category_counts = sample.agg(*count_exprs).first()

    def explode_terms(docs: DataFrame) -> DataFrame:
        hashed = docs.withColumn(
            "terms", apply_text_udf(_hash_terms, "array<long>", F.col("text"))
        )
        return hashed.select(
            "doc_id", "labels", F.explode_outer(F.array_distinct("terms")).alias("term")
        )

    def compute_z_score(support: Column, prior: float) -> Column:
        doc_freq = F.col("texts")
        is_eligible = (support >= _MIN_SUPPORT) & (
            support * (1 - prior) >= _MIN_ODDS_RATIO * prior * (doc_freq - support)
        )
        return F.when(
            is_eligible,
            (support - doc_freq * prior) / F.sqrt(doc_freq * prior * (1 - prior)),
        )

    z_scores = [
        compute_z_score(F.col(f"in_{i}"), count / num_docs)
        for i, count in enumerate(category_counts)
        if count and count < num_docs
    ]
    if not z_scores:
        return np.empty(0, np.int64)
    term_counts = explode_terms(sample).groupBy("term").agg(*count_exprs)
    term_scores = term_counts.select(
        "term", F.array_max(F.array(*z_scores)).alias("evidence")
    )
    positive_doc_terms = explode_terms(sample.filter(F.array_max("labels") == 1))
    candidates = positive_doc_terms.join(
        term_scores.filter(F.col("evidence") >= _MIN_DEVIATIONS), "term"
    )
    sort_order = F.desc("evidence"), "term"
    candidates = candidates.withColumn(
        "place", F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_order))
    )
    top_terms = (
        candidates.filter(F.col("place") <= _TERMS_PER_TEXT)
        .select("term", "evidence")
        .distinct()
    )
    return top_terms.orderBy(*sort_order).limit(max_terms).toArrow()["term"].to_numpy()
