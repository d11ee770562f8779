import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    assert_same_tuples,
    add_conflicting_columns,
)
from versemill.llm import queries, toxicity
from versemill.llm.logistic import SparseMatrix

LABELS_SCHEMA = "doc_id long, rude int, menacing int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    # Use made-up insults to keep real abusive language out of the tests.
    labelled_terms = [("", 0, 0)] * 6 + [("Zorblax!", 1, 0), ("grumwort", 0, 1)]
    rows = [
        (n, f"{generate_text(20, n)} {labelled_terms[n % 8][0]}") for n in range(320)
    ]
    labels = [
        (n, *labelled_terms[n % 8][1:], max(labelled_terms[n % 8][1:]))
        for n in range(320)
    ]
    labels += [(None, 1, 1, 1), (0, None, None, None), (6, 0, 0, 0), (999, 1, 1, 1)]
    docs = documents(spark, [*rows, rows[0], (None, None)])
    return toxicity.fit_toxicity_chain(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        ["rude", "menacing", "toxic"],
        {},
    )


def test_holdout_recall_and_false_positive_rate(spark, larger_dir):
    docs = queries.read(spark, larger_dir, "documents")
    labels = queries.read(spark, larger_dir, "labels")
    is_holdout = F.xxhash64(F.lit("test"), "doc_id") % 4 == 0
    scored_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_chain(docs, labels.where(~is_holdout))
    )
    by_label = scored_df.join(labels.where(is_holdout), "doc_id").groupBy("toxic")
    positive_rates = dict(by_label.agg(F.avg(F.col("is_toxic").cast("int"))).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_query_scores_every_document_in_every_category(spark, data_dir):
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert (
        len(scores) == queries.read(spark, data_dir, "documents").count()
        and 0.05 < scores.is_toxic.mean() < 0.2
    )
    assert (
        scores[["toxicity", "insult_score", "contempt_score", "threat_score"]]
        .stack()
        .between(0, 1)
        .all()
    )


def test_model_features_include_terms_length_and_preceding_categories(chain):
    assert [len(model.weights) for model in chain.models] == [
        len(chain.terms) + 1 + num_preceding for num_preceding in range(3)
    ]


def test_out_of_fold_probabilities_have_no_label_leakage():
    labels = np.arange(40) % 2
    identity_features = SparseMatrix.of_ones(np.arange(40), np.arange(40), 40, 40)
    probabilities = toxicity.out_of_fold_probabilities(
        identity_features, labels, np.full(40, 50), np.arange(40) // 10
    )
    assert np.allclose(probabilities[labels == 1], probabilities[labels == 0])


def test_handles_edge_case_rows(spark, chain):
    clean_rows = [
        *enumerate(BLANK_TEXTS),
        (None, generate_text(30, 1000)),
        (10, generate_text(200_000, 1001)),
    ]
    toxic_rows = [
        (11, f"{generate_text(200_000, 1001)} ZORBLAX"),
        (None, "“grumworts”"),
        (12, "zorblax"),
        (12, "zorblax"),
    ]
    docs = add_conflicting_columns(
        documents(spark, clean_rows + toxic_rows),
        "toxicity",
        "is_toxic",
        "category_scores",
    )
    result = toxicity.score_toxicity(docs, chain).collect()
    assert_same_tuples([row[:2] for row in result if row.is_toxic], toxic_rows)
    assert_conflicting_columns_preserved(result)
    rude_row = next(row for row in result if row.doc_id == 12)
    assert (
        rude_row.category_scores["rude"] > 0.9
        and rude_row.category_scores["menacing"] < 0.1
    )
    assert (
        toxicity.score_toxicity(docs.where("doc_id = 12"), chain, rude_row.toxicity)
        .first()
        .is_toxic
    )
    retained_rows = toxicity.drop_toxic(docs, chain).collect()
    assert_same_tuples([row[:2] for row in retained_rows], clean_rows)
    assert {row.toxicity for row in retained_rows} == {"toxicity"}


def test_duplicate_texts_do_not_dominate_term_selection(spark):
    texts = [
        *(generate_text(20, n) for n in range(200)),
        *[generate_text(2000, -1)] * 100,
        *(f"{generate_text(20, -n)} zorblax" for n in range(2, 22)),
    ]
    labels = spark.createDataFrame(
        [(n, int(n >= 200)) for n in range(len(texts))], "doc_id long, toxic int"
    )
    chain = toxicity.fit_toxicity_chain(
        documents(spark, list(enumerate(texts))), labels, max_terms=100
    )
    assert (
        toxicity.score_toxicity(documents(spark, [(1, "you zorblax")]), chain)
        .first()
        .is_toxic
    )


def test_handles_empty_input(spark, chain):
    docs = documents(spark, [(1, "zorblax")])
    empty_docs = documents(spark, [])
    untrained_chain = toxicity.fit_toxicity_chain(
        docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        toxicity.drop_toxic(docs, untrained_chain).count() == 1
        and toxicity.score_toxicity(empty_docs, chain).collect() == []
    )
