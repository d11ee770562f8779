"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    read_input_rows,
    assert_same_tuples,
    add_conflicting_columns,
)
from versemill.llm import pii, queries
from versemill.llm.logistic import sigmoid
from versemill.llm.pii_candidates import KINDS, generate_candidates
from versemill.llm.pii_examples import generate_synthetic_annotations

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def find_certain_spans(text):
    matches = [
        (kind, match)
        for kind in KINDS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(generate_synthetic_annotations(spark))


def redact_texts(spark, model, texts):
    redacted_df = pii.detect_pii(
        documents(spark, list(enumerate(texts))), model
    ).select("doc_id", "redacted_text")
    return [text for _, text in sorted(redacted_df.collect())]


def test_spans_match_reference_on_sample_data(spark, data_dir):
    texts = dict(read_input_rows(data_dir, "documents", "doc_id", "text"))
    result = queries.personal_data(spark, data_dir).collect()
    assert len(result) == len(texts)
    model_only_count = 0
    for row in result:
        spans = find_certain_spans(texts[row.doc_id])
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        model_only_count += bool(row.spans) and not spans
    assert model_only_count <= 0.02 * len(texts)


def test_certain_spans_match_reference_patterns_on_random_text(spark, model):
    rng = random.Random(0)
    fragments = [
        *"a_@@..+- ()😀",
        "1",
        "255",
        "256",
        "007",
        "a@b.c",
        "1.2.3",
        "+1 555 ",
        "4111111111111111",
        "0000",
        "\n",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=30))) for n in range(1500)]
    for row in pii.detect_pii(documents(spark, rows), model).collect():
        assert [
            span[:3] for span in row.pii_spans if span.certain
        ] == find_certain_spans(row.text)
        assert row.pii_spans == sorted(
            row.pii_spans, key=lambda span: (span.start, KINDS.index(span.kind))
        )


def test_model_redacts_obfuscated_pii_without_false_positives(spark, model):
    cases = {
        "😀 write jo.doe [at] example [dot] org today": "😀 write <EMAIL> today",
        "my number is (202) 555-0143, thanks": "my number is <PHONE>, thanks",
        "please call 2025550143 now": "please call <PHONE> now",
        "blocked 192[.]0[.]2[.]7 and 2001:db8::8a2e:7 again": "blocked <IP> and <IP> again",
        "two cards 4111111111111111 5555555555554444 here": "two cards <CARD> <CARD> here",
        "overlap +1 192.168.100.200 end": "overlap <PHONE> end",
    }
    clean = [
        "your order 2025550143 has shipped",
        "at 12:30:45 on 2024-05-17",
        "version 3.12.1 is out",
        "pi is 3.1415926535897932",
    ]
    assert redact_texts(spark, model, [*cases, *clean]) == [*cases.values(), *clean]


def test_model_improves_holdout_recall_over_strict_patterns_with_high_precision(
    spark, model
):
    result = pii.detect_pii(
        generate_synthetic_annotations(spark, 800, seed=7), model
    ).collect()
    expected = {(row.text, *span) for row in result for span in row.spans}
    pattern_spans, model_spans = (
        {
            (row.text, *s[:3])
            for row in result
            for s in row.pii_spans
            if s.certain == flag
        }
        for flag in (True, False)
    )
    assert len(model_spans & expected) > 0.97 * len(model_spans)
    assert len(pattern_spans & expected) < 0.5 * len(expected) and len(
        (pattern_spans | model_spans) & expected
    ) > 0.93 * len(expected)


def test_spark_tree_inference_matches_numpy(spark, model):
    candidates_df = generate_synthetic_annotations(spark, 100, seed=8).select(
        F.inline(generate_candidates(F.col("text")))
    )
    features, probabilities = map(
        np.array,
        zip(
            *candidates_df.select(
                "features", model.probability(F.col("features"))
            ).collect()
        ),
    )
    margins = (
        model.forest.margins(features) * model.calibration.weights[0]
        + model.calibration.intercept
    )
    assert np.allclose(probabilities, sigmoid(margins))


def test_handles_long_character_runs_and_many_spans(spark, model):
    runs = ["a" * 500_000 + " @", "7" * 300_000, "1 " * 100_000, "+1" + "." * 200_000]
    texts = [*runs, "x@" + "a." * 100_000 + "b", "é jo@example.com " * 20_000]
    assert redact_texts(spark, model, texts) == [
        *runs,
        "<EMAIL>",
        "é <EMAIL> " * 20_000,
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate(BLANK_TEXTS),
        (None, "jo@example.com"),
        (9, "192.0.2.1"),
        (9, "192.0.2.1"),
    ]
    result = pii.detect_pii(
        add_conflicting_columns(documents(spark, rows), "pii_spans", "redacted_text"),
        model,
    ).collect()
    expected = [
        *((n, text or "") for n, text in enumerate(BLANK_TEXTS)),
        (None, "<EMAIL>"),
        (9, "<IP>"),
        (9, "<IP>"),
    ]
    assert_same_tuples([(row.doc_id, row.redacted_text) for row in result], expected)
    assert_conflicting_columns_preserved(result)


def test_handles_empty_input(spark, model):
    assert pii.detect_pii(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="nothing that looks like"):
        pii.fit_span_model(generate_synthetic_annotations(spark, 0))
