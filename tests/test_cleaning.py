"""Tests for the lyrics, name and date cleaning rules."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import apply_column_function
from versemill.functions import cleaning

TRICKY_TEXTS = st.text(
    st.sampled_from("[]\n\r \x85\x1c\u2028\u200baé") | st.characters(codec="utf-8")
)

EXAMPLES = {
    cleaning.strip_header: {
        "Title\n\none\ntwo": "one\ntwo",
        "only line": "only line",
        "T\r\n\r\nbody": "\r\nbody",
    },
    cleaning.collapse_whitespace: {
        " a\n\tb\u00a0c ": " a b c ",
        "a\u200bb": "a\u200bb",
    },
    cleaning.strip_non_ascii: {"café don’t 🎵": "caf dont "},
    cleaning.strip_annotations: {
        "[Intro] la [x2] la": " la  la",
        "[a[b]c] [open": "c] [open",
        "[a\nb][c]": "[a\nb]",
    },
    cleaning.name_key: {"  ÉVA  Li\t": "éva  li\t"},
    cleaning.release_year: {
        "2019-07-04": 2019,
        "2019-07": 2019,
        "1678": 1678,
        "1900-02-29": None,
        "2019-7": None,
    },
    cleaning.date_form: {
        "2000-02-29": "day",
        "2261-12": "month",
        "2019": "year",
        "0000": "invalid",
        None: "missing",
    },
    cleaning.text_status: {
        None: "empty",
        "": "empty",
        "\u3000\n": "blank",
        "\u200b": "ok",
        "?!": "ok",
    },
}

REFERENCE_IMPLEMENTATIONS = {
    cleaning.strip_header: lambda text: (
        text.partition("\n")[2].lstrip("\n") if "\n" in text else text
    ),
    cleaning.collapse_whitespace: lambda text: " ".join(re.split(r"\s+", text)),
    cleaning.strip_non_ascii: lambda text: text.encode("ascii", "ignore").decode(),
    cleaning.strip_annotations: lambda text: "".join(re.split(r"\[[^\]\n]*\]", text)),
}


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_rules_match_examples(spark, rule):
    assert apply_column_function(spark, rule, EXAMPLES[rule]) == list(
        EXAMPLES[rule].values()
    )


@pytest.mark.parametrize(
    "rule", REFERENCE_IMPLEMENTATIONS, ids=lambda rule: rule.__name__
)
@settings(max_examples=8, deadline=None, database=None)
@given(texts=st.lists(TRICKY_TEXTS, min_size=40, max_size=60))
def test_rules_match_python_reference_on_arbitrary_text(spark, rule, texts):
    assert apply_column_function(spark, rule, texts) == [
        REFERENCE_IMPLEMENTATIONS[rule](text) for text in texts
    ]


def test_whitespace_detection_matches_python_isspace(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    expected = ["blank" if character.isspace() else "ok" for character in characters]
    assert apply_column_function(spark, cleaning.text_status, characters) == expected


def test_strip_annotations_handles_unclosed_brackets_in_linear_time(spark):
    assert apply_column_function(
        spark, cleaning.strip_annotations, ["[" * 1_000_000]
    ) == ["[" * 1_000_000]


def test_page_url_preserves_case_and_is_null_without_title(spark):
    urls = apply_column_function(
        spark,
        lambda title: cleaning.page_url(F.lit("Some Band"), title),
        ["My  Sóng?", None],
    )
    assert urls == ["https://lyrics.example/Some-Band-My--Sóng?-lyrics", None]
