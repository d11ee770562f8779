"""Tests for text cleansing, tokenization, stop word removal and stemming."""

import itertools

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from tests.comparison import apply_column_function, run_sql
from versemill.functions import tokens
from versemill.functions.porter2 import stem
from versemill.operators.model import english_stop_words
from versemill.plans.shared_sql import STEMS_CTE
from versemill.sources.tables import read_stop_words

ALL_SHORT_TEXTS = [
    "".join(chars)
    for length in range(6)
    for chars in itertools.product(" \v-éA", repeat=length)
]

# word:stem pairs derived from the published Porter2 rules.
EXPECTED_STEMS = """
    caresses:caress ponies:poni ties:tie gaps:gap gas:gas kiwis:kiwi this:this cried:cri
    running:run hoping:hope hopping:hop agreed:agre feed:feed luxuriated:luxuri sing:sing exceedingly:exceed
    happy:happi cry:cri say:say by:by saying:say youth:youth boy's:boy boys':boy 'tis:tis
    generously:generous communism:communism arsenal:arsenal consignment:consign knightly:knight
    conspiracy:conspiraci consolatory:consolatori constable:constabl knives:knive relational:relat
    hopefulness:hope formative:format electricity:electr adoption:adopt opinion:opinion controlling:control
    analogies:analog fluently:fluentli skies:sky dying:die news:news innings:inning proceeds:proceed only:onli
""".split()


@pytest.mark.parametrize(
    "word, expected", [pair.split(":") for pair in EXPECTED_STEMS] + [("", "")]
)
def test_stem(word, expected):
    assert stem(word) == expected


def test_stem_matches_sql_reference_on_stacked_suffixes(data_dir):
    roots = "b ab hop tray yy gener relat fill log 4x consist".split()
    suffixes = [
        "",
        *"s es ies ed eed ing ly y e l al ate ize ation ive ful ness ous ic ity able ent er ion".split(),
    ]
    words = sorted(
        {
            "".join(parts)
            for parts in itertools.product(roots, suffixes, suffixes, ["", "s", "ly"])
        }
    )
    sql = f"WITH texts AS (SELECT 1 AS id, '{' '.join(words)}' AS lyrics), {STEMS_CTE} SELECT word, stem FROM stemmed"
    expected = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    assert len(expected) > 15_000
    assert {word: stem(word) for word in expected} == expected


def test_cleanse_text(spark):
    cases = {
        "  Don't   stop, café_1! ": "Dont stop caf_1",
        "- a\nb -": " a\nb ",
        "?!": "",
        None: None,
    }
    assert apply_column_function(spark, tokens.cleanse_text, cases) == list(
        cases.values()
    )


def test_tokenization_and_stop_word_removal_match_mllib(spark):
    texts_df = spark.createDataFrame(
        [(text,) for text in [*ALL_SHORT_TEXTS, "The rain its RAIN dont"]],
        "text string",
    )
    expected_df = StopWordsRemover(inputCol="tokens", outputCol="kept").transform(
        Tokenizer(inputCol="text", outputCol="tokens").transform(texts_df)
    )
    tokens_match = tokens.tokenize("text") == F.col("tokens")
    filtered_tokens_match = tokens.remove_stop_words(
        "tokens", english_stop_words()
    ) == F.col("kept")
    assert expected_df.filter(~(tokens_match & filtered_tokens_match)).collect() == []


def test_text_stems_matches_chained_steps(spark):
    def apply_steps(text):
        return tokens.stem_tokens(
            tokens.remove_stop_words(tokens.tokenize(tokens.cleanse_text(text)), {"a"})
        )

    texts = [None, "Ponies\r\nRUNNING\x1c\x85 a\f\x00skies", *ALL_SHORT_TEXTS]
    assert apply_column_function(
        spark, lambda text: tokens.text_stems(text, {"a"}), texts
    ) == apply_column_function(spark, apply_steps, texts)


def test_word_count_ignores_punctuation(spark):
    assert apply_column_function(
        spark, tokens.word_count, ["- a-b\u00a0c é ... 'd'", "", "?!"]
    ) == [2, 0, 0]


def test_default_stop_words_match_stop_words_table(spark, data_dir):
    assert english_stop_words() == read_stop_words(spark, data_dir)
