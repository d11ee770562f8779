"""Tests for word vector training and averaging."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.toy_corpus import PREPARATION, make_toy_songs
from versemill.functions.arrays import sum_segments
from versemill.operators.embedding import WordVectors


@pytest.fixture(scope="module")
def examples(spark):
    return PREPARATION.examples(make_toy_songs(spark, 900)).cache()


@pytest.fixture(scope="module")
def counts(examples):
    return Counter(stem for row in examples.collect() for stem in row.stems if stem)


def test_out_of_vocabulary_words_count_as_zero_vectors(spark, either_lookup):
    vectors_df = spark.createDataFrame(
        [("a", [3.0, 0.0]), ("b", [0.0, 6.0])], "word string, vector array<float>"
    )
    word_lists = [
        ["a", "b", "a"],
        ["", "b", "other"],
        [],
        None,
        ["other"],
        ["a"] * 200_000,
    ]
    songs_df = spark.createDataFrame(
        list(enumerate(word_lists)), "id int, words array<string>"
    )
    zeros = [0.0, 0.0]
    expected = [
        (3, [2.0, 2.0]),
        (1, [0.0, 2.0]),
        (0, zeros),
        (0, zeros),
        (0, zeros),
        (200_000, [3.0, 0.0]),
    ]
    embedded_df = WordVectors(vectors_df, 2).embed(songs_df, F.col("words"), ["id"])
    assert_same_rows(
        embedded_df, [(song_id, *row) for song_id, row in enumerate(expected)]
    )


@pytest.mark.parametrize("width", [2, 9, 500])
def test_segment_sums_are_independent_of_other_segments(width):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(50, width))
    segment = rng.integers(50, size=300)
    isolated_sum = sum_segments(matrix, np.array([0, 300]), segment)
    batched_sums = sum_segments(
        matrix,
        np.array([0, 7, 307, 307, 607]),
        np.concatenate([segment[:7], segment, segment]),
    )
    assert (batched_sums[[1, 3]] == isolated_sum).all() and not batched_sums[2].any()
    np.testing.assert_allclose(isolated_sum[0], matrix[segment].sum(0))
