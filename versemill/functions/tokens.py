"""Text preprocessing for the genre model: cleansing, tokenization, stop word removal and stemming."""

import string
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from versemill.functions import arrays
from versemill.functions.porter2 import stem
from versemill.runtime import apply_arrow_udf

# An explicit character class behaves the same in Java and Arrow, and Java matches it with a single table lookup.
_PUNCTUATION = f"[^{string.ascii_letters}{string.digits}_{string.whitespace}]+"


def strip_punctuation(text: Column | str) -> Column:
    """Trim spaces, then keep only ASCII letters, digits, underscores and ASCII whitespace."""
    return F.regexp_replace(F.trim(text), _PUNCTUATION, "")


def cleanse_text(text: Column | str) -> Column:
    """Strip punctuation and replace each run of two or more whitespace characters with a space."""
    return F.regexp_replace(strip_punctuation(text), r"\s{2,}", " ")


def tokenize(text: Column | str) -> Column:
    """Lowercase and split on each whitespace character, dropping trailing empty tokens.

    Leading whitespace or an empty string produces an empty token, matching MLlib's ``Tokenizer``.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(r"\S+|(?<!\S)(?=\s++\S)|\A\z"), 0)


def word_count(text: Column | str) -> Column:
    """Count the words that remain after stripping punctuation."""
    return F.regexp_count(text, F.lit(r"\w\S*+"))


def remove_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words from lowercase tokens, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(sorted(stop_words)))


def stem_tokens(tokens: Column | str) -> Column:
    """Replace each lowercase token with its Porter2 stem."""

    def stem_batch(token_lists: pa.Array) -> pa.Array:
        return _stem_lists(
            *arrays.flatten(token_lists), token_lists.is_null(), frozenset()
        )

    return apply_arrow_udf(stem_batch, "array<string>", tokens)


def text_stems(text: Column | str, stop_words: Collection[str]) -> Column:
    """Cleanse, tokenize, remove stop words and stem in a single Arrow UDF.

    Equivalent to chaining the four functions, but over twice as fast: each text is sent to the Python worker as
    a single string, and only the distinct words in a batch are looked up and stemmed.
    """
    stop_word_set = frozenset(stop_words)

    def stem_batch(texts: pa.Array) -> pa.Array:
        return _stem_lists(*split_words(texts), texts.is_null(), stop_word_set)

    return apply_arrow_udf(stem_batch, "array<string>", text)


def word_stems(text: Column | str, stop_words: Collection[str]) -> Column:
    """Return ``text_stems`` without empty tokens, for use in word counts."""
    return text_stems(text, {*stop_words, ""})


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a batch's flattened tokens and row offsets. Arrow equivalent of ``tokenize(cleanse_text(...))``."""
    cleansed = pc.ascii_lower(
        pc.replace_substring_regex(pc.ascii_trim(texts, " "), _PUNCTUATION, "")
    )
    trimmed = pc.ascii_rtrim_whitespace(cleansed)
    is_blank = pc.and_(pc.equal(trimmed, ""), pc.not_equal(cleansed, ""))
    return arrays.flatten(
        pc.ascii_split_whitespace(pc.if_else(is_blank, None, trimmed))
    )


def _stem_lists(
    tokens: pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array,
    stop_words: frozenset[str],
) -> pa.Array:
    encoded = tokens.dictionary_encode(null_encoding="encode")
    distinct_words = encoded.dictionary.to_pylist()
    stems = pa.array([word and stem(word) for word in distinct_words], pa.string())
    keep_mask = np.array([word not in stop_words for word in distinct_words], bool)[
        encoded.indices.to_numpy()
    ]
    return arrays.to_lists(
        stems.take(encoded.indices.filter(keep_mask)),
        arrays.counts_to_offsets(keep_mask)[offsets],
        null_mask,
    )
