import hashlib
import itertools
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    read_input_rows,
    generate_text,
    assert_same_tuples,
    add_conflicting_columns,
)
from versemill.llm import bpe, queries

VOCABULARY = queries.load_default_vocabulary()


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


tiktoken_encode = make_tiktoken_encoder(VOCABULARY.ranks)


def test_round_trip_matches_tiktoken_on_sample_data(spark, data_dir):
    def build_expected_row(doc_id, text):
        ids = tiktoken_encode(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(s.encode()).hexdigest()
                for s in (" ".join(map(str, ids)), text)
            ),
        )

    rows = read_input_rows(data_dir, "documents", "doc_id", "text")
    assert_same_tuples(
        queries.token_round_trip(spark, data_dir).collect(),
        [build_expected_row(*row) for row in rows],
    )


# Libraries disagree on characters added in the latest Unicode versions.
ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cn", "Cs"])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(ASSIGNED_CHARACTERS | st.sampled_from(" \n\x1c\x85'sthe漢😀 ")),
        max_size=4,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(texts):
    ids = VOCABULARY.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(tiktoken_encode, texts))
    assert VOCABULARY.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_join_matches_tiktoken_at_every_split_with_random_ranks(seed):
    rng = random.Random(seed)
    words = [
        bytes(word)
        for length in range(2, 6)
        for word in itertools.product(b"ab", repeat=length)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([n]) for n in range(256)), *rng.sample(words, 35)]
        )
    }
    encoder = bpe.TreeEncoder(ranks)
    data = bytes(rng.choices(b"aab", k=80))
    expected = make_tiktoken_encoder(ranks)(data.decode())
    for split_index in range(len(data) + 1):
        joined = encoder.join(
            encoder.reduce(data[:split_index]), encoder.reduce(data[split_index:])
        )
        assert [ranks[token] for token in joined] == expected


def test_handles_edge_case_rows(spark):
    texts = [
        *BLANK_TEXTS,
        "<|endoftext|>",
        "a" * 20_001,
        " " * 5_000 + "x",
        generate_text(4_000, 1).replace(" ", ""),
        generate_text(100_000, 2),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "<|endoftext|>"), (4, "other")]
    docs = add_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    result = bpe.decode_ids(bpe.encode_texts(docs, VOCABULARY), VOCABULARY).collect()
    expected = [
        (doc_id, tiktoken_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_tuples(
        [(row.doc_id, row.token_ids, bytes(row.decoded)) for row in result], expected
    )
    assert_conflicting_columns_preserved(result)
    assert_same_tuples(bpe.round_trip(docs, VOCABULARY).collect(), expected)


def test_unknown_ids_decode_to_null():
    ids = pa.array([None, [], [64], [64, -1], [50_256], [None]], pa.list_(pa.int32()))
    assert VOCABULARY.decode(ids).to_pylist() == [b"", b"", b"a", None, None, None]


def test_each_text_is_encoded_once(spark, data_dir):
    encoded_df = bpe.encode_texts(
        queries.read(spark, data_dir, "documents"), VOCABULARY
    )
    plan = (
        bpe.decode_ids(encoded_df, VOCABULARY)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("coalesce(text") == 1


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_handles_empty_input(spark):
    assert (
        bpe.decode_ids(
            bpe.encode_texts(documents(spark, []), VOCABULARY), VOCABULARY
        ).collect()
        == []
    )
    assert bpe.round_trip(documents(spark, []), VOCABULARY).collect() == []
