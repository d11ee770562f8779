import random
import re

import numpy as np
import pytest

from tests.llm.helpers import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    read_input_rows,
    generate_text,
    assert_same_tuples,
    add_conflicting_columns,
)
from versemill.llm import decontamination, queries
from versemill.llm.edit_distance import find_closest_substrings


def benchmark(spark, items):
    return documents(spark, items).toDF("item_id", "text")


def substring_edit_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_token in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (pattern_token != text_token),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for i in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[i : i + 1] = rng.choice([[], ["changed"], ["added", words[i]]])
    return words


def test_leaks_match_brute_force_on_sample_data(spark, data_dir):
    docs, items = (
        {
            key: re.findall(r"[^\W_]+", text.lower())
            for key, text in read_input_rows(data_dir, table, id_column, "text")
        }
        for table, id_column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = []
    for doc_id, words in docs.items():
        doc_vocab = set(words)
        for item_id, item in items.items():
            # Each word missing from the document costs an edit, so this lower bound skips most slow comparisons.
            max_edits = len(item) // 5
            if (
                sum(word not in doc_vocab for word in item) <= max_edits
                and (edits := substring_edit_distance(item, words)) <= max_edits
            ):
                expected.append((doc_id, item_id, edits))
    result = queries.benchmark_leaks(spark, data_dir).collect()
    assert len(result) == len(docs) and len(expected) > 10
    assert_same_tuples(
        [
            (row.doc_id, leak.item_id, leak.edits)
            for row in result
            for leak in row.leaks
        ],
        expected,
    )


def test_meets_target_recall_at_edit_limit_without_false_positives(spark):
    rng = random.Random(1)
    items = [
        generate_text(rng.choice([rng.randint(5, 64), rng.randint(5, 200)]), n).split()
        for n in range(300)
    ]
    texts = [
        f"{generate_text(n % 40, -n - 1)} {' '.join(apply_random_edits(item, len(item) // 5 + extra_edits, rng))} {generate_text(n % 7, 999)}"
        for extra_edits in (0, 2)
        for n, item in enumerate(items)
    ]
    distances = [
        substring_edit_distance(items[n % 300], text.split())
        for n, text in enumerate(texts)
    ]
    expected = {
        (n, n % 300, edits)
        for n, edits in enumerate(distances)
        if edits <= len(items[n % 300]) // 5
    }
    benchmark_df = benchmark(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    result = decontamination.find_leaks(
        documents(spark, list(enumerate(texts))),
        benchmark_df,
        passage_words=None,
        block_bytes=50_000,
    ).collect()
    actual = {
        (row.doc_id, leak.item_id, leak.edits) for row in result for leak in row.leaks
    }
    assert actual <= expected and len(actual) >= decontamination.TARGET_RECALL * len(
        expected
    )


def test_partial_leak_requires_thirteen_consecutive_words(spark):
    item = generate_text(212, 1).split()
    rows = [
        (
            num_words,
            " ".join(
                [
                    generate_text(9, -start),
                    *item[start : start + num_words],
                    generate_text(9, 999),
                ]
            ),
        )
        for num_words in (12, 13)
        for start in range(200)
    ]
    result = decontamination.find_leaks(
        documents(spark, rows), benchmark(spark, [(1, " ".join(item))])
    ).collect()
    assert {(row.doc_id, leak.is_partial) for row in result for leak in row.leaks} == {
        (13, True)
    }
    assert len(result) >= decontamination.TARGET_RECALL * 200


def test_ignores_incidental_matches_of_short_items(spark):
    items = benchmark(
        spark, [(1, "The"), (2, "none of the above"), (3, "who wrote the tenth letter")]
    )
    clean = [
        (1, f"the {generate_text(30, 1)}"),
        (2, f"{generate_text(5, 2)} none of the above"),
    ]
    contaminated = [
        (3, "Answer: none of the above."),
        (4, f"{generate_text(30, 4)} who wrote the tenth letter"),
    ]
    assert_same_tuples(
        decontamination.drop_contaminated(
            documents(spark, clean + contaminated), items
        ).collect(),
        clean,
    )


def test_closest_substrings_match_reference_edit_distance():
    rng = np.random.default_rng(0)
    patterns = rng.integers(3, size=(200, 7))
    regions = rng.integers(3, size=(200, 15))
    for pattern, region, edits, start, end in zip(
        patterns, regions, *find_closest_substrings(patterns, regions)
    ):
        assert (
            edits
            == substring_edit_distance(pattern, region)
            == substring_edit_distance(pattern, region[start:end])
        )


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_handles_edge_case_rows(spark, as_if_large, monkeypatch, broadcast_limit):
    monkeypatch.setattr("versemill.llm.documents.MAX_BROADCAST_BYTES", broadcast_limit)
    item = generate_text(20, 1)
    first_half = " ".join(item.split()[:10])
    second_half = " ".join(item.split()[10:])
    items = benchmark(
        spark, [(1, item), (1, item), (None, "xyzzy"), (2, None), (3, "?!"), (4, "")]
    )
    clean = [
        *enumerate(BLANK_TEXTS),
        (5, first_half),
        (6, second_half),
        (7, generate_text(50, 2)),
        (None, generate_text(50, 3)),
    ]
    contaminated = [
        (7, f"{item} {item}"),
        (8, item.upper().replace(" ", ",\n")),
        (None, "a xyzzy"),
        (9, item),
        (9, item),
    ]
    contaminated.append((10, f"{generate_text(400_000, 4)} “{item}”"))
    docs = add_conflicting_columns(
        documents(spark, clean + contaminated, 1), "leaks", "is_contaminated"
    )
    result = decontamination.mark_leaks(docs, add_conflicting_columns(items)).collect()
    assert_same_tuples([row[:2] for row in result if row.is_contaminated], contaminated)
    assert_conflicting_columns_preserved(result)
    spans = {
        row.doc_id: list(map(tuple, row.leaks)) for row in result if row.is_contaminated
    }
    assert (spans[7], spans[10], spans[None]) == (
        [(1, False, 0, 0, 20)],
        [(1, False, 0, 400_000, 400_020)],
        [(None, False, 0, 1, 2)],
    )
    retained_rows = decontamination.drop_contaminated(docs, items).collect()
    assert_same_tuples(
        [(*row[:2], row.leaks) for row in retained_rows],
        [(*row, "leaks") for row in clean],
    )


def test_handles_empty_input(spark):
    assert (
        decontamination.mark_leaks(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert decontamination.mark_leaks(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).first()[2:] == ([], False)
