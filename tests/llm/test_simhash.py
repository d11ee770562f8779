import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.helpers import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    read_input_rows,
    generate_text,
    assert_same_tuples,
    add_conflicting_columns,
)
from versemill.llm import components, queries, simhash


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    edges = [
        (a, ids[b])
        for a, value in zip(ids, fingerprints)
        for b in np.flatnonzero(np.bitwise_count(fingerprints ^ value) < 4)
    ]
    group_ids = reference_components(ids, edges)
    return [
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for doc_id, value in zip(ids, fingerprints.tolist())
    ]


def test_groups_match_brute_force_on_sample_data(spark, larger_dir):
    expected = brute_force_groups(
        read_input_rows(larger_dir, "documents", "doc_id", "text")
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_tuples(
        queries.near_duplicate_groups(spark, larger_dir).collect(), expected
    )


@pytest.mark.parametrize("distance, tile_size", [(3, 1024), (3, 4), (1, 16), (6, 16)])
def test_anchor_blocking_matches_brute_force_components(
    spark, as_if_large, distance, tile_size
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(200)] + [0, 2**64 - 1]
    values = {
        *centres,
        *(
            flip_random_bits(centre, distance + n % 2)
            for n, centre in enumerate(centres)
        ),
    }
    values |= {
        flip_random_bits(centres[0], rng.randint(1, distance + 1)) for _ in range(150)
    }
    signed_values = np.array(list(values), np.uint64).view(np.int64).tolist()
    expected_edges = [
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    edges_df = simhash.build_fingerprint_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed_values})),
        distance,
        tile_size,
    )
    assert reference_components(
        signed_values, edges_df.collect()
    ) == reference_components(signed_values, expected_edges)


def test_skewed_anchor_is_repartitioned_by_tile(spark, capsys):
    simhash.build_fingerprint_edges(spark.range(100).toDF("fingerprint")).explain()
    assert re.search(
        r"Exchange hashpartitioning\(anchor#\w+, row#\w+, column#",
        capsys.readouterr().out,
    )


def test_connected_components_on_long_paths_and_star_graph(spark, as_if_large):
    nodes = random.Random(1).sample(range(-1000, 1000), 900)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *zip(nodes[300:399], nodes[301:400]),
        *((nodes[400], n) for n in nodes[401:]),
    ]
    table = pa.table(
        {"node": list(map(max, edges * 2)), "root": list(map(min, edges * 2))}
    )
    actual = components.connected_components(
        spark.createDataFrame(table).repartition(5)
    ).collect()
    assert_same_tuples(
        actual,
        [
            (node, root)
            for node, root in reference_components(nodes, edges).items()
            if node != root
        ],
    )


def test_handles_edge_case_rows(spark, as_if_large):
    long_text = generate_text(200_000, 1)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (7, "One TWO"),
        (8, "one\ttwo"),
        (9, "É"),
        (10, "é"),
        (11, "a b c d"),
    ]
    rows += [(20 + n, text) for n, text in enumerate(BLANK_TEXTS)]
    non_unique_id_rows = [
        (7, "One TWO"),
        (9, "another text"),
        (None, "one two"),
        (None, "no id"),
        (None, "NO ID"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows + non_unique_id_rows), "fingerprint", "given_id"
    )
    groups = simhash.find_near_duplicate_groups(docs).collect()
    expected = [
        (doc_id, f"{reference_fingerprint(text):016x}", group_id)
        for (doc_id, text), group_id in zip(non_unique_id_rows, [7, 9, 7, None, None])
    ]
    assert_same_tuples(
        [(row[0], f"{row[1] % 2**64:016x}", row[2]) for row in groups],
        brute_force_groups(rows) + expected,
    )

    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    result = deduped_df.collect()
    assert_same_tuples(
        [(row.doc_id,) for row in result],
        [(n,) for n in (3, 7, 9, 9, 10, 11, 20, None)],
    )
    assert_conflicting_columns_preserved(result)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
