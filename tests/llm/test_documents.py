"""Test that operator results are joined back to documents on the minimal join key."""

import re

import pytest

from tests.comparison import capture_physical_plans
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    assert_same_tuples,
    add_conflicting_columns,
)
from versemill.llm import queries
from versemill.llm.documents import has_unique_ids
from versemill.llm.line_dedup import dedup_lines
from versemill.llm.simhash import drop_near_duplicates
from versemill.llm.substring_dedup import dedup_substrings

ROWS = [
    (-1, None),
    *(
        (n, f"{generate_text(40, n % 4)}\n{generate_text(60, 100 + n % 30)}")
        for n in range(40)
    ),
]
TEXT_SHUFFLE_PATTERN = r"\) Exchange\nInput .*\btext#"


@pytest.fixture(scope="module")
def bucketed(spark, tmp_path_factory):
    writer = add_conflicting_columns(documents(spark, ROWS)).write.bucketBy(8, "doc_id")
    writer.saveAsTable(
        "bucketed_documents", path=str(tmp_path_factory.mktemp("bucketed"))
    )
    return spark.table("bucketed_documents")


@pytest.mark.parametrize(
    "ids, unique", [([], True), ([1, 2], True), ([1, 1], False), ([1, None], False)]
)
def test_null_and_duplicate_ids_are_not_unique(spark, ids, unique):
    assert has_unique_ids(documents(spark, [(n, "") for n in ids])) == unique


@pytest.mark.parametrize(
    "operator", [dedup_lines, dedup_substrings, drop_near_duplicates]
)
def test_texts_bucketed_by_id_are_never_shuffled(
    spark, bucketed, as_if_large, monkeypatch, operator
):
    monkeypatch.setattr("versemill.llm.documents.MAX_BROADCAST_BYTES", 0)
    plans = "\n".join(
        capture_physical_plans(monkeypatch, lambda: operator(bucketed), "formatted")
    )
    assert ") Exchange" in plans and not re.search(TEXT_SHUFFLE_PATTERN, plans)

    joined_on_id = operator(bucketed).collect()
    joined_on_id_and_text = operator(
        add_conflicting_columns(documents(spark, [*ROWS, (None, "no id")]))
    ).collect()
    assert_same_tuples(
        joined_on_id, [row for row in joined_on_id_and_text if row.doc_id is not None]
    )
    assert_conflicting_columns_preserved(joined_on_id)


def test_substring_search_levels_reuse_one_text_shuffle(
    spark, data_dir, as_if_large, capsys
):
    result = queries.deduplicated_substrings(spark, data_dir)
    result.collect()
    result.explain("formatted")
    plan = capsys.readouterr().out
    final_exchange_ids = re.findall(
        r"- Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    assert (
        sum(
            bool(re.search(rf"\({node_id}{TEXT_SHUFFLE_PATTERN}", plan))
            for node_id in set(final_exchange_ids)
        )
        == 1
    )
