import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.helpers import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    read_input_rows,
    add_conflicting_columns,
)
from versemill.llm import fingerprints


def reference_digests(text):
    paragraphs = {line.strip() for line in (text or "").encode().split(b"\n")} - {b""}
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph, 42), signed=True)
        for paragraph in paragraphs
    }


def numbered(start, end):
    return "\n".join(f"paragraph {n}" for n in range(start, end))


def compare_text_pairs(spark, pairs):
    versions_df = add_conflicting_columns(
        spark.createDataFrame(pairs, "old string, new string"), "removed", "likeness"
    )
    result = fingerprints.compare_versions(versions_df, "old", "new").collect()
    assert len(result) == len(pairs)
    for row in result:
        old = reference_digests(row.old)
        new = reference_digests(row.new)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    return result


def test_peeling_recovers_exact_diff_on_sample_data(spark, data_dir):
    texts = [text for (text,) in read_input_rows(data_dir, "documents", "text")]
    compare_text_pairs(
        spark,
        [*zip(texts, texts[1:]), *((text, text[: len(text) // 2]) for text in texts)],
    )


def test_table_size_scales_with_diff_size_not_text_length(spark):
    small_diff, large_diff = compare_text_pairs(
        spark,
        [
            (numbered(0, 50_000), numbered(2, 50_002)),
            (numbered(0, 20_000), numbered(15_000, 30_000)),
        ],
    )
    assert (
        small_diff.table_cells == fingerprints.TABLE_CELLS
        and large_diff.table_cells > 8_000
    )


def test_stored_fingerprints_recover_small_diff_and_return_null_for_large_diff(spark):
    pairs = [
        (numbered(0, 300), numbered(1, 302)),
        (numbered(0, 300), numbered(200, 500)),
        ("", ""),
    ]
    versions_df = spark.createDataFrame(pairs, "old string, new string")
    stored_df = spark.createDataFrame(
        versions_df.select(
            *(fingerprints.fingerprint(F.col(n)).alias(n) for n in ("old", "new"))
        ).toArrow()
    )
    small_diff, large_diff, empty_diff = (
        row[0]
        for row in stored_df.select(
            fingerprints.compare_fingerprints(stored_df.old, stored_df.new)
        ).collect()
    )
    assert (set(small_diff.removed), set(small_diff.added)) == (
        reference_digests(numbered(0, 1)),
        reference_digests(numbered(300, 302)),
    )
    assert (
        small_diff.likeness == pytest.approx(299 / 302)
        and large_diff is None
        and empty_diff.likeness == 1
    )


def test_handles_edge_case_rows(spark):
    assert_conflicting_columns_preserved(
        compare_text_pairs(
            spark,
            [
                (old, new)
                for old in (*BLANK_TEXTS, "a\na\nb")
                for new in (None, "b\r\n\n a")
            ],
        )
    )
    rows = [
        *enumerate(BLANK_TEXTS),
        (None, "a\nb"),
        (7, "a\nb"),
        (7, "a\nb"),
        (8, "b\na\na"),
        (9, "a\nB"),
    ]
    result = fingerprints.fingerprint_documents(
        add_conflicting_columns(documents(spark, rows), "fingerprint")
    ).collect()
    assert len(result) == len(rows)
    assert all(
        (a.fingerprint == b.fingerprint)
        == (reference_digests(a.text) == reference_digests(b.text))
        for a in result
        for b in result
    )


def test_handles_empty_input(spark):
    assert (
        compare_text_pairs(spark, [])
        == fingerprints.fingerprint_documents(documents(spark, [])).collect()
        == []
    )
