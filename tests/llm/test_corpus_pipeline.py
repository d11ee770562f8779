import pytest

import corpus_pipeline
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    read_input_rows,
    generate_text,
    assert_same_tuples,
    add_conflicting_columns,
)
from tests.llm.test_bpe import tiktoken_encode
from versemill.llm import queries
from versemill.runtime import materialize_as_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BOILERPLATE = generate_text(12, -1)
ITEM = generate_text(25, -2)


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    labels = [(n, int(n >= 100)) for n in (*range(60), *range(100, 112))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


def test_each_stage_removes_only_targeted_content(spark, side_tables):
    clean = [
        *((n, generate_text(60, n)) for n in range(60)),
        (None, generate_text(60, 60)),
        (61, None),
        (62, generate_text(150_000, 62)),
    ]
    # "zorblax" is a made-up insult.
    toxic = [(n, f"{generate_text(60, n)} zorblax") for n in range(100, 115)]
    with_boilerplate = [
        (n, f"{generate_text(60, n)}\n{BOILERPLATE}") for n in range(200, 205)
    ]
    line_deduped = [
        *((n, generate_text(60, n)) for n in range(200, 204)),
        with_boilerplate[-1],
    ]
    duplicates = [(300, generate_text(60, 200)), clean[0], (301, "")]
    leaks = [(400, f"{generate_text(30, 400)} {ITEM}")]
    rows = [
        (n, text, None, "web", text and len(text) or 0)
        for n, text in clean + toxic + with_boilerplate + duplicates + leaks
    ]
    docs = input_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "n_dropped",
        "kept_text",
        "fingerprint",
        "leaks",
    )
    expected_by_stage = [
        with_boilerplate + duplicates + leaks,
        line_deduped + duplicates + leaks,
        line_deduped + leaks,
        line_deduped,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize_as_table(stage(spark, docs, side_tables), name)
        assert docs.dtypes == input_df.dtypes
        result = docs.collect()
        assert_same_tuples([row[:2] for row in result], clean + expected)
        assert all(
            row.n_chars == len(row.text or "") and row.kept_text == "kept_text"
            for row in result
        )
        assert_conflicting_columns_preserved(result)
    tokenized_df = corpus_pipeline.STAGES[-1][1](spark, docs, side_tables).select(
        "doc_id", "token_ids"
    )
    assert_same_tuples(
        tokenized_df.collect(),
        [(n, tiktoken_encode(text or "")) for n, text in clean + line_deduped],
    )


def test_each_stage_handles_empty_input(spark, side_tables):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), side_tables
            ).collect()
            == []
        )


def test_pipeline_deduplicates_and_filters_sample_data(spark, data_dir):
    result = (
        corpus_pipeline.run(spark, data_dir)
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    retained_ids = {row.doc_id for row in result}
    toxic_ids = {
        doc_id
        for doc_id, label in read_input_rows(data_dir, "labels", "doc_id", "toxic")
        if label
    }
    assert len({row.decoded_sha256 for row in result}) == len(result)
    assert len(result) > 0.7 * queries.read(spark, data_dir, "documents").count()
    assert len(retained_ids & toxic_ids) < 0.15 * len(toxic_ids)
