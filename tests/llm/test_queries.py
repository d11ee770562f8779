"""Compare the predefined queries with reference SQL and check the physical plans of those that must stay in the JVM."""

import re

import pytest

from tests.comparison import assert_matches_sql, capture_physical_plans
from tests.llm.helpers import assert_same_tuples
from versemill.llm import fingerprints, queries, queries_sql


def compared_halves(spark, data_dir):
    docs = queries.read(spark, data_dir, "documents").selectExpr(
        "text", "left(text, 500) AS shorter"
    )
    return fingerprints.compare_versions(
        fingerprints.fingerprint_documents(docs), "text", "shorter"
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES_SQL),
        (queries.deduplicated_substrings, queries_sql.DEDUPLICATED_SUBSTRINGS_SQL),
    ],
    ids=["lines", "substrings"],
)
def test_query_matches_sql(spark, data_dir, query, sql):
    create_view_sql = f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet';"
    assert_matches_sql(query(spark, data_dir), create_view_sql + sql, data_dir)


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.personal_data, compared_halves]
)
def test_plans_avoid_python_workers_and_cross_joins(
    spark, data_dir, monkeypatch, query
):
    plans = "\n".join(
        capture_physical_plans(monkeypatch, lambda: query(spark, data_dir))
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|CartesianProduct|NestedLoopJoin", plans
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.deduplicated_substrings,
        queries.near_duplicate_groups,
        queries.archived_pages,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_dir, as_if_large, query
):
    result = query(spark, data_dir)
    expected = result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_tuples(result.collect(), expected)
