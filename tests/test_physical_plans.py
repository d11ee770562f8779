"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest

from tests.comparison import capture_physical_plans
from versemill.plans import collection, corpus, deliveries, scoring, text, tuning

pytestmark = pytest.mark.usefixtures("shuffled_joins")


@pytest.fixture
def shuffled_joins(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query):
        query(spark, odd_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, odd_dir, monkeypatch):
    """Return a function that captures a query's final plan and those of its writes, checkpoints and collects."""
    return lambda query: "\n".join(
        capture_physical_plans(monkeypatch, lambda: query(spark, odd_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        collection.attach_lyrics,
        collection.collect_first_hits,
        collection.fill_lyrics_from_pages,
        corpus.dedup_title,
        tuning.compare_grid_points,
        tuning.confidence_thresholds,
        tuning.confusion_matrix,
        tuning.genre_roc_auc,
    ],
)
def test_no_cross_joins_or_row_at_a_time_python_udfs(all_plans_of, query):
    plans = all_plans_of(query)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
    # Replicating every row to every tile with explode is effectively a cross join.
    assert not re.search(
        r"Generate explode\((\[|org.apache)[^)]*\), \[[^]]*vector#", plans
    )


@pytest.mark.parametrize(
    "query", [corpus.clean_raw_songs, collection.collect_new_songs]
)
def test_deduplication_shuffles_lyrics_only_to_fetch_retained_rows(
    spark, odd_dir, monkeypatch, query
):
    plans = capture_physical_plans(
        monkeypatch, lambda: query(spark, odd_dir), "formatted"
    )
    shuffle_inputs = [
        re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan) for plan in plans
    ]
    dedup_inputs, fetch_inputs = [
        inputs
        for inputs in shuffle_inputs
        if any("lyrics" in columns or "text#" in columns for columns in inputs)
    ]
    assert not any("lyrics#" in columns for columns in dedup_inputs)
    assert sum("lyrics#" in columns for columns in fetch_inputs) == 1


@pytest.mark.parametrize(
    "query", [corpus.build_corpus, text.vocabulary_counts, collection.select_tracks]
)
def test_global_ordering_does_not_shuffle_rows_to_single_partition(all_plans_of, query):
    for child_node in re.findall(
        r"Exchange SinglePartition.*\n(.*)", all_plans_of(query)
    ):
        assert re.search(r"Aggregate\(keys?=\[(_range#|_run#|\])", child_node)


@pytest.mark.parametrize(
    "query",
    [
        collection.flatten_tracks,
        corpus.normalize_lyrics,
        deliveries.infer_csv_schema,
        text.remove_stop_words,
    ],
)
def test_parsing_and_cleaning_stay_in_the_jvm(plan_of, query):
    assert not re.search("Python|InArrow", plan_of(query))


@pytest.mark.parametrize(
    "query", [scoring.evaluate_saved_model, scoring.worst_mistakes]
)
def test_scoring_evaluates_arrow_udf_once(plan_of, query):
    assert plan_of(query).count("ArrowEvalPython") == 1


def test_each_search_page_is_parsed_once(plan_of):
    assert plan_of(collection.flatten_tracks).count("from_json") == 1


@pytest.mark.parametrize(
    "query", [corpus.release_year, corpus.source_overlap, corpus.title_collisions]
)
def test_unused_lyrics_column_is_pruned(plan_of, query):
    assert not re.search("ReadSchema.*lyrics", plan_of(query))


def test_duplicates_are_partially_aggregated_before_shuffle(plan_of):
    assert re.search(
        r"Exchange hashpartitioning\(lyrics.*\n.*partial_min_by",
        plan_of(corpus.dedup_text),
    )
