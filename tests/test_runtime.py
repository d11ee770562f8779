"""Tests for work folders, repartitioning, concurrency, and collect and broadcast size limits."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.comparison import write_parquet_table
from versemill import runtime
from versemill.functions.genres import Genres
from versemill.operators.embedding import BROADCAST_LIMIT_SETTING, WordVectors
from versemill.sources.tables import (
    DICTIONARY_LIMIT_SETTING,
    MAX_DICTIONARY_ROWS,
    read_stop_words,
)


def test_work_folders_use_session_checkpoint_dir(spark, tmp_path):
    runtime.get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    first, second = (runtime.new_work_folder(session, "job") for _ in range(2))
    assert first != second and first.startswith(f"{tmp_path}/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(stub_session)


def test_only_small_scans_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    large_df = spark.range(100, numPartitions=parallelism)
    assert runtime.repartition_small_scan(large_df) is large_df
    assert (
        runtime.repartition_small_scan(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, [spark.range(size).count for size in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ValueError):
        runtime.run_concurrently(spark, [partial(int, "not a number")])


@pytest.mark.parametrize("limit, is_joined", [(1_200, False), (1_199, True)])
def test_word_vectors_are_broadcast_only_within_size_limit(
    spark, configure, capsys, limit, is_joined
):
    configure(BROADCAST_LIMIT_SETTING, str(limit))
    word = F.col("id").cast("string")
    vector = F.array(F.col("id"), F.col("id")).cast("array<float>")
    vectors = WordVectors(
        spark.range(1000, 1100).select(word.alias("word"), vector.alias("vector")), 2
    )
    vectors.embed(spark.range(5), F.array(word), ["id"]).explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == is_joined


def test_oversized_dictionary_is_rejected_unless_limit_is_raised(
    spark, tmp_path, configure
):
    write_parquet_table(
        tmp_path / "stop_words.parquet",
        "stop_words",
        [(str(n),) for n in range(MAX_DICTIONARY_ROWS + 1)],
    )
    with pytest.raises(ValueError, match="more than"):
        read_stop_words(spark, str(tmp_path))
    configure(DICTIONARY_LIMIT_SETTING, str(MAX_DICTIONARY_ROWS + 1))
    assert len(read_stop_words(spark, str(tmp_path))) == MAX_DICTIONARY_ROWS + 1


@pytest.mark.parametrize("labels", [{"pop": 0, "unknown": 2}, {"pop": 0, "rock": 1}])
def test_labels_must_be_contiguous_and_include_unknown(labels):
    with pytest.raises(ValueError):
        Genres.from_rows(
            Row(genre=genre, label=label) for genre, label in labels.items()
        )
