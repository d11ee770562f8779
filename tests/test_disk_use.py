"""Tests for disk usage during training and cleanup of temporary files."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.toy_corpus import make_toy_songs
from versemill import runtime
from versemill.operators import embedding
from versemill.operators.embedding import BROADCAST_LIMIT_SETTING, WordVectors


@pytest.fixture(scope="module")
def songs(spark):
    return make_toy_songs(spark)


def list_checkpoints(spark):
    runtime.get_shared_folder(spark)
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*"))


def list_shuffle_files(spark):
    folders = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path for folder in folders for path in Path(folder).glob("*/shuffle_*.data")
    }


def list_temp_files(spark):
    return list_shuffle_files(spark) | {
        path for folder in list_checkpoints(spark) for path in folder.glob("part-*")
    }


def test_workspace_removes_only_its_own_checkpoints(spark):
    external_df = runtime.materialize(spark.range(10))
    checkpoints_before = list_checkpoints(spark)
    shuffle_files_before = list_shuffle_files(spark)
    with runtime.ScopedWorkspace() as workspace:
        repartitioned_df = external_df.repartition(3)
        assert (
            len(workspace.materialize(repartitioned_df).collect())
            == len(workspace.materialize(external_df).collect())
            == 10
        )
        assert (
            len(list_checkpoints(spark) - checkpoints_before) == 2
            and list_shuffle_files(spark) <= shuffle_files_before
        )
    assert (
        list_checkpoints(spark) <= checkpoints_before
        and len(external_df.collect()) == len(repartitioned_df.collect()) == 10
    )


def test_words_common_to_all_blocks_skip_salted_lookup(spark, configure, monkeypatch):
    word = F.col("id").cast("string")
    vector = F.array(F.col("id"), F.lit(1)).cast("array<float>")
    vectors_df = spark.range(1000).select(word.alias("word"), vector.alias("vector"))
    songs = spark.range(100, 400, numPartitions=6)
    words = F.array(F.lit("1"), F.lit("2"), F.lit("unknown"), word)
    original_lookup = embedding.salted_lookup
    looked_up_words = []

    def lookup_spy(df, *args, **kwargs):
        looked_up_words.extend(
            int(row.word) for row in df.collect() if row.word.isdigit()
        )
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(embedding, "salted_lookup", lookup_spy)
    configure(BROADCAST_LIMIT_SETTING, "1000")
    embedded = sorted(WordVectors(vectors_df, 2).embed(songs, words, ["id"]).collect())
    assert embedded == [
        (song_id, 3, [(song_id + 3) / 4, 0.75]) for song_id in range(100, 400)
    ]
    assert sorted(looked_up_words) == list(range(100, 400))


def test_workspace_cache_removes_shuffle_files_and_survives_block_loss(spark):
    def get_persistent_rdds():
        return dict(spark.sparkContext._jsc.getPersistentRDDs())

    rdds_before = get_persistent_rdds()
    shuffle_files_before = list_shuffle_files(spark)
    with runtime.ScopedWorkspace() as workspace:
        cached_df = workspace.cache(spark.range(100).repartition(3))
        first_read = cached_df.collect()
        assert (
            sorted(first_read) == spark.range(100).collect()
            and list_shuffle_files(spark) <= shuffle_files_before
        )
        [rdd_id] = get_persistent_rdds().keys() - rdds_before.keys()
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master().removeRdd(
            rdd_id, True
        )
        assert cached_df.collect() == first_read
    assert rdd_id not in get_persistent_rdds()


def test_broadcast_vectors_are_excluded_from_shuffle(spark, configure, monkeypatch):
    word = F.col("id").cast("string")
    vector = F.array(F.col("id"), F.lit(1)).cast("array<float>")
    vectors_df = spark.range(1000).select(word.alias("word"), vector.alias("vector"))
    songs = spark.range(100, 400, numPartitions=6)
    words = F.array(F.lit("0"), word)
    original_lookup = embedding.salted_lookup
    shuffled_words = []

    def lookup_spy(df, lookup_df, *args, **kwargs):
        shuffled_words.extend(int(row.word) for row in lookup_df.collect())
        return original_lookup(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(embedding, "salted_lookup", lookup_spy)
    configure(BROADCAST_LIMIT_SETTING, "1000")
    embedded = sorted(WordVectors(vectors_df, 2).embed(songs, words, ["id"]).collect())
    assert embedded == [(song_id, 2, [song_id / 2, 1.0]) for song_id in range(100, 400)]
    assert sorted(shuffled_words) == list(range(1, 1000))


def test_workspace_removes_only_its_own_tables(spark):
    external_df = runtime.materialize_as_table(spark.range(10), "numbers")
    with runtime.ScopedWorkspace() as workspace:
        stored_df = workspace.store(external_df, "numbers")
        part_files = [Path(urlparse(uri).path) for uri in stored_df.inputFiles()]
        assert len(stored_df.collect()) == 10
    assert (
        part_files
        and not any(path.exists() for path in part_files)
        and len(external_df.collect()) == 10
    )
