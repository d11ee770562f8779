"""Tests for stored tables and corpora: atomic batch commits, idempotency and failure recovery."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import BIG_ID
from versemill.jobs.stored_corpus import IncrementalCorpus, UpsertedCorpus
from versemill.operators.corpus import SONG_COLUMNS
from versemill.plans.corpus_sql import CLEANED_SONGS_SQL, UPSERTED_CORPUS_SQL
from versemill.sources import files
from versemill.sources.buckets import BucketedTable
from versemill.sources.stored import StoredTable
from versemill.sources.tables import read_table
from versemill.streaming.base import sum_by


@pytest.fixture
def stopped(monkeypatch):
    """Return a function that runs a step and makes it fail after writing its data but before its commit marker."""

    def failing_create(*_):
        raise OSError("stopped for the test")

    def run(step, *args):
        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(files, "create", failing_create)
            step(*args)

    return run


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path, stopped):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.add(spark.range(2), "run-1")
    stopped(table.add, spark.range(5, 7), "1")
    assert_same_rows(table.read(), [(0,), (1,)])
    assert table.add(spark.range(5, 7), "1") and not table.add(spark.range(9), "run-1")
    assert table.batches() == ["run-1", "1"]
    assert_same_rows(table.read(), [(0,), (1,), (5,), (6,)])


def test_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="not usable"):
        StoredTable(spark, str(tmp_path)).add(spark.range(1), "../elsewhere")


@pytest.mark.parametrize(
    "combine", [None, lambda df: sum_by(df, "id")], ids=["append", "upsert"]
)
def test_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path, combine):
    table = StoredTable(spark, str(tmp_path), combine, fan_in=2)
    for batch, expected_parts in enumerate([1, 1, 2, 1, 2, 2, 3], 1):
        table.add(
            spark.range(batch, numPartitions=1).withColumn("n", F.lit(1)), str(batch)
        )
        assert (
            len({path.split("/")[-2] for path in table.read().inputFiles()})
            == expected_parts
        )
    totals_df = table.read() if combine else sum_by(table.read(), "id")
    assert_same_rows(totals_df, [(key, 7 - key) for key in range(7)])


@pytest.mark.parametrize("ends", [(21, 23, 25, BIG_ID), (-BIG_ID, 5, 30, BIG_ID)])
def test_incremental_corpus_matches_full_rebuild_for_any_batch_boundaries(
    spark, odd_dir, tmp_path, stopped, ends
):
    base_df = read_table(spark, odd_dir, "base_songs")
    raw_df = read_table(spark, odd_dir, "raw_songs")
    IncrementalCorpus(spark, str(tmp_path)).start(base_df)
    for batch, end_id in enumerate(ends):
        corpus = IncrementalCorpus(spark, str(tmp_path))
        cumulative_df = raw_df.filter(F.col("row_id") < end_id)
        corpus.start(base_df)
        if batch == 1:
            stopped(corpus.append, cumulative_df, str(batch))
        corpus.append(cumulative_df, str(batch))
    assert corpus.batches() == ["base", "0", "1", "2", "3"]
    assert_matches_sql(
        corpus.songs().filter("source = 'new'").drop("source"),
        CLEANED_SONGS_SQL,
        odd_dir,
    )
    stored_base_df = corpus.songs().filter("source = 'base'").drop("source")
    assert_same_rows(stored_base_df, base_df.select("row_id", *SONG_COLUMNS).collect())


def test_upserts_tolerate_interrupted_replayed_and_out_of_order_batches(
    spark, odd_dir, tmp_path, stopped
):
    corpus = UpsertedCorpus(spark, str(tmp_path))
    raw_df = read_table(spark, odd_dir, "raw_songs")
    corpus.start(read_table(spark, odd_dir, "base_songs"))
    songs_before = corpus.songs().collect()
    stopped(corpus.merge, raw_df, "all")
    assert_same_rows(corpus.songs(), songs_before)

    corpus.merge(raw_df, "all")
    corpus.merge(raw_df.filter("row_id between 20 and 22"), "older-again")
    assert_matches_sql(corpus.songs(), UPSERTED_CORPUS_SQL, odd_dir)
    reject_counts = corpus.rejects().filter("batch = 'all'").groupBy("reason").count()
    assert_same_rows(
        reject_counts,
        [("bad_date", 8), ("no_artist", 1), ("no_title", 2), ("no_lyrics", 5)],
    )


def test_commit_markers_are_listed_once_across_batches(spark, tmp_path, monkeypatch):
    find_calls, original_find = [], files.find
    monkeypatch.setattr(
        files, "find", lambda *args: find_calls.append(args) or original_find(*args)
    )
    table = StoredTable(spark, str(tmp_path), fan_in=2)
    for batch in "abcab":
        table.add(spark.range(1), batch)
    assert table.read().count() == 3 and len(find_calls) == 1


def test_reader_sees_batches_from_other_writers_after_refresh(spark, tmp_path):
    reader = StoredTable(spark, str(tmp_path))
    for batch in "ab":
        StoredTable(spark, str(tmp_path)).add(spark.range(1), batch)
        assert not reader.has(batch)
        reader.refresh()
    assert reader.batches() == ["a", "b"]


def test_upsert_rewrites_only_affected_buckets_and_read_avoids_shuffle(
    spark, tmp_path, capsys
):
    def open_table(num_buckets):
        return BucketedTable(
            spark, str(tmp_path), ["id"], lambda df: sum_by(df, "id"), num_buckets
        )

    counts_df = spark.range(100).withColumn("n", F.lit(1))
    open_table(8).add(counts_df.limit(0), "nothing")
    assert open_table(8).read().collect() == []
    open_table(8).add(counts_df, "all")
    files_before = set(open_table(8).read().inputFiles())
    table = open_table(3)
    assert table.add(counts_df.filter("id = 5"), "one") and not table.add(
        counts_df, "one"
    )
    assert (
        len(files_before) == 8
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert_same_rows(table.read(), [(key, 1 + (key == 5)) for key in range(100)])
    assert len(table.read_for(counts_df.filter("id = 5")).inputFiles()) == 1
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out
