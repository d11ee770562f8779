"""Tests for streaming jobs with late, duplicate and out-of-order data, and micro-batch failures."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql, assert_same_rows, write_parquet_table
from versemill.functions.genres import Genres
from versemill.plans import streams_sql
from versemill.plans.collection_sql import REJECTED_TRACKS_SQL
from versemill.plans.scoring_sql import REQUEST_PREDICTIONS_SQL
from versemill.sources.tables import read_table, stream_table
from versemill.streaming.corpus import DeliveredSongsJob, ListedSongsJob, UniqueSongsJob
from versemill.streaming.tuning import RunningAccuracyJob

NOON = datetime(2025, 3, 1, 12)


def run_with_batch_failure(job, stream_df, after_storing):
    """Run a job with a failure injected just before or just after the micro-batch is written."""
    original_add = job.table.add

    def failing_add(batch_df, batch_id):
        if after_storing:
            original_add(batch_df, batch_id)
        raise OSError("stopped for the test")

    job.table.add = failing_add
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.catch_up(stream_df)


@pytest.fixture
def rough_run(spark, odd_dir, tmp_path):
    """Stream a table in three shuffled, backdated batches, inject failures in the first two, and return the job."""

    def run(table_name, job_class, *job_args):
        rows = [tuple(row) for row in read_table(spark, odd_dir, table_name).collect()]
        random.Random(3).shuffle(rows)
        for batch_id in range(3):
            batch_path = tmp_path / f"{table_name}.parquet" / f"wave-{batch_id}.parquet"
            write_parquet_table(batch_path, table_name, rows[batch_id::3])
            os.utime(
                batch_path, (0, (NOON - timedelta(days=30 * batch_id)).timestamp())
            )
            job = job_class(spark, str(tmp_path / "job"), *job_args)
            stream_df = stream_table(spark, str(tmp_path), table_name)
            if batch_id < 2:
                run_with_batch_failure(job, stream_df, after_storing=batch_id == 0)
        job.catch_up(stream_df)
        assert job.table.batches() == ["0", "1", "2"]
        return job

    return run


def test_running_accuracy(rough_run, odd_dir):
    assert_matches_sql(
        rough_run("fold_scores", RunningAccuracyJob).result(),
        streams_sql.RUNNING_ACCURACY_SQL,
        odd_dir,
    )


def test_unique_songs(rough_run, odd_dir):
    assert_matches_sql(
        rough_run("raw_songs", UniqueSongsJob).result(),
        streams_sql.UNIQUE_SONGS_SQL,
        odd_dir,
    )


def test_listed_songs_output_and_quarantine(spark, rough_run, odd_dir):
    job = rough_run(
        "search_pages", ListedSongsJob, read_table(spark, odd_dir, "lyrics_lookup")
    )
    assert_matches_sql(job.result(), streams_sql.LISTED_SONGS_SQL, odd_dir)
    rejected_df = job.quarantine.read().select("page_id", "item_pos", "genre", "reason")
    assert_matches_sql(rejected_df, REJECTED_TRACKS_SQL, odd_dir)


def test_delivered_songs_summary_and_quarantine(rough_run, odd_dir):
    job = rough_run("corpus_files", DeliveredSongsJob)
    assert_matches_sql(
        job.daily_summary(Genres()), streams_sql.DAILY_DELIVERIES_SQL, odd_dir
    )
    skipped_files = [
        *((file_id, 0, "empty", None) for file_id in range(4)),
        (5, 0, "missing_columns", None),
    ]
    ragged_records = [
        (6, 3, "ragged_record", '""'),
        (6, 4, "ragged_record", "a,b,1,c,d,e"),
    ]
    assert_same_rows(
        job.quarantine.read().select("file_id", "record_no", "reason", "raw_record"),
        skipped_files + ragged_records,
    )
