"""Tests for ordering and joins on skewed data, where one key accounts for a third of the rows."""

import itertools

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from versemill.operators.joins import salted_lookup
from versemill.operators.ordering import (
    keep_first,
    keep_last,
    number_rows,
    running_totals,
    top_per_group,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = [
    (
        (n * 7919) % 3001 - 1500,
        "hot" if n % 3 == 0 else None if n % 4 == 0 else f"k{n % 97}",
    )
    for n in range(3001)
]
GROUPS = {
    key: sorted(row_id for row_id, row_key in ROWS if row_key == key)
    for key in {key for _, key in ROWS}
}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "row_id bigint, key string").cache()


def test_keep_first_and_last(rows):
    first_df = keep_first(rows, ["key"], ["row_id"], F.count("*").alias("copies"))
    assert_same_rows(first_df, [(ids[0], key, len(ids)) for key, ids in GROUPS.items()])
    assert_same_rows(
        keep_last(rows, ["key"], ["row_id"]),
        [(ids[-1], key) for key, ids in GROUPS.items()],
    )


@pytest.mark.parametrize("count", [1, 30])
def test_top_per_group(rows, count):
    expected = [
        (row_id, key, rank)
        for key, ids in GROUPS.items()
        for rank, row_id in enumerate(ids[:count], 1)
    ]
    assert_same_rows(top_per_group(rows, ["key"], ["row_id"], count), expected)


def test_number_rows(rows):
    numbered_df = number_rows(rows, "row_no", [F.desc("row_id")])
    assert_same_rows(
        numbered_df,
        [(row_no, *row) for row_no, row in enumerate(sorted(ROWS, reverse=True))],
    )
    assert number_rows(rows.filter("false"), "row_no", ["row_id"]).collect() == []


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, rows):
    numbered_df = number_rows(rows, "row_no", ["row_id"])
    rows_before = numbered_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(numbered_df, rows_before)


def test_running_totals(rows):
    totals_df = running_totals(
        rows.dropna(), ["row_id"], {"sum": F.col("row_id")}, ["key"]
    )
    expected = [
        (key, row_id, running_sum, sum(ids))
        for key, ids in GROUPS.items()
        for row_id, running_sum in zip(ids, itertools.accumulate(ids))
        if key
    ]
    assert_same_rows(totals_df.select("key", "row_id", "sum", "sum_overall"), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join_with_balanced_partitions(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k5", 2), ("unused", 3), (None, 4)], "key string, value int"
    )
    joined_df = salted_lookup(
        rows, lookup_df, ["key"], ["row_id"], how, rows_per_salt=20
    )
    expected = rows.join(lookup_df, "key", how).collect()
    assert_same_rows(joined_df, expected)
    partition_counts = (
        joined_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 0.3 * len(expected)
