"""Skew-tolerant deduplication, top-N per group, row numbering and running totals."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from versemill.runtime import Workspace, materialize, materialize_as_table

Order = Sequence[Column | str]

_TOP_N_SALT_BUCKETS = 256


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Order, *aggregates: Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` and adding any group ``aggregates``.

    Null keys form one group. This uses an aggregate rather than a window, so each task shuffles only one row
    per key, regardless of the number of duplicates.
    """
    return _keep_one_per_key(F.min_by, df, keys, order_by, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Order, *aggregates: Column
) -> DataFrame:
    """Like ``keep_first``, but keep the last row for each key."""
    return _keep_one_per_key(F.max_by, df, keys, order_by, aggregates)


def _keep_one_per_key(
    select_row: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Sequence[Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    grouped = df.groupBy(*keys).agg(
        select_row(value_struct, F.struct(*order_by)).alias("_row"), *aggregates
    )
    group_cols = grouped.drop("_row").columns
    output_cols = dict.fromkeys([*df.columns, *group_cols])
    return grouped.select(
        *(name if name in group_cols else f"_row.`{name}`" for name in output_cols)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, top_n: int
) -> DataFrame:
    """Keep each group's first ``top_n`` rows, ranked from 1 as ``place``. ``order_by`` must be a total order.

    Rows are first ranked within salt buckets, so a group's final ranking reads only the top rows of each bucket.
    """

    def keep_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", rank).filter(F.col("place") <= top_n)

    salted = df.withColumn(
        "_lane", F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_N_SALT_BUCKETS))
    )
    return keep_top_n(keep_top_n(salted, *keys, "_lane").drop("_lane", "place"), *keys)


def number_rows(df: DataFrame, output_col: str, order_by: Order) -> DataFrame:
    """Number rows consecutively from 0 in the total order ``order_by``. The result no longer depends on ``df``."""
    return number_runs(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), output_col
    )


def number_runs(df: DataFrame, output_col: str, *run_cols: Column) -> DataFrame:
    """Number rows from 0 in their physical order, without shuffling them.

    A run is a contiguous range of rows in one partition where ``run_cols`` are constant, such as one file.
    Runs are ordered by those columns, then by partition.
    """
    position_cols = {
        "_run": F.struct(*run_cols, F.spark_partition_id()),
        "_position": F.monotonically_increasing_id(),
    }
    indexed = Workspace().materialize(df.withColumns(position_cols))
    runs = indexed.groupBy("_run").agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_start")
    )
    # The global window has one row per partition or file, no more than Spark already tracks to schedule the scan.
    offsets = runs.select(
        "_run",
        (sum_preceding("_rows", Window.orderBy("_run")) - F.col("_start")).alias(
            "_shift"
        ),
    )
    with_offsets = indexed.join(materialize_as_table(offsets, "row-numbers"), "_run")
    return with_offsets.select(
        (F.col("_position") + F.col("_shift")).alias(output_col), *df.columns
    )


def running_totals(
    df: DataFrame,
    order_by: Order,
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``<name>`` and a grand total ``<name>_overall`` for each entry in ``measures``.

    Totals are computed per group of ``keys``, within which ``order_by`` must be a total order. Rows are range
    partitioned and summed in parallel; only the per-partition subtotals are accumulated in a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*keys, "_range").agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    group_window = Window.partitionBy(*keys)
    offsets = subtotals.select(
        *keys,
        "_range",
        *(
            sum_preceding(name, group_window.orderBy("_range")).alias(name)
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in measures),
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        name: F.col(name) + F.sum(value).over(running_window)
        for name, value in measures.items()
    }
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumns(running_cols)
        .drop("_range")
    )


def sum_preceding(value_col: str, window: WindowSpec) -> Column:
    """Sum ``value_col`` over the preceding rows of an ordered window, excluding the current row."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(value_col)
