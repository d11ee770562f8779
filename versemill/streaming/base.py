"""Base class and helpers for streaming jobs that write to a stored table with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from versemill.runtime import ship_package
from versemill.sources.stored import StoredTable

# Deduplication state never expires, so default to RocksDB on disk and checkpoint only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Base class for streaming jobs that incrementally update a stored table.

    Spark replays the last micro-batch on restart, and table writes are idempotent per micro-batch. To
    resume without losing or duplicating rows, restart the job with the same folder.
    """

    # Reduces rows to one per key, for tables that are upserted rather than appended to.
    combine: Callable[[DataFrame], DataFrame] | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = StoredTable(spark, f"{folder}/table", self.combine)

    def select(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, which may be stateful, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        """Process a micro-batch. The write to ``table`` must come last, because it marks the batch as committed."""

    def result(self) -> DataFrame:
        """Return the job's output as of the last committed micro-batch."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"30 seconds"``, or ``availableNow`` if omitted."""
        writer = self.select(stream_df).writeStream.foreachBatch(self._deliver)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with _session_defaults(self.spark, _STATE_DEFAULTS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(str(batch_id)):
            # The batch is already written, but Spark commits its state only if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, str(batch_id))


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``. No watermark is set, so arbitrarily late rows are handled.

    Streaming deduplication has no map-side step, so duplicates are first dropped within each Arrow
    batch to keep a hot key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key].to_numpy(zero_copy_only=False), return_index=True)[
                    1
                ]
            )

    ship_package(stream_df.sparkSession)
    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    return df.groupBy(*keys).agg(
        *(F.sum(col_name).alias(col_name) for col_name in df.drop(*keys).columns)
    )


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
