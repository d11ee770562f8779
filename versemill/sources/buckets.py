"""A hash-bucketed table with one row per key, where upserts and lookups access only the relevant buckets."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from versemill.runtime import materialize_as_table
from versemill.sources import files
from versemill.sources.stored import CommitLog

_LAYOUT_FILE = "_layout.json"


class BucketedTable:
    """A table hash-bucketed by ``keys``. Like ``StoredTable``, it commits each named batch atomically, exactly once.

    Upserts are copy-on-write: a batch is merged with the affected buckets and only those are rewritten, so reads need
    no shuffle. This suits read-heavy tables. ``combine`` reduces rows to one per key. ``num_buckets`` is fixed by the
    first batch and defaults to ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        num_buckets: int | None = None,
    ):
        self._log = CommitLog(spark, folder)
        self._keys = keys
        self._combine = combine
        latest_commit = self._log.latest()
        # Maps each bucket to the number of the commit containing its rows, or 0 if the bucket is empty.
        self._layout = {
            "writes": [0]
            * (num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        }
        if latest_commit:
            self._layout = json.loads(
                files.read_bytes(spark, f"{latest_commit.folder}/{_LAYOUT_FILE}")
            )

    def add(self, df: DataFrame, batch_name: str) -> bool:
        """Upsert a batch unless ``batch_name`` is already committed. Return whether it was merged."""
        if self._log.has(batch_name):
            return False
        updates_df = materialize_as_table(df, "changes")
        affected = self._buckets_of(updates_df)
        merged_df = self._combine(
            updates_df.unionByName(self._read(affected))
            if self._log.count()
            else updates_df
        )
        versions = [
            self._log.count() + 1 if n in affected else prev
            for n, prev in enumerate(self._layout["writes"])
        ]
        layout = {"writes": versions, "schema": merged_df.schema.jsonValue()}
        with self._log.writing(batch_name) as folder:
            bucketed_df = merged_df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.parquet(folder, partitionBy="bucket")
            files.create(
                self._log.spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(layout).encode()
            )
        self._layout = layout
        return True

    def read(self) -> DataFrame:
        """Read the table as of its latest committed batch."""
        return self._read(range(len(self._layout["writes"])))

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in ``keys_df`` hash to."""
        return self._read(self._buckets_of(keys_df))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(len(self._layout["writes"])))

    def _buckets_of(self, keys_df: DataFrame) -> set[int]:
        return {
            bucket_id
            for (bucket_id,) in keys_df.select(self._bucket()).distinct().collect()
        }

    def _read(self, bucket_ids: Iterable[int]) -> DataFrame:
        if not self._log.count():
            raise FileNotFoundError(f"{self._log.folder} holds no complete batch")
        versions = self._layout["writes"]
        paths = [
            f"{self._log.numbered(versions[n]).folder}/bucket={n}"
            for n in bucket_ids
            if versions[n]
        ]
        return self._log.spark.read.schema(
            StructType.fromJson(self._layout["schema"])
        ).parquet(*paths)
