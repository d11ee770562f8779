"""Spark runtime utilities for shared scratch storage, package distribution and concurrent jobs."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from versemill.sources import files

Result = TypeVar("Result")

CONCURRENCY_SETTING = "spark.versemill.concurrentSteps"
_DEFAULT_CONCURRENCY = 6
_PACKAGE = Path(__file__).parent
_setup_lock = threading.RLock()
_applications_with_package: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder, which goes when Python ends.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="versemill-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch folder."""
    return f"{get_shared_folder(spark)}/versemill/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class Workspace:
    """Manages a job's large intermediate results, retaining them while Spark still references them."""

    def materialize(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and delete its shuffle files without waiting for garbage collection."""
        checkpointed_df = materialize(df)
        df.rdd.cleanShuffleDependencies(blocking=True)
        return checkpointed_df

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``df`` as a Parquet table; see ``materialize_as_table``."""
        return materialize_as_table(df, purpose)

    def broadcast(self, spark: SparkSession, value: object) -> Broadcast:
        """Broadcast a value to the executors."""
        return spark.sparkContext.broadcast(value)


class ScopedWorkspace(Workspace, ExitStack):
    """A context-managed workspace that cleans up its own resources on exit. They must not be read afterwards."""

    def materialize(self, df: DataFrame) -> DataFrame:
        checkpointed_df = super().materialize(df)
        self.callback(files.remove_checkpoint, checkpointed_df)
        return checkpointed_df

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        spark = df.sparkSession
        folder = self.enter_context(
            files.temporary_folder(spark, f"{get_shared_folder(spark)}/versemill")
        )
        # Checkpoint first: a write executes its own plan, whose shuffle files would remain until garbage collection.
        with ScopedWorkspace() as write_workspace:
            return _write_and_read(
                write_workspace.materialize(df), f"{folder}/{purpose}"
            )

    def broadcast(self, spark: SparkSession, value: object) -> Broadcast:
        broadcast_var = super().broadcast(spark, value)
        self.callback(broadcast_var.destroy)
        return broadcast_var

    def cache(self, df: DataFrame) -> DataFrame:
        """Eagerly cache ``df`` on the executors and delete its shuffle files.

        Partitions that do not fit in memory spill to disk. Lost partitions are recomputed from lineage.
        """
        # Cache the RDD because a cached DataFrame does not expose its shuffle dependencies for cleanup.
        cached_rdd = df.rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self.callback(cached_rdd.unpersist, blocking=True)
        cached_rdd.count()
        cached_rdd.cleanShuffleDependencies(blocking=True)
        return df.sparkSession.createDataFrame(
            cached_rdd, df.schema, verifySchema=False
        )


def materialize_as_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    As with ``materialize``, the result survives executor loss. A table also supports column pruning and has size
    statistics, which let Spark choose a broadcast join before shuffling the other side.
    """
    return _write_and_read(df, new_work_folder(df.sparkSession, purpose))


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive text processing. Large scans are not shuffled.

    Partitioning by ``keys`` preserves parallelism through a later aggregation on those keys.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent sequences of Spark jobs concurrently to make use of idle cores.

    ``spark.versemill.concurrentSteps`` limits the number of concurrent steps, and therefore their cache usage.
    """
    with ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENCY_SETTING, str(_DEFAULT_CONCURRENCY)))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: DataType | str, *columns: Column | str
) -> Column:
    """Apply one of this package's functions to the given columns as an Arrow UDF."""
    ship_package(SparkSession.active())
    return F.arrow_udf(func, return_type)(*columns)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors. No-op if it was submitted as a ``--py-files`` archive."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _applications_with_package or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
                )
        archive_path = (
            f"{new_work_folder(spark, 'package')}/versemill-{uuid.uuid4().hex}.zip"
        )
        files.create(spark, archive_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, archive_path))
        _applications_with_package.add(sc.applicationId)
