"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Expected entries in a Spark output folder: part files, the _SUCCESS marker, checksums and staging folders.
_UUID = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_OUTPUT_FILE = re.compile(
    rf"\.?(_SUCCESS(\.crc)?|part-\d{{5,}}-{_UUID}[-.]c\d{{3,}}(\.\w+)+)"
)
_ATTEMPTS_FOLDER = re.compile(rf"_temporary|\.spark-staging-{_UUID}")


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system's scheme and authority."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def find(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the names matching a glob pattern in descending order, fetching each name lazily."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    for status in reversed(file_system.globStatus(path) or []):
        yield status.getPath().getName()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    return any(find(spark, pattern))


def safe_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise ``FileExistsError`` if ``folder`` contains anything but Spark output."""
    file_system, path = _resolve_hadoop_path(rows.sparkSession, folder)
    if file_system.exists(path) and (
        unexpected_entry := next(_find_unexpected_entries(file_system, path), None)
    ):
        raise FileExistsError(
            f"{folder} holds {unexpected_entry}, which is not part of an earlier output"
        )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def _find_unexpected_entries(
    file_system: JavaObject, folder: JavaObject
) -> Iterator[str]:
    for status in file_system.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and "=" in name:
            yield from (
                f"{name}/{entry}"
                for entry in _find_unexpected_entries(file_system, status.getPath())
            )
        elif not (_ATTEMPTS_FOLDER if status.isDirectory() else _OUTPUT_FILE).fullmatch(
            name
        ):
            yield name


def create(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Write a new small file; fails if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file within the same file system."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.rename(path, _resolve_hadoop_path(spark, new_location)[1]):
        raise OSError(f"{location} could not be renamed to {new_location}")


def remove_checkpoint(rows: DataFrame) -> None:
    """Delete the checkpoint folder backing ``rows``, which must be the result of a ``checkpoint()`` call."""
    file_system, path = _resolve_hadoop_path(
        rows.sparkSession, rows._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    file_system.delete(path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder under ``parent`` and delete it when the context exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.mkdirs(path):
        raise OSError(f"{folder} could not be made")
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the entire contents of a small file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
