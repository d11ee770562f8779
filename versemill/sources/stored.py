"""Atomic writes backed by a commit log.

Each write goes to its own subfolder and is committed by creating an empty marker of the same name
in ``_complete``. Nothing is renamed, overwritten or deleted, so this is safe on object stores
and for concurrent readers. Each folder must have one writer at a time. A table sees the batches
committed before it was opened, plus its own; ``refresh`` loads commits from other writers.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from versemill.sources import files


class Commit(NamedTuple):
    """A committed write, numbered from 1. It contains the data of the last ``span`` commits, including itself."""

    number: int
    span: int
    batch: str
    folder: str


class CommitLog:
    """The commit history of a folder. Commits are listed once on initialization and then tracked in memory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._by_number: dict[int, Commit] = {}
        self._batches: set[str] = set()
        self.refresh()

    def refresh(self) -> None:
        """Load commits made by other writers since the last refresh."""
        for marker_name in files.find(self.spark, f"{self.folder}/_complete/*"):
            if not self._note(marker_name):
                break

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the folder is missing, empty or has only uncommitted writes."""
        return self._by_number.get(self.count())

    def count(self) -> int:
        """Return the number of commits."""
        return len(self._by_number)

    def numbered(self, commit_number: int) -> Commit:
        """Return the commit with the given number."""
        return self._by_number[commit_number]

    def has(self, batch_name: str) -> bool:
        """Return whether the named batch has been committed."""
        return batch_name in self._batches

    @contextmanager
    def writing(self, batch_name: str, span: int = 1) -> Iterator[str]:
        """Yield a new output path and commit it if the ``with`` block succeeds."""
        if quote(batch_name, safe="") != batch_name:
            raise ValueError(f"batch name {batch_name!r} is not usable in a file name")
        commit_name = (
            f"{self.count() + 1:010d}-{span}-{uuid.uuid4().hex[:8]}-{batch_name}"
        )
        yield f"{self.folder}/{commit_name}"
        files.create(self.spark, f"{self.folder}/_complete/{commit_name}")
        self._note(commit_name)

    def _note(self, marker_name: str) -> bool:
        """Register a commit marker and return whether it is new."""
        commit_number, span, _, batch_name = marker_name.split("-", 3)
        is_new = int(commit_number) not in self._by_number
        self._by_number[int(commit_number)] = Commit(
            int(commit_number), int(span), batch_name, f"{self.folder}/{marker_name}"
        )
        self._batches.add(batch_name)
        return is_new


class StoredTable:
    """A Parquet table that commits each named batch exactly once.

    Without ``combine``, batches are appended. With it, they are upserted: ``combine`` reduces rows to
    one per key and must give the same result regardless of how rows are batched. Either way, write cost
    depends only on the batch size, because batches are merged on read.

    To keep reads cheap, every ``fan_in`` commits of equal span are compacted into one. Both the number of folders
    to read and the write amplification therefore grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        fan_in: int = 16,
    ):
        self._log = CommitLog(spark, folder)
        self._combine = combine
        self._fan_in = fan_in

    def refresh(self) -> None:
        """Pick up batches committed by other writers since the last refresh."""
        self._log.refresh()

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [
            self._log.numbered(index + 1).batch for index in range(self._log.count())
        ]

    def has(self, batch_name: str) -> bool:
        """Return whether the named batch has been committed."""
        return self._log.has(batch_name)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._log.count() > 0

    def add(self, df: DataFrame, batch_name: str) -> bool:
        """Write a batch unless ``batch_name`` is already committed. Return whether it was written."""
        if self.has(batch_name):
            return False
        commit_number, span = self._log.count() + 1, 1
        while commit_number % (span * self._fan_in) == 0:
            span *= self._fan_in
        if span > 1:
            df = df.unionByName(
                self._log.spark.read.parquet(*self._parts(after=commit_number - span))
            )
        with self._log.writing(batch_name, span) as folder:
            (self._combine(df) if self._combine else df).write.parquet(folder)
        return True

    def read(self) -> DataFrame:
        """Read the table as of its latest committed batch."""
        paths = self._parts()
        if not paths:
            raise FileNotFoundError(f"{self._log.folder} holds no complete batch")
        df = self._log.spark.read.parquet(*paths)
        return self._combine(df) if self._combine and len(paths) > 1 else df

    def _parts(self, after: int = 0) -> list[str]:
        """Return the folders that cover each batch newer than commit ``after`` exactly once."""
        paths, commit_number = [], self._log.count()
        while commit_number > after:
            commit = self._log.numbered(commit_number)
            paths.append(commit.folder)
            commit_number -= commit.span
        return paths
