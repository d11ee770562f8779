"""Helpers for building small synthetic documents and the edge-case rows that every operator must handle."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    "version",
    "position",
    "line",
    "lines",
    "document",
    "found",
    "survivors",
    "root",
    "place",
    "rest",
    "a.b",
)
BLANK_TEXTS = (None, "", " \t\r\n\x0b\x0c ", "\n")


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words from a vocabulary large enough that texts with different seeds share no phrases."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnñoprstu", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    table = pa.table(
        {
            "doc_id": pa.array([r[0] for r in rows], pa.int64()),
            "text": pa.array([r[1] for r in rows], "str"),
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def add_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return docs.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def read_input_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of an input table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def assert_same_tuples(actual: Sequence, expected: Sequence) -> None:
    """Assert that both sequences contain the same tuples, ignoring order."""
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
