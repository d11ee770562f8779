"""Helpers for comparing Spark results with DuckDB and writing small input tables."""

import io
import math
from collections.abc import Callable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from versemill.sources.tables import SCHEMAS


def write_parquet_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows as one Parquet file with the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(pa.table({"value": list(values)}), f"value {data_type}")
    return [row[0] for row in df.select(function(df.value)).collect()]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert result.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_same_rows(
        result,
        [tuple(row.values()) for row in expected.to_pylist(maps_as_pydicts="strict")],
    )


def assert_same_rows(result: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding error."""
    actual = result.collect()
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def capture_physical_plans(
    monkeypatch, query: Callable[[], DataFrame], mode: str = "simple"
) -> list[str]:
    """Return the physical plan of each DataFrame the query writes, checkpoints, counts or collects, then its result's."""
    plans = []

    def record_plan(df: DataFrame) -> DataFrame:
        with redirect_stdout(io.StringIO()) as buffer:
            df.explain(mode)
        plans.append(buffer.getvalue())
        return df

    def wrap_action(action: Callable) -> Callable:
        return lambda df, *args: action(record_plan(df), *args)

    dataframe_cls = type(SparkSession.active().range(0))
    with monkeypatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "toArrow"):
            patch.setattr(
                dataframe_cls, name, wrap_action(getattr(dataframe_cls, name))
            )
        patch.setattr(
            dataframe_cls, "write", property(wrap_action(dataframe_cls.write.fget))
        )
        record_plan(query())
    return plans


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float | list | dict)])


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[key], expected[key]) for key in actual
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected
