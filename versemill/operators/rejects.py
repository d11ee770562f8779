"""Tag invalid records with a ``reason`` and quarantine them instead of failing the job."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    for name in columns:
        df = df.filter(F.isnotnull(name))
    return df


def first_null_reason(reason_by_column: Mapping[str, str]) -> Column:
    """Return the reject reason for the first required column that is null, or null if all are populated."""
    return F.coalesce(
        *(F.when(F.isnull(name), reason) for name, reason in reason_by_column.items())
    )


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows, with their null ``reason`` column dropped, and rejected rows."""
    is_valid = F.col("reason").isNull()
    return df.filter(is_valid).drop("reason"), df.filter(~is_valid)
