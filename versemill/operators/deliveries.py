"""Parse and validate corpus deliveries. Each row's ``content`` is a complete CSV file with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.functions.csv_text import get_field_by_name, split_fields, split_records
from versemill.operators.corpus import SONG_COLUMNS

_YEAR = r"\A\d{1,18}\z"
# Candidate types for schema inference, from narrowest to widest, with the pattern their values must match.
_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?\d{1,18}\z",
    "double": r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
    "string": "",
}


def validate_records(deliveries: DataFrame) -> DataFrame:
    """Return one validated row per record, with its file's columns, a 1-based ``record_no`` and the five song columns.

    Columns are resolved by header name, and empty fields become null. ``reason`` is null for a valid record and
    ``ragged_record`` for one with the wrong number of fields, which is preserved in ``raw_record`` instead. A file
    with status ``empty`` or ``missing_columns`` produces a single row with ``record_no`` 0.
    """
    files = _split_files(deliveries)
    validated_files = files.withColumn(
        "records", F.when(_file_status() == "ok", F.col("records"))
    )
    return validate_split_records(_explode_records(validated_files).drop("fields"))


def validate_split_records(records: DataFrame) -> DataFrame:
    """Validate files already split into rows of ``header``, ``record_no`` and ``record``, as in ``validate_records``.

    Each file to be skipped must have a row with ``record_no`` 0.
    """
    file_columns = records.drop("header", "record_no", "record").columns
    is_skipped = F.col("status") != "ok"
    fields = F.when(F.col("record_no") > 0, split_fields("record"))
    records = records.withColumns({"status": _file_status(), "fields": fields})
    values = {
        name: F.when(~_is_ragged(), get_field_by_name(name)) for name in SONG_COLUMNS
    }
    values["release_date"] = F.when(
        values["release_date"].rlike(_YEAR), values["release_date"].cast("bigint")
    )
    return records.filter(is_skipped == (F.col("record_no") == 0)).select(
        *file_columns,
        "record_no",
        *(value.alias(name) for name, value in values.items()),
        F.when(is_skipped, F.col("status"))
        .when(_is_ragged(), "ragged_record")
        .alias("reason"),
        F.when(_is_ragged(), F.col("record")).alias("raw_record"),
    )


def validate_files(deliveries: DataFrame) -> DataFrame:
    """Return one row per file with its validation status, missing columns, extra column count and record counts."""
    header = F.coalesce("header", F.array())
    ragged_records = F.filter(
        "records", lambda record: F.size(split_fields(record)) != F.size(header)
    )
    return _split_files(deliveries).select(
        "file_id",
        _file_status().alias("status"),
        F.array_join(_missing_columns(), ",").alias("missing_columns"),
        F.size(F.array_except(header, F.lit(list(SONG_COLUMNS)))).alias(
            "extra_columns"
        ),
        F.size("records").cast("bigint").alias("records"),
        F.size(ragged_records).cast("bigint").alias("ragged_records"),
    )


def infer_schema(deliveries: DataFrame) -> DataFrame:
    """Return one row per column name with the narrowest type that fits its values, plus completeness counts."""
    values = F.when(~_is_ragged(), F.col("fields")).otherwise(F.array())
    fields = _explode_records(_split_files(deliveries.select("content"))).select(
        (F.col("record_no") <= 1).alias("opens_file"),
        F.inline(
            F.arrays_zip(F.col("header").alias("column_name"), values.alias("value"))
        ),
    )
    value = F.col("value")
    type_rank = F.coalesce(
        *(
            F.when(value.rlike(pattern), i)
            for i, pattern in enumerate(_TYPE_PATTERNS.values())
        )
    )
    widest_type = F.get(
        F.lit(list(_TYPE_PATTERNS)), F.max(F.when(value != "", type_rank))
    )
    return fields.groupBy("column_name").agg(
        F.coalesce(widest_type, F.lit("string")).alias("inferred_type"),
        F.count_if("opens_file").alias("files"),
        F.count_if(value != "").alias("filled"),
        F.count_if(value == "").alias("missing"),
    )


def _split_files(deliveries: DataFrame) -> DataFrame:
    """Replace ``content`` with the ``header`` names (null for an empty file) and the unparsed ``records``."""
    lines = F.col("_lines")
    split_columns = {
        "header": split_fields(F.get(lines, 0)),
        "records": F.slice(lines, 2, F.size(lines)),
    }
    return (
        deliveries.withColumn("_lines", split_records("content"))
        .withColumns(split_columns)
        .drop("content", "_lines")
    )


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per ``record`` with its ``fields``. A file without records yields one row, numbered 0."""
    records = files.select(
        *files.drop("records").columns,
        F.posexplode_outer("records").alias("record_no", "record"),
    )
    record_no = F.coalesce(F.col("record_no") + 1, F.lit(0)).cast("bigint")
    return records.withColumns(
        {"record_no": record_no, "fields": split_fields("record")}
    )


def _missing_columns() -> Column:
    return F.array_except(F.lit(list(SONG_COLUMNS)), F.coalesce("header", F.array()))


def _file_status() -> Column:
    return (
        F.when(F.isnull("header"), "empty")
        .when(F.size(_missing_columns()) > 0, "missing_columns")
        .otherwise("ok")
    )


def _is_ragged() -> Column:
    return F.array_size("fields") != F.array_size("header")
