"""Tests for CSV parsing."""

import csv
import io
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import apply_column_function
from versemill.functions.csv_text import split_fields, split_records

EDGE_CASE_VALUES = [
    *(
        "".join(chars)
        for length in range(1, 4)
        for chars in itertools.product('",\\\r\n a', repeat=length)
    ),
    *(
        "NA",
        "null",
        "#note",
        "\ufeffé🎵",
        "\t",
        "\x00",
        "\x85\u2028",
        "la " * 50_000,
        '"' * 20_000,
    ),
]


def as_csv(rows, line_end):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_text_column_round_trips(spark, line_end):
    rows = [[value, "", value] for value in EDGE_CASE_VALUES]
    parsed = apply_column_function(
        spark,
        lambda text: F.transform(split_records(text), split_fields),
        [as_csv(rows, line_end)],
    )
    assert parsed == [rows]
