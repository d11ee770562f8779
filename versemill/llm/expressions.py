"""Column expressions shared by several operators. All run inside the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per element of a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def inclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum, in O(log n) passes over the array."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")), values, scan_step
    )


def slice_array(items: Column, start: Column, end: Column) -> Column:
    """Return ``items[start:end]``.

    Avoids Spark's ``slice``, which copies the whole array on every call inside a higher-order function.
    """
    return F.when(
        start < end, F.transform(F.sequence(start, end - 1), lambda i: items[i])
    ).otherwise(F.array())


def filter_by_bitmap(items: Column, bitmap: Column) -> Column:
    """Filter an array by a run-length encoded keep bitmap.

    ``bitmap`` lists the ascending, zero-based positions where dropped runs start and end. Null keeps all items.
    """

    def concat_kept_runs(boundaries: Column) -> Column:
        start_indices = F.sequence(F.lit(0), F.size(boundaries) - 2, F.lit(2))
        return F.flatten(
            F.transform(
                start_indices,
                lambda i: slice_array(items, boundaries[i], boundaries[i + 1]),
            )
        )

    boundaries = F.concat(F.array(F.lit(0)), bitmap, F.array(F.size(items)))
    return F.when(bitmap.isNull(), items).otherwise(let(boundaries, concat_kept_runs))
