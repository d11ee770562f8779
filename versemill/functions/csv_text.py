"""Parse CSV text stored in a column.

A quote opens a quoted value only at the start of a field; anywhere else, as in ``12" single``, it is a literal
character. The patterns use possessive quantifiers to run in linear time and constant stack space for any field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECORD_PATTERN = r'(?:[^"\r\n]++|(?<![^,\n])(?:"[^"]*+"?)++|"|\r(?!\n))++'
_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)


def split_records(content: Column | str) -> Column:
    """Split a file into records, including the header and dropping empty lines and the BOM. Null yields no records."""
    text = F.regexp_replace(F.coalesce(content, F.lit("")), "\\A\ufeff", "")
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column | str) -> Column:
    """Split a record into fields and unquote them."""
    return F.transform(_split_raw_fields(record), _unquote)


def split_nullable_fields(record: Column | str) -> Column:
    """Like ``split_fields``, but parse an unquoted empty field as null and ``""`` as an empty string."""
    return F.transform(
        _split_raw_fields(record), lambda field: F.when(field != "", _unquote(field))
    )


def ends_inside_quotes(record_prefix: Column) -> Column:
    """Check whether a record prefix ends inside an unclosed quoted field."""
    return record_prefix.rlike(_UNCLOSED_QUOTE_PATTERN)


def get_field_by_name(name: str, *, keep_empty: bool = False) -> Column:
    """Look up a value in ``fields`` by its name in ``header``. Empty strings become null unless ``keep_empty`` is set."""
    field = F.get("fields", (F.array_position("header", name) - 1).cast("int"))
    return field if keep_empty else F.nullif(field, F.lit(""))


def _split_raw_fields(record: Column | str) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes, preserving any text after the closing quote."""
    unescaped_text = F.replace(
        F.regexp_extract(field, rf'\A"({_QUOTED_TEXT_PATTERN})', 1),
        F.lit('""'),
        F.lit('"'),
    )
    trailing_text = F.regexp_extract(field, rf'(?s)\A"{_QUOTED_TEXT_PATTERN}"?(.*)', 1)
    return F.when(
        field.startswith('"'), F.concat(unescaped_text, trailing_text)
    ).otherwise(field)
