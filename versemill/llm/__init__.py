"""Operators that prepare text for language model training: deduplication, filtering, redaction and packaging.

Nothing else in the library imports this subpackage. Its operators take a DataFrame of documents with an integer
``doc_id`` and a ``text``, and return the same rows with annotation columns added. Each operator documents how it
handles null or duplicate ids, and all of them follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Other columns pass through unchanged. An input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""
