"""Fingerprint documents to find which paragraphs differ between two versions. Uses no Python on executors.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of paragraph digests. Each digest
is inserted into one cell in each of three tables. A cell stores a count, the XOR of its digests and the XOR of their
checksums. Subtracting two sketches cancels any number of shared paragraphs. The difference is decoded by peeling: a
pure cell contains exactly one digest, and removing that digest can make other cells pure. If peeling stalls, it is
retried with larger sketches.

All operations are per-row expressions whose cost is linear in the number of paragraphs, up to logarithmic factors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.llm.documents import text_or_empty, with_struct_fields
from versemill.llm.expressions import let, strip

# Cells per table. Decoding usually succeeds if fewer than twice this many paragraphs differ.
TABLE_CELLS = 8

_NUM_TABLES = 3
_GROWTH_FACTOR = 3
_MAX_ATTEMPTS = 16
_MAX_PEELING_ROUNDS = 24
_CELL_SCHEMA = "struct<count: int, digest: long, checksum: int>"
_CHANGES_SCHEMA = "struct<removed: array<long>, added: array<long>, likeness: double, table_cells: int>"
_LOW_32_BITS_MASK = 0xFFFFFFFF


def fingerprint_documents(docs: DataFrame, table_cells: int = TABLE_CELLS) -> DataFrame:
    """Add a ``fingerprint`` column. Texts with the same set of paragraphs have the same fingerprint.

    A null, empty or blank text gets the fingerprint of the empty set. Rows are processed independently, so null ids
    and duplicate rows need no special handling. An existing ``fingerprint`` column is overwritten, and empty input
    returns no rows.
    """
    return docs.withColumn("fingerprint", fingerprint(text_or_empty(), table_cells))


def compare_versions(
    df: DataFrame, old_col: str, new_col: str, table_cells: int = TABLE_CELLS
) -> DataFrame:
    """Diff two text columns and add the ``reconcile`` fields. See ``fingerprint_documents`` for edge cases."""
    changes = reconcile(text_or_empty(old_col), text_or_empty(new_col), table_cells)
    return with_struct_fields(
        df, changes, ["removed", "added", "likeness", "table_cells"]
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct XXH64 digests of the trimmed, non-blank lines."""
    paragraphs = F.array_remove(F.transform(F.split(text, "\n"), strip), "")
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(text: Column, table_cells: int = TABLE_CELLS) -> Column:
    """Serialize the text's sketch as comma-separated cells, each ``count:digest:checksum`` in hex, or empty."""

    def serialize_cell(cell: Column) -> Column:
        return F.when(
            cell["count"] != 0,
            F.concat_ws(
                ":", *(F.hex(cell[k]) for k in ("count", "digest", "checksum"))
            ),
        )

    sketch = let(
        paragraph_digests(text),
        lambda digests: _build_sketch(digests, F.lit(table_cells)),
    )
    return F.lower(F.array_join(F.transform(sketch, serialize_cell), ",", ""))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints of the same size, without the original texts.

    Returns the same struct as ``reconcile``, or null if the difference is too large to decode.
    """

    def parse_cell(fields: Column) -> Column:
        count, digest, checksum = (
            F.conv(F.coalesce(F.get(fields, i), F.lit("0")), 16, -10) for i in range(3)
        )
        return F.struct(count, digest, checksum).cast(_CELL_SCHEMA)

    def parse_sketch(encoded: Column) -> Column:
        return F.transform(
            F.split(encoded, ","),
            lambda cell: let(F.array_remove(F.split(cell, ":"), ""), parse_cell),
        )

    return let(
        parse_sketch(old),
        lambda old_sketch: _compare_sketches(old_sketch, parse_sketch(new)),
    )


def reconcile(
    old_text: Column, new_text: Column, table_cells: int = TABLE_CELLS
) -> Column:
    """Diff the paragraphs of two texts by decoding the difference of their sketches.

    Returns a struct with the sorted ``removed`` and ``added`` digests; ``likeness``, the Jaccard similarity of the
    paragraph sets (1 if both are empty); and ``table_cells``, the table size at which decoding succeeded.
    """

    def decode_with_retries(digest_sets: Column) -> Column:
        def try_decode(previous_result: Column, attempt: Column) -> Column:
            num_cells = (table_cells * F.pow(_GROWTH_FACTOR, attempt)).cast("int")
            sketches = F.transform(
                digest_sets, lambda digests: _build_sketch(digests, num_cells)
            )
            # At most one digest can be recovered per cell.
            has_capacity = (
                F.abs(F.size(digest_sets[0]) - F.size(digest_sets[1]))
                <= _NUM_TABLES * num_cells
            )
            changes = let(sketches, lambda pair: _compare_sketches(pair[0], pair[1]))
            return F.coalesce(previous_result, F.when(has_capacity, changes))

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(_MAX_ATTEMPTS - 1)),
            F.lit(None).cast(_CHANGES_SCHEMA),
            try_decode,
        )

    return let(
        F.transform(F.array(old_text, new_text), paragraph_digests), decode_with_retries
    )


def _make_cell(count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("checksum")
    )


def _checksum(digest: Column) -> Column:
    return F.hash(digest).bitwiseAND(_LOW_32_BITS_MASK >> 1)


def _subtract_cell(cell: Column, other: Column) -> Column:
    digest, checksum = (
        cell[name].bitwiseXOR(other[name]) for name in ("digest", "checksum")
    )
    return _make_cell(cell["count"] - other["count"], digest, checksum)


def _build_sketch(digests: Column, table_cells: Column) -> Column:
    empty = F.array_repeat(
        F.struct(F.lit(0), F.lit(0), F.lit(0)).cast(_CELL_SCHEMA),
        _NUM_TABLES * table_cells,
    )
    negated = F.transform(
        digests, lambda digest: _make_cell(F.lit(-1), digest, _checksum(digest))
    )
    return let(
        empty,
        lambda cells: let(negated, lambda entries: _subtract_entries(cells, entries)),
    )


def _subtract_entries(cells: Column, entries: Column) -> Column:
    """Subtract each entry from its cell in every table.

    Entries are grouped by sorting keys that pack the cell index and entry index. One sentinel key per cell marks the
    start of its group.
    """
    table_cells = (F.size(cells) / _NUM_TABLES).cast("int")

    def build_sort_keys(table_index: int) -> Column:
        def pack_key(entry: Column, i: Column) -> Column:
            cell_index = table_index * table_cells + F.pmod(
                F.xxhash64(entry["digest"], F.lit(table_index)), table_cells
            )
            return F.shiftleft(cell_index, 32) + i + 1

        return F.transform(entries, pack_key)

    def update_cells(keys: Column, starts: Column) -> Column:
        def subtract_entry(cell: Column, key_index: Column) -> Column:
            return _subtract_cell(
                cell, entries[keys[key_index].bitwiseAND(_LOW_32_BITS_MASK) - 1]
            )

        def subtract_group(cell: Column, i: Column) -> Column:
            first, last = starts[i] + 1, starts[i + 1] - 1
            return F.when(first > last, cell).otherwise(
                F.aggregate(F.sequence(first, last), cell, subtract_entry)
            )

        return F.transform(cells, subtract_group)

    def group_and_subtract(keys: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(keys) - 1),
            lambda i: keys[i].bitwiseAND(_LOW_32_BITS_MASK) == 0,
        )
        return let(starts, lambda group_starts: update_cells(keys, group_starts))

    sentinels = F.sequence(
        F.lit(0).cast("long"),
        F.shiftleft(F.size(cells).cast("long"), 32),
        F.lit(1 << 32),
    )
    return let(
        F.sort_array(F.concat(sentinels, *map(build_sort_keys, range(_NUM_TABLES)))),
        group_and_subtract,
    )


def _peel(difference: Column) -> Column:
    """Decode a sketch difference into entries with a count of 1 or -1. Return null if peeling does not complete."""

    def make_state(cells: Column, decoded: Column, stalled: bool) -> Column:
        return F.struct(
            cells.alias("cells"),
            decoded.alias("found"),
            F.lit(stalled).alias("stalled"),
        )

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksum"] == _checksum(cell["digest"])
        )

    def peel_round(state: Column, _: Column) -> Column:
        def remove_entries(entries: Column) -> Column:
            next_state = make_state(
                _subtract_entries(state["cells"], entries),
                F.concat(state["found"], entries),
                False,
            )
            return F.when(F.size(entries) > 0, next_state).otherwise(
                make_state(state["cells"], state["found"], True)
            )

        return F.when(state["stalled"], state).otherwise(
            let(_deduplicate_entries(F.filter(state["cells"], is_pure)), remove_entries)
        )

    def finalize(state: Column) -> Column:
        return F.when(
            F.forall(
                state["cells"],
                lambda cell: (cell["count"] == 0) & (cell["digest"] == 0),
            ),
            state["found"],
        )

    initial_state = make_state(
        difference, F.array().cast(f"array<{_CELL_SCHEMA}>"), False
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEELING_ROUNDS)),
        initial_state,
        peel_round,
        finalize,
    )


def _deduplicate_entries(entries: Column) -> Column:
    """Deduplicate entries by sorting, since ``array_distinct`` compares structs pairwise."""
    return let(
        F.sort_array(entries),
        lambda ordered: F.filter(
            ordered,
            lambda entry, i: (i == 0) | (entry["digest"] != ordered[i - 1]["digest"]),
        ),
    )


def _compare_sketches(old: Column, new: Column) -> Column:
    def summarize_changes(decoded: Column) -> Column:
        def get_digests(count: int) -> Column:
            return F.sort_array(
                F.filter(decoded, lambda entry: entry["count"] == count)["digest"]
            )

        old_size = (
            F.aggregate(old, F.lit(0), lambda acc, cell: acc + cell["count"])
            / _NUM_TABLES
        )
        similarity = 1 - F.size(decoded) / F.greatest(
            old_size + F.size(get_digests(-1)), F.lit(1)
        )
        fields = {
            "removed": get_digests(1),
            "added": get_digests(-1),
            "likeness": similarity,
        }
        fields["table_cells"] = (F.size(old) / _NUM_TABLES).cast("int")
        return F.when(
            decoded.isNotNull(),
            F.struct(*(field.alias(name) for name, field in fields.items())),
        )

    return let(_peel(F.zip_with(old, new, _subtract_cell)), summarize_changes)
