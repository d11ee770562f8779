"""Group near-duplicate documents by 64-bit SimHash fingerprints, bucketed by the anchors of a covering code.

The anchors are the codewords of a Hamming code with covering radius 1, so every fingerprint has one nearest anchor at
most one bit away. Each fingerprint is also replicated to every anchor within the covering radius plus the distance
threshold. This includes the nearest anchor of each of its neighbours, so comparing within anchor buckets finds every
matching pair (Afrati et al., 2012).

Covering all 64 bits at once would take roughly ten thousand anchors per fingerprint. Instead, the bits are split into
enough blocks that matching fingerprints differ by at most one bit in some block, and each block is covered
independently with a threshold of 1. For a Hamming distance of 3, the replication factor is at most 32.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versemill.functions.arrays import flatten, pieces, offsets_to_row_indices
from versemill.llm.batches import concat_ranges
from versemill.llm.components import EDGE_SCHEMA, connected_components, compact_edges
from versemill.llm.documents import (
    KEY_COLUMNS,
    document_key,
    has_unique_ids,
    join_sparse_annotations,
    text_or_empty,
)
from versemill.llm.expressions import ascii_lower, let, words
from versemill.operators.joins import salted_lookup
from versemill.runtime import ship_package, materialize_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Skewed anchor buckets are split into tiles of about this many fingerprints per join side and spread across tasks.
TILE_SIZE = 1024

_BITS = 64
_PAIRS_PER_CHUNK = 1 << 18
_VOTING_ROWS_PER_CHUNK = 512
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Null, empty and blank texts have fingerprint zero and are matched normally.
    Duplicate rows share a group, and rows with the same id are each grouped by their own text. Rows with a null id
    are grouped too, but ``component_id`` is null only if every id in the group is null. Empty input produces an empty
    result.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    return members.select(
        F.col("given_id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Ties are broken by a hash of the text and then a hash of the whole row.
    Identical rows are also reduced to one.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    has_min_id = F.col("given_id").eqNullSafe(F.col("component_id"))
    if has_unique_ids(docs):
        return join_sparse_annotations(
            docs, members.filter(~has_min_id).select("doc_id"), "left_anti"
        )
    canonical_keys = (
        members.filter(has_min_id)
        .groupBy("root", "doc_id")
        .agg(F.min("version").alias("version"))
        .select(*KEY_COLUMNS)
    )
    rows = docs.select(*document_key(), F.struct("*").alias("document")).join(
        canonical_keys.hint("shuffle_hash"), list(KEY_COLUMNS)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(
            F.xxhash64(F.col("document").cast("string"))
        )
    )
    return (
        rows.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("document.*")
    )


def simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the document key, original id (``given_id``) and ``fingerprint`` (a signed long) for each row.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. A shingle is
    ``shingle_words`` consecutive words, ASCII-lowercased and joined by a space. A shorter text forms a single shingle,
    and a text without words has none.
    """

    def hash_shingles(all_words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(
                    " ", *(F.get(all_words, start + i) for i in range(shingle_words))
                )
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(all_words) - shingle_words, F.lit(0))
        )
        return F.when(F.size(all_words) > 0, F.transform(starts, hash_shingle))

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch, _VOTING_ROWS_PER_CHUNK):
                yield chunk.drop_columns("hashes").append_column(
                    "fingerprint", _majority_bits(chunk["hashes"])
                )

    ship_package(docs.sparkSession)
    hashes = let(words(ascii_lower(text_or_empty())), hash_shingles).alias("hashes")
    rows = docs.select(
        *document_key(), F.col("doc_id").cast("long").alias("given_id"), hashes
    )
    return rows.mapInArrow(
        compute_fingerprints,
        "doc_id long, version long, given_id long, fingerprint long",
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build an edge list (``EDGE_SCHEMA``) over the distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    ship_package(fingerprints.sparkSession)
    replicas = _explode_to_anchors(fingerprints, max_distance)
    bucket_sizes = replicas.groupBy("anchor").agg(
        F.count_if("at_home").alias("residents"), F.count("*").alias("visitors")
    )
    bucket_sizes = materialize_as_table(
        bucket_sizes.filter((F.col("residents") > 0) & (F.col("visitors") > 1)),
        "simhash-anchors",
    )

    def count_tiles(size_column: str) -> Column:
        return F.ceil(F.col(size_column) / tile_size)

    def hash_to_tile(size_column: str) -> Column:
        return F.pmod(F.xxhash64("fingerprint"), count_tiles(size_column))

    def assign_tiles(is_build_side: bool) -> Column:
        def make_assignment(index: Column) -> Column:
            row, column = (
                (hash_to_tile("residents"), index)
                if is_build_side
                else (index, hash_to_tile("visitors"))
            )
            return F.struct(
                row.alias("row"),
                column.alias("column"),
                F.lit(is_build_side).alias("resident"),
            )

        return F.transform(
            F.sequence(
                F.lit(0), count_tiles("visitors" if is_build_side else "residents") - 1
            ),
            make_assignment,
        )

    assignments = F.when(
        F.col("at_home"), F.concat(assign_tiles(True), assign_tiles(False))
    ).otherwise(assign_tiles(False))
    tiled_replicas = replicas.join(bucket_sizes, "anchor").select(
        "anchor", "fingerprint", F.inline(assignments)
    )
    # Repartition explicitly, or Spark would reuse the join's partitioning and run all tiles of an anchor in one task.
    tile_key = ["anchor", "row", "column"]
    tiles = (
        tiled_replicas.repartition(*tile_key)
        .groupBy(*tile_key)
        .agg(
            F.collect_list(F.when(F.col("resident"), F.col("fingerprint"))).alias(
                "residents"
            ),
            F.collect_list(F.when(~F.col("resident"), F.col("fingerprint"))).alias(
                "visitors"
            ),
        )
    )
    return tiles.select("residents", "visitors").mapInArrow(
        lambda batches: compact_edges(_find_close_pairs(batches, max_distance)),
        EDGE_SCHEMA,
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Compute connected components over distinct fingerprints, then join them back to every document."""
    rows = materialize_as_table(simhashes(docs, shingle_words), "simhashes")
    distinct = materialize_as_table(
        rows.groupBy("fingerprint").agg(F.min("given_id").alias("first_id")),
        "distinct-simhashes",
    )
    roots = connected_components(
        build_fingerprint_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = materialize_as_table(with_roots, "simhash-components")
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = salted_lookup(
        with_roots, component_ids, ["root"], ["fingerprint"]
    )
    return salted_lookup(rows, component_lookup, ["fingerprint"], KEY_COLUMNS)


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    hashes, offsets = flatten(hash_lists)
    bin_offsets = 256 * offsets_to_row_indices(offsets)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(hash_lists)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.to_numpy().view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return pa.array(
        np.packbits(is_set, axis=1, bitorder="little").view(np.int64).ravel()
    )


def _explode_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit one row per fingerprint, block and anchor within two bits. ``at_home`` flags the nearest anchor.

    Bit positions are 1-based. The syndrome is the XOR of the positions of all set bits and is zero for a codeword.
    Anchors are therefore found by flipping two bits whose positions XOR to the syndrome, where position 0 is a no-op.
    """
    num_blocks = max_distance // 2 + 1
    if max_distance < 0 or num_blocks > _BITS // 3:
        raise ValueError(f"max_distance must be between 0 and {2 * (_BITS // 3) - 1}")
    parity_bits = (_BITS // num_blocks + 1).bit_length() - 1
    block_bits = (1 << parity_bits) - 1
    one = F.lit(1).cast("long")

    def build_bit_mask(position: Column) -> Column:
        return F.shiftrightunsigned(F.call_function("shiftleft", one, position), 1)

    def compute_parity(bit: int) -> Column:
        parity_mask = sum(
            1 << (position - 1)
            for position in range(1, block_bits + 1)
            if position >> bit & 1
        )
        return F.shiftleft(F.bit_count(F.col("word").bitwiseAND(parity_mask)) % 2, bit)

    block_words = [
        F.shiftrightunsigned("fingerprint", block_bits * i).bitwiseAND(
            (1 << block_bits) - 1
        )
        for i in range(num_blocks)
    ]
    rows = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*block_words)).alias("block", "word")
    )
    rows = rows.withColumn(
        "syndrome",
        reduce(lambda acc, x: acc + x, map(compute_parity, range(parity_bits))),
    )
    rows = rows.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(block_bits))))
    first_bit = F.col("first")
    second_bit = F.col("first").bitwiseXOR(F.col("syndrome"))
    codeword = (
        F.col("word")
        .bitwiseXOR(build_bit_mask(first_bit))
        .bitwiseXOR(build_bit_mask(second_bit))
    )
    anchor = codeword + F.shiftleft(F.col("block").cast("long"), block_bits)
    return rows.filter((first_bit < second_bit) | (first_bit == 0)).select(
        anchor.alias("anchor"), "fingerprint", (first_bit == 0).alias("at_home")
    )


def _find_close_pairs(
    tile_batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each tile's fingerprint pairs within ``max_distance``, comparing a bounded number of pairs at a time.

    The build side (``residents``) holds fingerprints for which the tile's anchor is the nearest one. The probe side
    (``visitors``) can hold any fingerprint replicated to that anchor.
    """
    for batch in tile_batches:
        (build_side, build_offsets), (probe_side, probe_offsets) = map(
            flatten, batch.columns
        )
        tile_indices = offsets_to_row_indices(build_offsets)
        pair_counts = np.diff(probe_offsets)[tile_indices]
        split_points = (
            np.flatnonzero(np.diff(pair_counts.cumsum() // _PAIRS_PER_CHUNK)) + 1
        )
        for chunk in np.split(np.arange(len(tile_indices)), split_points):
            left = np.repeat(build_side.to_numpy()[chunk], pair_counts[chunk])
            right = probe_side.to_numpy()[
                concat_ranges(probe_offsets[tile_indices[chunk]], pair_counts[chunk])
            ]
            is_close = (left != right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            yield np.stack([left[is_close], right[is_close]])
